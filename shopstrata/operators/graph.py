"""Connected components, communities and PageRank using joins instead of adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shopstrata.operators.skew import SALT, HotKeys, lookup_join
from shopstrata.session import cached, materialize, get_shuffle_partitions

# Maximum number of PageRank iterations to recompute after losing an executor.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of ``source`` and ``target`` edges.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is relabeled to its
    minimum-hash neighbour, and the resulting self-loops are dropped. The graph shrinks by a
    constant factor per iteration, so even a long chain needs only O(log n) iterations.

    Returns:
        One row per ``node`` that has an edge, with the smallest node of its ``component`` and the
        ``component_size``.
    """
    label_mappings = []
    edges = materialize(edges.select("source", "target"))
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            _find_min_hash_neighbours(edges, seed=len(label_mappings))
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]))

    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final_label")
        )
        labels = lookup_join(label_mapping, final_labels, ["label"]).select(
            "node", coalesce("final_label", "label").alias("label")
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["label"], "inner").drop("label")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the minimum-hash node among itself and its neighbours."""
    source_has_min_hash = xxhash64(lit(seed), "source") <= xxhash64(lit(seed), "target")
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            when(source_has_min_hash, col("source"))
            .otherwise(col("target"))
            .alias("label"),
        )
        .groupBy("node")
        .agg(min_by("label", xxhash64(lit(seed), "label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicate edges."""
    relabeled = edges
    for endpoint in ("source", "target"):
        labels = label_mapping.toDF(endpoint, f"{endpoint}_label")
        relabeled = lookup_join(relabeled, labels, [endpoint], "inner", profile=edges)
    return (
        relabeled.filter(col("source_label") != col("target_label"))
        .select(
            least("source_label", "target_label").alias("source"),
            greatest("source_label", "target_label").alias("target"),
        )
        .distinct()
    )


def detect_communities(edges: DataFrame, iterations: int = 4) -> DataFrame:
    """Detect densely connected communities using label propagation.

    In each iteration, a node adopts the label with the highest total weight among its neighbours.
    Edge weights are normalized by endpoint degree so that a hub does not absorb the whole graph.

    Args:
        edges: ``source``, ``target`` and a positive ``weight``, in either direction or both. It is
            read more than once.

    Returns:
        One row per ``node`` that has an edge, with its community ``label``.
    """
    symmetric_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    votes = symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    degrees = materialize(
        symmetric_edges.groupBy("source").agg(F.sum("weight").alias("load"))
    )
    for endpoint in ("source", "target"):
        votes = lookup_join(
            votes,
            degrees.toDF(endpoint, "load"),
            [endpoint],
            "inner",
            profile=symmetric_edges,
        )
        votes = votes.withColumn("weight", col("weight") / sqrt("load")).drop("load")
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    votes = materialize(votes.withColumn("weight", ceil(col("weight") * 1e9)))
    # A self-loop with the node's maximum edge weight stops labels oscillating between two nodes.
    self_loops = votes.groupBy("source").agg(
        col("source").alias("target"), F.max("weight")
    )
    votes = votes.union(materialize(self_loops.toDF(*votes.columns)))

    labels = degrees.select("source", col("source").alias("label"))
    for _ in range(iterations):
        labels = materialize(
            lookup_join(votes, labels, ["source"], "inner")
            .groupBy("target", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(col("target").alias("source"))
            .agg(max_by("label", struct("weight", xxhash64("label"))).alias("label"))
        )
    return labels.toDF("node", "label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, running a fixed number of iterations from 1/N.

    Dangling nodes (those without outgoing edges) distribute their score uniformly.

    Each score is a base shared by all nodes plus contributions from incoming edges. The base is
    stored in a virtual node, so each iteration is a single join and aggregation, with no separate
    pass to sum the dangling nodes' scores.

    Args:
        nodes: One row per non-null ``node``. It is read more than once.
        edges: ``source``, ``target`` and a positive ``weight``. It is read more than once.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = _build_transition_weights(nodes, edges, damping, node_count)
    hot_keys = HotKeys.measure(transitions, ["holder"])
    join_keys = ["holder", SALT] if hot_keys else ["holder"]
    if hot_keys:
        transitions = hot_keys.spread(transitions, ["receiver"])
    transitions = transitions.repartition(
        get_shuffle_partitions(nodes.sparkSession), *join_keys
    )

    is_base = col("holder.node").isNull()
    base_node = struct(lit(None).cast(nodes.schema["node"].dataType).alias("node"))
    restart = when(is_base, (1 - damping) / node_count).otherwise(0.0)
    contribution_sum = F.sum(col("value") * col("share"))
    values = nodes.sparkSession.range(1, numPartitions=1).select(
        base_node.alias("holder"), lit(1 / node_count).alias("value")
    )
    # Shuffle and sort the edges once, so each iteration only shuffles the values.
    with cached(transitions.sortWithinPartitions(*join_keys)) as transitions:
        for iteration in range(1, iterations + 1):
            values = (
                transitions.join(
                    hot_keys.replicate(values) if hot_keys else values, join_keys
                )
                .groupBy(col("receiver").alias("holder"))
                .agg(contribution_sum.alias("value"))
                .withColumn("value", col("value") + restart)
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                values = materialize(values)

    base_value = values.filter(is_base).first()["value"]
    return nodes.join(values.select("holder.node", "value"), "node", "left").select(
        *nodes.columns, (coalesce("value", lit(0.0)) + base_value).alias("score")
    )


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the ``share`` of each ``holder``'s value passed to each ``receiver`` per iteration.

    Both are wrapped in structs so that the virtual base node, whose ID is null, matches in joins.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup_join(edges, out_weights, ["source"], "inner").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    dangling_transitions = (
        nodes.select(col("node").alias("source"))
        .join(out_weights, "source", "left_anti")
        .withColumn("share", lit(damping / node_count))
    )
    # A zero-weight self-loop preserves the base node's row when there are no dangling nodes.
    base_self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("share")
    )
    node_transitions = edge_transitions.unionByName(
        dangling_transitions, allowMissingColumns=True
    )
    base_transitions = (
        node_transitions.unionByName(base_self_loop, allowMissingColumns=True)
        .groupBy("target")
        .agg(F.sum("share").alias("share"))
    )
    return materialize(
        node_transitions.unionByName(base_transitions, allowMissingColumns=True).select(
            struct(col("source").alias("node")).alias("holder"),
            struct(col("target").alias("node")).alias("receiver"),
            "share",
        )
    )
