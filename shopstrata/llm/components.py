"""Merge task-local equivalence classes into global connected components."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shopstrata.llm.steps import CheckpointFn
from shopstrata.operators.graph import connected_components
from shopstrata.operators.skew import lookup_join

# Up to this many edges between classes are resolved in a single task instead of several jobs.
BRIDGES_PER_TASK = 200_000


def merge_classes(memberships: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    Each node is assigned to its class with the smallest head. Only the edges from that class to the
    node's other classes remain to be resolved, and there are far fewer of these than nodes.

    Args:
        memberships: One row per ``node`` and class, with the class's smallest node as ``head``.
    """
    memberships = checkpoint(memberships)
    min_heads = memberships.groupBy("node").agg(F.min("head").alias("first"))
    edges = checkpoint(
        lookup_join(memberships, min_heads, ["node"], "inner")
        .filter(col("head") != col("first"))
        .select(col("head").alias("source"), col("first").alias("target"))
        .distinct()
    )
    if edges.count() <= BRIDGES_PER_TASK:
        components = edges.coalesce(1).mapInArrow(
            _union_find, "node long, component long"
        )
    else:
        components = connected_components(edges)
    components = checkpoint(components.select(col("node").alias("first"), "component"))
    return lookup_join(min_heads, components, ["first"]).select(
        "node", coalesce("component", "first").alias("component")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            smaller, larger = sorted([find_root(source), find_root(target)])
            parents[larger] = smaller
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )
