"""Graph analytics on transitions between product views. All reports take bronze events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from shopstrata.functions.events import VIEW, is_event_type, is_valid
from shopstrata.functions.money import sum_or_zero
from shopstrata.operators.graph import connected_components, page_rank
from shopstrata.operators.skew import lookup_join
from shopstrata.operators.timeline import Timeline, transform_timelines
from shopstrata.plans.visits import SESSION_GAP
from shopstrata.session import materialize

# A link requires at least this many transitions, and at least 1/25 of each product's traffic.
MIN_LINK_STEPS = 2
MAX_TRAFFIC_TO_LINK_RATIO = 25


def count_product_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions (``steps``) from each ``source`` product to each ``target`` product.

    A transition is two consecutive views of different products by one user, at most ``gap`` apart.
    Views with no incoming transition get a null source, so every viewed product is a target.
    The result is materialized because every caller reads it several times.
    """
    order_cols = ["event_time", "event_id", "product_id"]
    views = events.filter(is_valid("user_id", "product_id") & is_event_type(VIEW))
    time = col("event_time")
    product = col("product_id")

    def with_previous_view(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.previous(df, last_product=product, last_time=time)

    is_transition = (col("last_product") != product) & (
        time <= col("last_time") + lit(gap)
    )
    return materialize(
        transform_timelines(
            views.select("user_id", *order_cols),
            ["user_id"],
            order_cols,
            with_previous_view,
        )
        .groupBy(
            when(is_transition, col("last_product")).alias("source"),
            product.alias("target"),
        )
        .agg(count("*").alias("steps"))
    )


def find_related_products(transitions: DataFrame) -> DataFrame:
    """Return the ``other`` products that account for at least 1/25 of a ``product_id``'s traffic.

    ``steps`` counts both directions, and ``traffic`` is all transitions to or from the product.
    """
    both_directions = array(
        struct(col("source").alias("product_id"), col("target").alias("other")),
        struct(col("target").alias("product_id"), col("source").alias("other")),
    )
    edges = transitions.dropna(subset=["source"]).select(
        inline(both_directions), "steps"
    )
    return lookup_join(
        edges.groupBy("product_id", "other").agg(F.sum("steps").alias("steps")),
        edges.groupBy("product_id").agg(F.sum("steps").alias("traffic")),
        ["product_id"],
        "inner",
        condition=col("steps") * MAX_TRAFFIC_TO_LINK_RATIO >= col("traffic"),
        profile=edges,
    )


def affinity_groups(events: DataFrame) -> DataFrame:
    """Assign each viewed product to its connected component in the product affinity graph.

    Edges link mutually related products. The group ID is the component's smallest product ID.
    """
    transitions = count_product_transitions(events)
    edges = (
        find_related_products(transitions)
        .filter(col("steps") >= MIN_LINK_STEPS)
        .groupBy(
            least("product_id", "other").alias("source"),
            greatest("product_id", "other").alias("target"),
        )
        .agg(count("*").alias("sides"))
        .filter(col("sides") == 2)
    )
    nodes = transitions.select(col("target").alias("node")).distinct()
    return nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("product_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )


def browse_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each viewed product's incoming and outgoing transition counts and its PageRank."""
    transitions = count_product_transitions(events)
    is_transition = col("source").isNotNull()
    is_target = col("end") == 1
    nodes = materialize(
        transitions.select(
            "*", posexplode(array("source", "target")).alias("end", "node")
        )
        .dropna(subset=["node"])
        .groupBy("node")
        .agg(
            sum_or_zero("steps", is_transition & is_target).alias("steps_in"),
            sum_or_zero("steps", ~is_target).alias("steps_out"),
        )
    )
    edges = transitions.filter(is_transition).withColumnRenamed("steps", "weight")
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "product_id")
