"""Product recommendations based on user interactions and co-browsing patterns.

Products are grouped by community detection on the browsing transition graph. A product's score for
a user is the weighted sum of three terms: the user's events on the product, the product's share of
its group's events times the user's events in that group, and its share of all events. The ranking
is exact without a user-product cross join: among a group's unseen products, a more popular one
always scores higher, so the only unseen candidates are the most popular products overall and in
each of the user's groups.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from shopstrata.analytics.browsing import count_product_transitions
from shopstrata.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_purchase,
    is_event_type,
    is_valid,
)
from shopstrata.operators.graph import detect_communities
from shopstrata.operators.ranking import with_running_totals, top_n_per_group
from shopstrata.operators.skew import lookup_join, transform_by_key
from shopstrata.session import materialize
from shopstrata.sizing import limit_task_size

# Weights are relative to the group affinity term (user's events in the group * group share).
_OWN_EVENT_WEIGHT = 0.1
_POPULARITY_WEIGHT = 20.0

_RANKS_PER_ROW = 1024


def recommend(events: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` top-scoring products per user, excluding those already purchased."""
    with limit_task_size(events):
        return materialize(_recommend(events, count))


def _recommend(events: DataFrame, count: int) -> DataFrame:
    events = events.filter(
        is_valid("user_id", "product_id") & is_event_type(VIEW, CART, PURCHASE)
    )
    interactions = materialize(
        events.groupBy("user_id", "product_id").agg(
            F.count("*").alias("events"), bool_or(is_purchase()).alias("bought")
        )
    )
    transitions = (
        count_product_transitions(events)
        .dropna(subset=["source"])
        .withColumnRenamed("steps", "weight")
    )
    products = _compute_popularity(interactions, detect_communities(transitions))
    seen = materialize(lookup_join(interactions, products, ["product_id"], "inner"))

    max_rank = count_if("bought") + count
    global_limits = seen.groupBy("user_id").agg(max_rank.alias("last_place"))
    group_limits = seen.groupBy("user_id", "group").agg(
        least(max_rank, F.max("group_size")).alias("last_place")
    )
    popular = _get_most_popular(global_limits, products, ["place"]).unionByName(
        _get_most_popular(group_limits, products, ["group", "group_place"])
    )
    evidence = seen.unionByName(popular, allowMissingColumns=True)
    user_count = approx_count_distinct("user_id")
    user_group_count = approx_count_distinct(xxhash64("user_id", "group"))
    (row_count,) = seen.agg(
        F.count("*") + count * (user_count + user_group_count)
    ).first()
    select_top = partial(_select_top_recommendations, count=count)
    return transform_by_key(
        evidence, ["user_id"], select_top, profile=interactions, row_count=row_count
    )


def _select_top_recommendations(evidence: DataFrame, count: int) -> DataFrame:
    events_in_group = F.sum("events").over(Window.partitionBy("user_id", "group"))
    score = (
        col("events") * _OWN_EVENT_WEIGHT
        + events_in_group * col("group_share")
        + col("share") * _POPULARITY_WEIGHT
    )
    candidates = (
        evidence.groupBy("user_id", "group", "product_id", "share", "group_share")
        .agg(
            zeroifnull(F.sum("events")).alias("events"),
            count_if("bought").alias("purchases"),
        )
        .withColumn("score", score)
        .filter(col("purchases") == 0)
    )
    order_by = [desc("score"), "product_id"]
    top_products = top_n_per_group(candidates, ["user_id"], order_by, count, "rec_rank")
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def _compute_popularity(interactions: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each product's event share and 1-based rank, overall and within its ``group``."""
    totals = (
        interactions.groupBy("product_id")
        .agg(F.sum("events").alias("events"))
        .join(communities.toDF("product_id", "group"), "product_id", "left")
        .withColumn("group", coalesce("group", "product_id"))
    )
    events = col("events")
    order_by = [desc("events"), "product_id"]
    totals = with_running_totals(totals, [], order_by, place=lit(1), shop=events)
    totals = with_running_totals(
        totals, ["group"], order_by, group_place=lit(1), own_group=events
    )
    return materialize(
        totals.select(
            "product_id",
            "group",
            col("place_so_far").alias("place"),
            col("group_place_so_far").alias("group_place"),
            col("group_place_in_all").alias("group_size"),
            (events / col("shop_in_all")).alias("share"),
            (events / col("own_group_in_all")).alias("group_share"),
        )
    )


def _get_most_popular(
    rank_limits: DataFrame, products: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each row to products ranked up to ``last_place``. The last key is the rank column."""
    first_rank = col("first_place")
    last_rank = col("last_place")
    # Generate ranks in chunks to avoid a huge array for a user who bought millions of products.
    rank_chunk = sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, last_rank))
    chunk_starts = sequence(lit(1), last_rank, lit(_RANKS_PER_ROW))
    ranks = (
        rank_limits.withColumn("first_place", explode(chunk_starts))
        .withColumn(keys[-1], explode(rank_chunk))
        .drop("first_place", "last_place")
    )
    return lookup_join(ranks, products, keys, "inner")
