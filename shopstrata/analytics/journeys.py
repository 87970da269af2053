"""Conversion funnel, cart abandonment and search attribution. All reports take bronze events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from shopstrata.functions.events import (
    CART,
    PURCHASE,
    SEARCH,
    VIEW,
    is_purchase,
    is_event_type,
    is_valid,
)
from shopstrata.operators.skew import lookup_join
from shopstrata.operators.timeline import Timeline, transform_timelines

FUNNEL_WINDOW = timedelta(hours=168)
CART_LIFETIME = timedelta(hours=24)
SEARCH_LOOKBACK = timedelta(hours=24)

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def funnel(events: DataFrame, length: timedelta = FUNNEL_WINDOW) -> DataFrame:
    """Count users per product at each funnel stage: view, then add to cart, then purchase.

    The conversion window starts at the user's first view and lasts ``length``. Events with equal
    timestamps count as in order.
    """
    events = events.filter(is_valid(*_USER_PRODUCT_KEYS)).select(
        *_USER_PRODUCT_KEYS, "event_type", "event_time"
    )
    time = col("event_time")
    opened_at = col("opened_at")
    first_views = (
        events.filter(is_event_type(VIEW))
        .groupBy(_USER_PRODUCT_KEYS)
        .agg(F.min(time).alias("opened_at"))
    )
    conversions = (
        lookup_join(
            events.filter(is_event_type(CART, PURCHASE)),
            first_views,
            _USER_PRODUCT_KEYS,
            "inner",
            condition=time.between(opened_at, opened_at + lit(length)),
        )
        .groupBy(_USER_PRODUCT_KEYS)
        .agg(
            F.min(when(is_event_type(CART), time)).alias("first_cart"),
            F.max(when(is_event_type(PURCHASE), time)).alias("last_purchase"),
        )
    )
    return (
        first_views.unionByName(conversions, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count(opened_at).alias("viewers"),
            count("first_cart").alias("carters"),
            count_if(col("last_purchase") >= col("first_cart")).alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def abandoned_carts(
    events: DataFrame, lifetime: timedelta = CART_LIFETIME
) -> DataFrame:
    """Return cart events with no matching purchase within ``lifetime``, plus any later purchase.

    Carts less than ``lifetime`` before the latest event have not expired yet and are excluded.
    """
    time = col("event_time")
    next_purchase_time = col("next_purchase_time")
    expires_at = time + lit(lifetime)
    events = events.filter(is_valid(*_USER_PRODUCT_KEYS))
    max_event_time = events.agg(F.max(time)).scalar()

    def with_next_purchase(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.following(df, next_purchase_time=when(col("bought"), time))

    # Carts sort before purchases on timestamp ties, so a simultaneous purchase converts the cart.
    actions = events.filter(is_event_type(CART, PURCHASE)).select(
        *_USER_PRODUCT_KEYS, time, is_purchase().alias("bought")
    )
    return (
        transform_timelines(
            actions, _USER_PRODUCT_KEYS, ["event_time", "bought"], with_next_purchase
        )
        .filter(~col("bought") & (expires_at <= max_event_time))
        .filter(next_purchase_time.isNull() | (next_purchase_time > expires_at))
        .select(*_USER_PRODUCT_KEYS, time.alias("cart_time"), next_purchase_time)
        .distinct()
    )


def credit_searches(
    events: DataFrame, lookback: timedelta = SEARCH_LOOKBACK
) -> DataFrame:
    """Attribute each purchase to the buyer's last search in the preceding ``lookback``, if any.

    A search with the same timestamp as the purchase is eligible. Ties go to the highest event ID.
    """
    time = col("event_time")
    is_eligible_search = ~col("bought") & col("user_id").isNotNull()

    def with_last_search(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.previous(
            df, search=when(is_eligible_search, struct("event_id", time))
        )

    columns = ["event_id", "user_id", "product_id", "amount", "event_time"]
    actions = events.filter(is_valid() & is_event_type(SEARCH, PURCHASE)).select(
        *columns, is_purchase().alias("bought")
    )
    attributed_search = when(
        col("search.event_time") >= time - lit(lookback), col("search")
    )
    order_cols = ["event_time", "bought", "event_id"]
    return (
        transform_timelines(actions, ["user_id"], order_cols, with_last_search)
        .filter("bought")
        .select(
            *columns,
            attributed_search["event_id"].alias("search_event_id"),
            attributed_search["event_time"].alias("search_time"),
        )
    )
