"""Silver layer: valid events enriched with product details and revenue.

These functions accept batch or streaming events, with either a typed or an all-string schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from shopstrata.functions.events import (
    REQUIRED_COLUMNS,
    all_not_null,
    is_purchase,
    is_valid,
)
from shopstrata.functions.parsing import is_string_column, typed_column
from shopstrata.operators.skew import lookup_join, lookup_join_by_day
from shopstrata.schemas import PRODUCT_COLUMNS

# Partition column for bronze and silver when they are partitioned by day.
EVENT_DATE = "event_date"


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, derived from ``event_time``."""
    event_time = typed_column(events, "event_time", TimestampNTZType())
    return events.withColumn(EVENT_DATE, event_time.cast("date"))


def select_valid_events(
    events: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop events with a null in any required column, without other cleaning or deduplication."""
    return events.filter(all_not_null(required))


def rejected_events(events: DataFrame) -> DataFrame:
    """Return events missing an id or timestamp, with their ``reason`` and ``lost_revenue``."""
    reason = (
        when(col("event_time").isNotNull(), "missing_id")
        .when(col("event_id").isNotNull(), "missing_time")
        .otherwise("missing_both")
    )
    rejected = events.filter(~is_valid()).withColumn("reason", reason)
    return with_revenue(rejected).withColumnRenamed("revenue", "lost_revenue")


def select_product_details(products: DataFrame) -> DataFrame:
    """Select the catalog columns included in silver."""
    return products.select(*PRODUCT_COLUMNS)


def join_products(
    events: DataFrame,
    products: DataFrame,
    profile: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Left-join events to catalog rows on ``product_id``, which becomes the first column.

    An event with a null or unmatched product id is returned once. Duplicate catalog ids cause join
    fan-out. The catalog's size is unbounded, so it is broadcast only when small enough.

    Args:
        profile: Events with the same hot products that are cheaper to scan.
        by_day: Whether to shuffle the events so that each task gets few values of ``EVENT_DATE``.
    """
    profile = events if profile is None else profile
    join_key = "product_id"
    if is_string_column(events, join_key) or is_string_column(products, join_key):
        # Join on a numeric key, leaving the original string ids unchanged.
        join_key = "_product_number"
        events, products, profile = (
            df.withColumn(join_key, typed_column(df, "product_id", LongType()))
            for df in (events, products, profile)
        )
        products = products.drop("product_id")
    if by_day:
        joined = lookup_join_by_day(events, products, join_key, EVENT_DATE, profile)
    else:
        salt_cols = [name for name in REQUIRED_COLUMNS if name in events.columns]
        joined = lookup_join(
            events,
            products,
            [join_key],
            spread_by=salt_cols,
            part_copies=False,
            profile=profile,
        )
    return move_product_id_first(joined.drop("_product_number"))


def move_product_id_first(df: DataFrame) -> DataFrame:
    """Make ``product_id`` the first column to match the silver schema."""
    return df.select(
        "product_id", *[name for name in df.columns if name != "product_id"]
    )


def with_revenue(events: DataFrame) -> DataFrame:
    """Add ``revenue``: the amount for purchases, otherwise 0. The list price is not used."""
    amount = typed_column(events, "amount", DoubleType())
    return events.withColumn("revenue", when(is_purchase(), amount).otherwise(0.0))


def enrich(
    events: DataFrame,
    products: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    by_day: bool = False,
) -> DataFrame:
    """Transform bronze events into silver rows. Extra event columns are passed through."""
    valid_events = select_valid_events(events, required)
    # Sampling the unfiltered events for hot products reads one column instead of three.
    return with_revenue(
        join_products(valid_events, select_product_details(products), events, by_day)
    )
