"""Deduplication and upserts for resent, corrected and conflicting events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shopstrata.operators.merge import latest_per_key
from shopstrata.operators.skew import lookup_join, filter_bloom_matches
from shopstrata.plans.silver import EVENT_DATE, select_valid_events, with_event_date
from shopstrata.schemas import ARRIVALS, EVENT_COLUMNS

_EVENT_KEY = ["event_id"]
_ARRIVAL_ORDER = ["arrived_at", "arrival_id"]

# Metadata columns stored with each bronze event to support merging arrivals.
MERGE_COLUMNS = ("origin", *_ARRIVAL_ORDER)


def mark_as_initial_load(events: DataFrame) -> DataFrame:
    """Add default ``MERGE_COLUMNS`` to initial load events, so any arrival supersedes them."""
    null_arrival_cols = {
        name: lit(None).cast(ARRIVALS[name].dataType) for name in _ARRIVAL_ORDER
    }
    return events.withColumns({"origin": lit("kept"), **null_arrival_cols})


def get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest arrival for each event id, dropping arrivals with a null event id."""
    return latest_per_key(arrivals, _EVENT_KEY, _ARRIVAL_ORDER).select(*EVENT_COLUMNS)


def select_arrivals_to_upsert(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each event id's latest arrival as a bronze row, if newer than any stored version.

    This makes the merge idempotent and independent of batching and order. ``origin`` marks the id
    as ``updated`` or ``inserted``, and ``stored_days`` lists the date partitions of the rows it
    replaces.
    """
    existing = (
        filter_bloom_matches(stored, arrivals, "event_id")
        .groupBy(*_EVENT_KEY)
        .agg(
            F.max(struct(*_ARRIVAL_ORDER)).alias("stored_arrival"),
            collect_set(struct(EVENT_DATE))[EVENT_DATE].alias("stored_days"),
        )
    )
    is_new = col("stored_arrival").isNull()
    return (
        with_event_date(
            latest_per_key(arrivals.select(ARRIVALS.names), _EVENT_KEY, _ARRIVAL_ORDER)
        )
        .join(existing, _EVENT_KEY, "left")
        .filter(is_new | (struct(*_ARRIVAL_ORDER) > col("stored_arrival")))
        .withColumn("origin", when(is_new, "inserted").otherwise("updated"))
        .drop("stored_arrival")
    )


def merge_events(stored: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert events by id, replacing all matching stored rows and keeping the rest.

    Args:
        stored: Must be read directly from files, so row positions are deterministic across task
            retries. The position salts the join, distributing even exact duplicates across tasks.
    """
    indexed = stored.withColumn("_place", monotonically_increasing_id())
    unchanged = lookup_join(
        indexed,
        upserts.select(_EVENT_KEY),
        _EVENT_KEY,
        "left_anti",
        spread_by=["_place"],
    )
    return unchanged.drop("_place").unionByName(
        upserts.drop("stored_days"), allowMissingColumns=True
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events by id, recording the original row count in ``copies``.

    Keeps the latest version. Ties are broken by the highest amount, user, product and type, with
    nulls sorting lowest.
    """
    version = struct("event_time", "amount", "user_id", "product_id", "event_type")
    return (
        select_valid_events(events)
        .groupBy("event_id")
        .agg(F.max(version).alias("version"), count("*").alias("copies"))
        .select("event_id", "version.*", "copies")
    )


def deduplicate_product_categories(products: DataFrame) -> DataFrame:
    """Return each product's minimum non-null category and its catalog row count as ``copies``."""
    return (
        products.dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(F.min("category").alias("category"), count("*").alias("copies"))
    )
