"""Sessionization that scales to any number of events per user.

Time is divided into buckets as wide as the session gap. A user's events within one bucket always
belong to the same session, so they are pre-aggregated into one span. Only spans are sorted, and
even the most active user has at most one per bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shopstrata.functions.clock import time_bucket
from shopstrata.functions.events import is_purchase, is_valid
from shopstrata.functions.money import total_money
from shopstrata.operators.skew import lookup_join, aggregate_by_key
from shopstrata.session import materialize

SESSION_GAP = timedelta(minutes=30)

SESSION_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "event_count",
    "orders",
    "revenue",
)


def build_activity_spans(
    events: DataFrame, *extra_keys: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate signed-in users' valid events into spans per user and time bucket (``cell``)."""
    return (
        events.filter(is_valid("user_id"))
        .groupBy("user_id", time_bucket("event_time", gap).alias("cell"), *extra_keys)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_purchase()).alias("orders"),
            total_money("amount", is_purchase()).alias("revenue"),
        )
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart. Sessions are also valid input."""
    merged = (
        _assign_session_numbers(spans, gap)
        .groupBy("user_id", "session_no")
        .agg(*_combined_measures())
    )
    return merged.select(*SESSION_COLUMNS)


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, numbered per user, with its distinct product count.

    A session ends only after more than ``gap`` of inactivity.
    """

    def aggregate_sessions(numbered_spans: DataFrame) -> DataFrame:
        product_count = count_distinct("product_id").alias("product_count")
        return numbered_spans.groupBy("user_id", "session_no").agg(
            *_combined_measures(), product_count
        )

    def sessionize_non_hot_users(df: DataFrame) -> DataFrame:
        return aggregate_sessions(
            _assign_session_numbers(
                build_activity_spans(df, "product_id", gap=gap), gap
            )
        )

    def sessionize_hot_users(df: DataFrame) -> DataFrame:
        # Hot users have too many product rows to sort, so number sessions per bucket and join back.
        bucket_keys = ["user_id", "cell"]
        product_spans = materialize(build_activity_spans(df, "product_id", gap=gap))
        bucket_spans = product_spans.groupBy(bucket_keys).agg(*_combined_measures())
        session_numbers = _assign_session_numbers(bucket_spans, gap).select(
            *bucket_keys, "session_no"
        )
        return aggregate_sessions(
            lookup_join(product_spans, session_numbers, bucket_keys, "inner")
        )

    signed_in_events = events.dropna(subset=["user_id"])
    return aggregate_by_key(
        signed_in_events, ["user_id"], sessionize_non_hot_users, sessionize_hot_users
    )


def _assign_session_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    last_activity = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("session_start") > last_activity + lit(gap))
        .withColumn(
            "session_no", (count_if("after_pause").over(user_window) + 1).cast("int")
        )
        .drop("after_pause")
    )


def _combined_measures() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("orders").alias("orders"),
        total_money("revenue").alias("revenue"),
    ]
