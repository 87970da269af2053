"""Streaming sessionization and cart-to-purchase matching that handle arbitrarily late events."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, datediff, explode, lit
from pyspark.sql.types import StructType

from shopstrata.analytics.journeys import CART_LIFETIME
from shopstrata.functions.clock import date_literal, day_of, time_bucket
from shopstrata.functions.events import CART, PURCHASE, is_event_type, is_valid
from shopstrata.operators.skew import lookup_join, many_to_many_join
from shopstrata.plans.silver import EVENT_DATE, with_event_date
from shopstrata.plans.visits import (
    SESSION_COLUMNS,
    SESSION_GAP,
    build_activity_spans,
    merge_spans,
)
from shopstrata.session import cached
from shopstrata.sources.daily_tables import (
    BATCH_ID,
    DailyTable,
    collect_distinct_days,
    with_batch_id,
)
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.sinks import StreamRunner

_USER_PRODUCT_KEY = ["user_id", "product_id"]

_MATCH_SCHEMA = f"""
    cart_arrival_id BIGINT, purchase_arrival_id BIGINT, user_id BIGINT, product_id BIGINT,
    cart_time TIMESTAMP_NTZ, purchase_time TIMESTAMP_NTZ, amount DOUBLE,
    {BATCH_ID} STRING, purchase_date DATE
"""


def maintain_sessions(
    streams: StreamRunner, inbox: Inbox, table: str, gap: timedelta = SESSION_GAP
) -> None:
    """Maintain a table of user sessions, partitioned by ``start_date``.

    A late event can extend a session or merge two, which Spark's session windows support only
    within a watermark, so the table itself holds the state. Each micro-batch is merged with its
    users' nearby sessions, and only the partitions for those sessions and events are rewritten.
    """
    events_df = inbox.stream().filter(is_valid("user_id"))
    sessions_table = DailyTable(inbox.spark, table, "start_date")
    sessions_table.create_if_missing(
        _with_storage_columns(build_activity_spans(events_df, gap=gap), gap).schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        sessions_table.catch_up()
        event_days = collect_distinct_days(batch_df, day_of("event_time"))
        if not event_days:
            return
        users_df = batch_df.select("user_id").distinct()

        def join_users(sessions_df: DataFrame, how: str) -> DataFrame:
            return lookup_join(sessions_df, users_df, ["user_id"], how)

        # Few sessions extend past the next day, so file statistics let this skip nearly all rows.
        last_open_day = date_add("start_date", "days_reached")
        long_sessions_df = sessions_table.read().filter(
            (col("days_reached") > 1)
            & (col("start_date") <= date_literal(max(event_days)))
            & (last_open_day >= date_literal(min(event_days)))
        )
        candidates_df = sessions_table.read_days(
            _expand_days(event_days, gap)
        ).unionByName(long_sessions_df)
        user_sessions_df = join_users(
            candidates_df.select("user_id", "start_date"), "left_semi"
        )
        affected_days = event_days | collect_distinct_days(
            user_sessions_df, "start_date"
        )

        def merge_sessions(sessions_df: DataFrame) -> DataFrame:
            new_spans_df = _with_storage_columns(
                build_activity_spans(batch_df, gap=gap), gap
            )
            spans_df = join_users(sessions_df, "left_semi").unionByName(new_spans_df)
            unaffected_df = join_users(sessions_df, "left_anti")
            return _with_storage_columns(merge_spans(spans_df, gap), gap).unionByName(
                unaffected_df
            )

        sessions_table.rewrite_days(affected_days, merge_sessions, once_for=batch_id)

    streams.for_each_batch(events_df, sessions_table, merge_batch)


def _with_storage_columns(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``start_date`` and ``days_reached``, the days past that date the session stays open."""
    start_date = day_of("session_start")
    last_open_day = (col("session_end") + lit(gap)).cast("date")
    return sessions_df.select(*SESSION_COLUMNS).withColumns(
        {"days_reached": datediff(last_open_day, start_date), "start_date": start_date}
    )


def _expand_days(days: set[date], margin: timedelta) -> set[date]:
    """Return all dates within ``margin`` of any of ``days``, limited to the valid date range."""
    margin_days = math.ceil(margin / timedelta(days=1))
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def match_carts_to_purchases(
    streams: StreamRunner, inbox: Inbox, table: str, lifetime: timedelta = CART_LIFETIME
) -> None:
    """Append cart-to-purchase matches for the same user and product within ``lifetime``.

    Either event may arrive first and arbitrarily late, so a stream-stream join would need unbounded
    state. Instead, events are stored in the date-partitioned ``<table>_events`` table, and each
    micro-batch is joined to the partitions around its own dates.
    """
    events_df = with_event_date(
        inbox.stream().filter(
            is_valid(*_USER_PRODUCT_KEY) & is_event_type(CART, PURCHASE)
        )
    )
    events_df = events_df.drop("arrived_at", "event_id")
    events_table = DailyTable(inbox.spark, f"{table}_events", EVENT_DATE)
    events_table.create_if_missing(with_batch_id(events_df).schema)
    matches_table = DailyTable(inbox.spark, table, "purchase_date")
    matches_table.create_if_missing(StructType.fromDDL(_MATCH_SCHEMA))

    def match_batch(batch_df: DataFrame, batch_id: str) -> None:
        event_days = collect_distinct_days(batch_df, EVENT_DATE)
        candidate_days = _expand_days(event_days, lifetime)
        existing_df = (
            events_table.read_days(candidate_days)
            .filter(col(BATCH_ID) != batch_id)
            .drop(BATCH_ID)
        )
        join_keys_df = batch_df.select(_USER_PRODUCT_KEY).distinct()
        with cached(
            lookup_join(existing_df, join_keys_df, _USER_PRODUCT_KEY, "left_semi")
        ) as prior_df:
            new_cart_matches_df = _pairs(
                batch_df, prior_df.unionByName(batch_df), lifetime
            )
            prior_cart_matches_df = _pairs(prior_df, batch_df, lifetime)
            matches_table.append_once(
                new_cart_matches_df.unionByName(prior_cart_matches_df),
                candidate_days,
                batch_id,
            )
        events_table.append_once(batch_df, event_days, batch_id)

    streams.for_each_batch(events_df, matches_table, match_batch)


def _pairs(
    cart_events_df: DataFrame, purchase_events_df: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Range join carts to purchases, using ``lifetime``-sized buckets to limit candidate pairs."""
    bucket = time_bucket("event_time", lifetime)
    carts_df = cart_events_df.filter(is_event_type(CART)).select(
        *_USER_PRODUCT_KEY,
        bucket.alias("period"),
        col("arrival_id").alias("cart_arrival_id"),
        col("event_time").alias("cart_time"),
    )
    purchases_df = purchase_events_df.filter(is_event_type(PURCHASE)).select(
        *_USER_PRODUCT_KEY,
        explode(array(bucket, bucket - 1)).alias("period"),
        col("arrival_id").alias("purchase_arrival_id"),
        col("event_time").alias("purchase_time"),
        col(EVENT_DATE).alias("purchase_date"),
        "amount",
    )
    cart_time = col("cart_time")
    is_within_lifetime = col("purchase_time").between(
        cart_time, cart_time + lit(lifetime)
    )
    matches_df = many_to_many_join(
        carts_df, purchases_df, [*_USER_PRODUCT_KEY, "period"], is_within_lifetime
    )
    return matches_df.drop("period")
