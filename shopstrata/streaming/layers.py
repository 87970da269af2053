"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from shopstrata.functions.money import MONEY_PARTIAL_COLUMNS, money_partial_aggs
from shopstrata.operators.skew import lookup_join
from shopstrata.plans.gold import GOLD_KEY, purchases, sales_measures, with_sale_date
from shopstrata.plans.silver import (
    EVENT_DATE,
    enrich,
    select_valid_events,
    with_event_date,
)
from shopstrata.schemas import EVENT_COLUMNS, EVENTS
from shopstrata.session import cached
from shopstrata.sources.csv_files import stream_typed
from shopstrata.sources.daily_tables import (
    BATCH_ID,
    DailyTable,
    collect_distinct_days,
    is_in_days,
    with_batch_id,
)
from shopstrata.sources.tables import Table
from shopstrata.streaming.inbox import Inbox, build_file_stream_reader
from shopstrata.streaming.sinks import StreamRunner

_BUYER_SCHEMA = f"sale_date DATE, category STRING, user_id BIGINT, {BATCH_ID} STRING"
_TOTALS_SCHEMA = f"""
    sale_date DATE, category STRING, exact_sum DECIMAL(38, 9), huge_sum DOUBLE,
    amounts BIGINT, orders BIGINT, buyers BIGINT, {BATCH_ID} STRING
"""


def ingest_files(
    streams: StreamRunner, spark: SparkSession, landing_folder: str, table: str
) -> None:
    """Ingest each event file in the landing directory into bronze once, with its ``file_name``."""
    events_df = stream_typed(
        spark, build_file_stream_reader(spark), landing_folder, EVENTS
    )
    streams.append(events_df, Table(spark, table))


def enrich_events(
    streams: StreamRunner, inbox: Inbox, products: DataFrame, table: str
) -> None:
    """Enrich valid events and append them to date-partitioned silver, with their ``arrival_id``.

    Each micro-batch is joined separately, so salting targets the hot product keys in that batch.
    """

    def build_silver(arrivals_df: DataFrame) -> DataFrame:
        df = with_event_date(enrich(arrivals_df.drop("arrived_at"), products))
        return df.select(
            "arrival_id", *[name for name in df.columns if name != "arrival_id"]
        )

    silver_table = DailyTable(inbox.spark, table, EVENT_DATE)
    silver_table.create_if_missing(with_batch_id(build_silver(inbox.stream())).schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        silver_table.append_once(
            build_silver(batch_df),
            collect_distinct_days(with_event_date(batch_df), EVENT_DATE),
            batch_id,
        )

    streams.for_each_batch(
        select_valid_events(inbox.stream()), silver_table, process_batch
    )


def maintain_gold(
    streams: StreamRunner, inbox: Inbox, products: DataFrame, table: str
) -> None:
    """Maintain daily sales by category, with exact distinct buyer counts across micro-batches.

    Purchases can arrive arbitrarily late, so buyers must be tracked for every day. This state is
    unbounded, so it is kept in the date-partitioned ``<table>_buyers`` table instead of a state
    store. Each micro-batch reads it once to identify new buyers, then adds its unrounded partial
    aggregates to ``<table>_totals``.
    """
    buyers_table = DailyTable(inbox.spark, f"{table}_buyers", "sale_date")
    buyers_table.create_if_missing(StructType.fromDDL(_BUYER_SCHEMA))
    totals_table = Table(inbox.spark, f"{table}_totals")
    totals_table.create_if_missing(StructType.fromDDL(_TOTALS_SCHEMA))

    def build_gold() -> DataFrame:
        return _sum_partial_aggregates(totals_table.read()).select(
            *GOLD_KEY, *sales_measures()
        )

    gold_table = DailyTable(inbox.spark, table, "sale_date")
    gold_table.create_if_missing(build_gold().schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        days = collect_distinct_days(with_sale_date(batch_df), "sale_date")
        is_other_batch = ~col(BATCH_ID).eqNullSafe(batch_id)
        prior_buyers_df = (
            buyers_table.read_days(days).filter(is_other_batch).drop(BATCH_ID)
        )
        known_buyers_df = lookup_join(
            prior_buyers_df,
            batch_df.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
        with cached(
            _aggregate_user_sales(
                with_sale_date(enrich(batch_df, products)), known_buyers_df
            )
        ) as user_sales_df:
            new_buyers_df = user_sales_df.filter(col("buyers") == 1).select(
                *GOLD_KEY, "user_id"
            )
            buyers_table.append_once(new_buyers_df, days, batch_id)
            # Store the latest batch's aggregates separately so that a retry replaces them.
            prior_totals_df = with_batch_id(
                _sum_partial_aggregates(totals_table.read().filter(is_other_batch))
            )
            totals_table.replace(
                prior_totals_df.unionByName(
                    with_batch_id(_sum_partial_aggregates(user_sales_df), batch_id)
                )
            )
        gold_table.overwrite_days(days, build_gold())

    streams.for_each_batch(
        purchases(select_valid_events(inbox.stream())), gold_table, process_batch
    )


def _aggregate_user_sales(sales_df: DataFrame, known_buyers_df: DataFrame) -> DataFrame:
    """Aggregate sales by day, category and user. ``buyers`` is 1 only for new, non-null users."""
    order_count = count("event_id")
    is_new_buyer = col("user_id").isNotNull() & (count("*") == order_count)
    return (
        sales_df.unionByName(known_buyers_df, allowMissingColumns=True)
        .groupBy(*GOLD_KEY, "user_id")
        .agg(
            *money_partial_aggs("amount"),
            order_count.alias("orders"),
            is_new_buyer.cast("bigint").alias("buyers"),
        )
        .filter(col("orders") > 0)
    )


def _sum_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in (*MONEY_PARTIAL_COLUMNS, "orders", "buyers")
    ]
    return partials_df.groupBy(*GOLD_KEY).agg(*sum_exprs)


def drop_resends(
    streams: StreamRunner, inbox: Inbox, history: DataFrame, table: str
) -> None:
    """Deduplicate valid incoming events and append those not already in ``history``.

    Events are duplicates only if all six columns match, so corrections are preserved. The output
    table serves as the deduplication state, which avoids an unbounded state store and makes batch
    retries idempotent.

    Args:
        history: Historical events. If partitioned by ``event_date``, reads are pruned to each
            micro-batch's dates.
    """
    if EVENT_DATE not in history.columns:
        history = with_event_date(history)
    events_df = with_event_date(
        select_valid_events(inbox.stream()).select(*EVENT_COLUMNS)
    )
    output_table = DailyTable(inbox.spark, table, EVENT_DATE)
    output_table.create_if_missing(events_df.schema)

    def append_new_events(batch_df: DataFrame, _batch_id: str) -> None:
        output_table.catch_up()
        days = collect_distinct_days(batch_df, EVENT_DATE)
        pruned_history_df = history.filter(is_in_days(EVENT_DATE, days)).select(
            batch_df.columns
        )
        existing_df = output_table.read_days(days).unionByName(pruned_history_df)
        # Semi-join on the batch's event IDs first, so little of the scanned history is shuffled.
        event_ids_df = batch_df.select("event_id").distinct()
        matched_df = lookup_join(existing_df, event_ids_df, ["event_id"], "left_semi")
        output_table.append(batch_df.distinct().subtract(matched_df.distinct()))

    streams.for_each_batch(events_df, output_table, append_new_events)
