"""Streaming sales and data quality metrics for incoming events.

Events can arrive arbitrarily late, so windows are never finalized. To avoid an unbounded state
store, each micro-batch merges its metrics directly into the output tables. Each micro-batch is also
joined separately, so salting targets the hot product keys in that batch.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, greatest, lit, window

from shopstrata.functions.clock import date_literal, day_of, hour_of
from shopstrata.functions.events import EVENT_TYPES, is_sale, is_event_type, is_valid
from shopstrata.functions.money import sum_or_zero, total_money
from shopstrata.plans.gold import GOLD_KEY, with_sale_date
from shopstrata.plans.silver import enrich, join_products
from shopstrata.session import cached
from shopstrata.sources.daily_tables import (
    DailyTable,
    collect_distinct_days,
    with_batch_id,
)
from shopstrata.sources.tables import Transform
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.sinks import StreamRunner

# A sales day closes with the nightly run, at 02:00 the next day.
CLOSING_DELAY = timedelta(hours=2)
MAX_INVALID_PERCENT = 2


def _merge_batch_metrics(
    table: DailyTable, metrics_df: DataFrame, aggregate: Transform, batch_id: str
) -> None:
    """Idempotently merge a micro-batch's metrics into their date partitions."""
    with cached(aggregate(metrics_df)) as totals_df:
        table.rewrite_days(
            collect_distinct_days(totals_df, table.day_column),
            lambda existing_df: aggregate(existing_df.unionByName(totals_df)),
            once_for=batch_id,
        )


def _sum_columns(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def close_days(
    streams: StreamRunner,
    inbox: Inbox,
    products: DataFrame,
    closed_table: str,
    late_table: str,
    delay: timedelta = CLOSING_DELAY,
) -> None:
    """Maintain daily on-time totals and append purchases that miss the cutoff to ``late_table``.

    Lateness is based on ``arrived_at``, so results do not depend on processing time.
    """
    cutoff_time = date_add("sale_date", 1).cast("timestamp_ntz") + lit(delay)
    is_on_time = col("arrived_at") < cutoff_time

    def select_metrics(sales_df: DataFrame) -> DataFrame:
        return enrich(sales_df.filter(is_on_time), products).select(
            *GOLD_KEY,
            lit(1).alias("closed_orders"),
            col("amount").alias("closed_revenue"),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        revenue = total_money("closed_revenue").alias("closed_revenue")
        return df.groupBy(*GOLD_KEY).agg(*_sum_columns("closed_orders"), revenue)

    sales_df = with_sale_date(inbox.stream().filter(is_sale()))
    closed_sink = DailyTable(inbox.spark, closed_table, "sale_date")
    closed_sink.create_if_missing(aggregate(select_metrics(sales_df)).schema)
    late_sink = DailyTable(inbox.spark, late_table, "sale_date")
    late_sink.create_if_missing(with_batch_id(enrich(sales_df, products)).schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _merge_batch_metrics(closed_sink, select_metrics(batch_df), aggregate, batch_id)
        late_df = batch_df.filter(~is_on_time)
        late_sink.append_once(
            enrich(late_df, products),
            collect_distinct_days(late_df, "sale_date"),
            batch_id,
        )

    streams.for_each_batch(sales_df, closed_sink, process_batch)


def build_closing_report(closed_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Summarize the on-time and late sales from ``close_days`` by day and category."""
    return (
        closed_df.unionByName(
            late_df.select(*GOLD_KEY, "event_id", "amount"), allowMissingColumns=True
        )
        .groupBy(*GOLD_KEY)
        .agg(
            sum_or_zero("closed_orders").alias("closed_orders"),
            total_money("closed_revenue").alias("closed_revenue"),
            count("event_id").alias("late_orders"),
            total_money("amount").alias("late_revenue"),
        )
    )


def track_sliding_sales(
    streams: StreamRunner,
    inbox: Inbox,
    products: DataFrame,
    table: str,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> None:
    """Maintain orders, revenue and maximum amount per category over sliding event-time windows."""

    def select_metrics(sales_df: DataFrame) -> DataFrame:
        return (
            enrich(sales_df, products)
            .select(window("event_time", length, step), "category", "amount")
            .select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "category",
                lit(1).alias("orders"),
                col("amount").alias("revenue"),
                col("amount").alias("max_amount"),
            )
        )

    def aggregate(df: DataFrame) -> DataFrame:
        # Clamp the date, since windows for the earliest timestamps can start before date.min.
        window_date = greatest(day_of("window_start"), date_literal(date.min))
        return (
            df.groupBy("window_start", "window_end", "category")
            .agg(
                *_sum_columns("orders"),
                total_money("revenue").alias("revenue"),
                F.max("max_amount").alias("max_amount"),
            )
            .withColumn("window_date", window_date)
        )

    sales_df = inbox.stream().filter(is_sale())
    metrics_table = DailyTable(inbox.spark, table, "window_date")
    metrics_table.create_if_missing(aggregate(select_metrics(sales_df)).schema)
    streams.for_each_batch(
        sales_df,
        metrics_table,
        lambda batch_df, batch_id: _merge_batch_metrics(
            metrics_table, select_metrics(batch_df), aggregate, batch_id
        ),
    )


def monitor_quality(
    streams: StreamRunner,
    inbox: Inbox,
    products: DataFrame,
    table: str,
    max_invalid_percent: float = MAX_INVALID_PERCENT,
) -> None:
    """Maintain data quality violation counts and a ``passed`` flag for each arrival hour."""
    known_products_df = (
        products.select("product_id").distinct().withColumn("is_listed", lit(True))
    )
    metric_conditions = {
        "arrivals": lit(True),
        "invalid_rows": ~is_valid(),
        "unknown_products": col("product_id").isNotNull() & col("is_listed").isNull(),
        "odd_types": ~is_event_type(*EVENT_TYPES).eqNullSafe(True),
    }

    def select_metrics(arrivals_df: DataFrame) -> DataFrame:
        return join_products(arrivals_df, known_products_df).select(
            hour_of("arrived_at").alias("arrival_hour"),
            *[
                condition.cast("int").alias(name)
                for name, condition in metric_conditions.items()
            ],
        )

    def aggregate(df: DataFrame) -> DataFrame:
        passed = col("invalid_rows") * 100 <= col("arrivals") * max_invalid_percent
        return (
            df.groupBy("arrival_hour")
            .agg(*_sum_columns(*metric_conditions))
            .withColumns({"passed": passed, "arrival_date": day_of("arrival_hour")})
        )

    arrivals_df = inbox.stream()
    metrics_table = DailyTable(inbox.spark, table, "arrival_date")
    metrics_table.create_if_missing(aggregate(select_metrics(arrivals_df)).schema)
    streams.for_each_batch(
        arrivals_df,
        metrics_table,
        lambda batch_df, batch_id: _merge_batch_metrics(
            metrics_table, select_metrics(batch_df), aggregate, batch_id
        ),
    )
