"""Gold layer: sales aggregated by day and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import DoubleType, TimestampNTZType

from shopstrata.functions.events import is_purchase
from shopstrata.functions.money import money_partial_aggs, finalize_money
from shopstrata.functions.parsing import typed_column

GOLD_KEY = ("sale_date", "category")


def purchases(events: DataFrame) -> DataFrame:
    """Return the events whose type is exactly ``purchase``."""
    return events.filter(is_purchase())


def with_sale_date(events: DataFrame) -> DataFrame:
    """Add ``sale_date`` from ``event_time``; null if the timestamp is missing or malformed."""
    event_time = typed_column(events, "event_time", TimestampNTZType())
    return events.withColumn("sale_date", event_time.cast("date"))


def sales_measures() -> list[Column]:
    """Build the four gold measures from partial money aggregates, ``orders`` and ``buyers``."""
    return [
        finalize_money(lit(1)).alias("total_revenue"),
        col("orders").alias("total_orders"),
        col("buyers").alias("unique_buyers"),
        finalize_money(col("amounts")).alias("avg_order_value"),
    ]


def daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, distinct buyers and average order value by day and category.

    Purchases with a null amount count as orders but are excluded from the sum and mean. Those with
    a null user count as orders but not as buyers. Null categories form their own group.

    Spark first aggregates by day, category and buyer, so a skewed day or category is distributed
    across all tasks and a hot buyer's rows are pre-aggregated before the shuffle.
    """
    return (
        with_sale_date(purchases(silver))
        .groupBy(*GOLD_KEY)
        .agg(
            *money_partial_aggs(typed_column(silver, "amount", DoubleType())),
            count("event_id").alias("orders"),
            count_distinct("user_id").alias("buyers"),
        )
        .select(*GOLD_KEY, *sales_measures())
    )


def compute_gold_totals(gold: DataFrame) -> DataFrame:
    """Aggregate gold into a single row of totals. Revenue and orders are null if gold is empty."""
    revenue = finalize_money(lit(1)).alias("total_revenue")
    return gold.agg(
        count("*").alias("gold_rows"),
        count_if(col("sale_date").isNull()).alias("undated_rows"),
        *money_partial_aggs("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        count_distinct("category").alias("categories"),
    ).select("gold_rows", "undated_rows", revenue, "total_orders", "categories")
