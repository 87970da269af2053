"""Individual bronze-to-gold steps, each runnable as a standalone query on a dataset directory.

These queries are read-only and show each step's output, to help trace a published metric.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shopstrata.plans import gold, silver
from shopstrata.plans.gold import GOLD_KEY
from shopstrata.sources.datasets import load, load_bronze


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver layer on the fly."""
    return silver.enrich(*load_bronze(spark, data_dir))


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null id and timestamp."""
    return silver.select_valid_events(load(spark, data_dir, "raw_events"))


def filter_key_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null id, the only requirement during initial setup."""
    return silver.select_valid_events(load(spark, data_dir, "raw_events"), ["event_id"])


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows for purchase events."""
    events, products = load_bronze(spark, data_dir)
    return silver.enrich(gold.purchases(events), products)


def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog columns included in silver."""
    return silver.select_product_details(load(spark, data_dir, "products"))


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join all events, including invalid ones, to every matching catalog row."""
    return silver.join_products(*load_bronze(spark, data_dir))


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``revenue`` to every event."""
    return silver.with_revenue(load(spark, data_dir, "raw_events"))


def derive_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``sale_date`` to every event."""
    return gold.with_sale_date(load(spark, data_dir, "raw_events"))


def group_day_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold layer from bronze in a single query plan."""
    return gold.daily_sales(filter_purchases(spark, data_dir))


def agg_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per day and category."""
    return group_day_category(spark, data_dir).select(*GOLD_KEY, "total_revenue")


def agg_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day and category."""
    return group_day_category(spark, data_dir).select(*GOLD_KEY, "total_orders")


def agg_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per day and category."""
    return group_day_category(spark, data_dir).select(*GOLD_KEY, "unique_buyers")


def agg_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per day and category."""
    return group_day_category(spark, data_dir).select(*GOLD_KEY, "avg_order_value")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that silver would contain."""
    return silver_rows(spark, data_dir).agg(count("*").alias("row_count"))


def grand_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue across all days and categories."""
    return gold.compute_gold_totals(group_day_category(spark, data_dir)).select(
        "total_revenue"
    )


def grand_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders across all days and categories."""
    return gold.compute_gold_totals(group_day_category(spark, data_dir)).select(
        "total_orders"
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-null categories with at least one sale."""
    return gold.compute_gold_totals(group_day_category(spark, data_dir)).select(
        "categories"
    )
