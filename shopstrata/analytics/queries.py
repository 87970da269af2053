"""Entry points that run each report on a dataset directory, computing silver on the fly."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.analytics import (
    browsing,
    buyers,
    journeys,
    order_values,
    products,
    sales,
    sketches,
)
from shopstrata.plans import visits
from shopstrata.plans.queries import filter_purchases, silver_rows
from shopstrata.sources.datasets import load, load_bronze
from shopstrata.sources.layers import Workspace, sibling_table_name
from shopstrata.sources.tables import Table


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gold measures by month and category, with subtotals and a grand total."""
    return sales.monthly_rollup(filter_purchases(spark, data_dir))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day revenue, orders and distinct buyers."""
    return sales.trailing_sales(filter_purchases(spark, data_dir))


def weekly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth, share and rank of each category's revenue."""
    return sales.weekly_growth(filter_purchases(spark, data_dir))


def gold_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a category's revenue deviates sharply from its baseline for that weekday."""
    return sales.revenue_anomalies(filter_purchases(spark, data_dir))


def daily_activity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, views, cart events and purchases per day and category."""
    return sales.daily_activity(silver_rows(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of order value per month and category."""
    return order_values.exact_percentiles(filter_purchases(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts paid with list prices per month and category."""
    return order_values.paid_against_list(filter_purchases(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and category."""
    return products.best_sellers(filter_purchases(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B, C or unsold."""
    return products.revenue_classes(*load_bronze(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same user on the same day."""
    return products.bought_together(load(spark, data_dir, "raw_events"))


def new_and_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily buyers and revenue into new, returning or anonymous."""
    return buyers.new_and_returning(load(spark, data_dir, "raw_events"))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.rfm_scores(load(spark, data_dir, "raw_events"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of first-time buyers."""
    return buyers.cohort_retention(load(spark, data_dir, "raw_events"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return visits.sessions(load(spark, data_dir, "raw_events"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product who converted from view to cart to purchase within a week."""
    return journeys.funnel(load(spark, data_dir, "raw_events"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products added to a cart and not purchased within 24 hours."""
    return journeys.abandoned_carts(load(spark, data_dir, "raw_events"))


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last search in the preceding 24 hours."""
    return journeys.credit_searches(load(spark, data_dir, "raw_events"))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are browsed together, directly or transitively."""
    return browsing.affinity_groups(load(spark, data_dir, "raw_events"))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the view transition graph."""
    return browsing.browse_rank(load(spark, data_dir, "raw_events"))


def buyer_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches alongside gold, then estimate daily, monthly and all-time distinct buyers."""
    sketch_table = Table(
        spark,
        sibling_table_name(Workspace.create(spark).layers.gold, "daily_buyer_sketches"),
    )
    sketch_table.replace(
        sketches.daily_buyer_sketches(filter_purchases(spark, data_dir))
    )
    return sketches.roll_up_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time order value quantiles per category."""
    return sketches.order_value_quantiles(filter_purchases(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and users that account for at least 0.5% of all events."""
    return sketches.heavy_hitters(load(spark, data_dir, "raw_events"))


def category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return sketches.buyer_overlap(filter_purchases(spark, data_dir))
