"""Audits for issues that distort published sales: duplicates, bad product ids and late events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit, when

from shopstrata.functions.clock import day_of
from shopstrata.functions.events import is_purchase, is_sale
from shopstrata.functions.money import (
    from_cents,
    sum_or_zero,
    to_cents,
    total_cents,
    total_money,
)
from shopstrata.operators.skew import lookup_join, aggregate_by_key
from shopstrata.plans.corrections import get_latest_arrivals
from shopstrata.plans.gold import GOLD_KEY, with_sale_date
from shopstrata.plans.silver import join_products, select_valid_events
from shopstrata.schemas import EVENT_COLUMNS


def count_catalog_rows_per_product(products: DataFrame) -> DataFrame:
    """Count the rows for each product id as ``catalog_rows``."""
    return products.groupBy("product_id").agg(count("*").alias("catalog_rows"))


def repeated_events(events: DataFrame) -> DataFrame:
    """Find duplicate event ids, with the orders and revenue their rows contribute.

    ``versions`` is 1 for exact duplicates and higher when the rows conflict.
    """
    return aggregate_by_key(
        events.dropna(subset=["event_id"]), ["event_id"], _count_copies
    )


def _count_copies(events: DataFrame) -> DataFrame:
    counted_cents = sum_or_zero(to_cents("amount") * col("rows"), is_sale())
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("rows"))
        .groupBy("event_id")
        .agg(
            F.sum("rows").alias("copies"),
            count("*").alias("versions"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            sum_or_zero("rows", is_sale()).alias("counted_orders"),
            from_cents(counted_cents).alias("counted_revenue"),
        )
        .filter(col("copies") > 1)
    )


def product_matches(events: DataFrame, products: DataFrame) -> DataFrame:
    """Find product ids in valid events that match zero or multiple catalog rows.

    ``extra_rows`` and ``extra_revenue`` measure the join fan-out a duplicate id causes in silver.
    Both sides are aggregated to one row per id before the join.
    """
    event_totals = (
        select_valid_events(events)
        .groupBy("product_id")
        .agg(
            count("*").alias("event_count"),
            count_if(is_purchase()).alias("orders"),
            total_cents("amount", is_purchase()).alias("cents"),
        )
    )
    match_count = col("catalog_rows")
    extra_matches = greatest(match_count - 1, lit(0))
    problem = (
        when(col("product_id").isNull(), "no_key")
        .when(match_count == 0, "unknown")
        .otherwise("repeated")
    )
    return (
        event_totals.join(
            count_catalog_rows_per_product(products), "product_id", "left"
        )
        .fillna({"catalog_rows": 0})
        .filter(match_count != 1)
        .select(
            "product_id",
            problem.alias("problem"),
            "catalog_rows",
            "event_count",
            "orders",
            from_cents("cents").alias("revenue"),
            (col("event_count") * extra_matches).alias("extra_rows"),
            from_cents(col("cents") * extra_matches).alias("extra_revenue"),
        )
    )


def summarize_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Aggregate event counts, orders and revenue by arrival date and days late."""
    daily_arrivals = F.sum("arrivals").over(Window.partitionBy("arrival_date"))
    return (
        arrivals.groupBy(
            day_of("arrived_at").alias("arrival_date"),
            datediff(day_of("arrived_at"), day_of("event_time")).alias("days_late"),
        )
        .agg(
            count("*").alias("arrivals"),
            count_if(is_sale()).alias("orders"),
            total_money("amount", is_sale()).alias("revenue"),
        )
        .withColumn("day_share", col("arrivals") / daily_arrivals)
        .select(
            "arrival_date", "days_late", "arrivals", "day_share", "orders", "revenue"
        )
    )


def find_restated_sales(
    events: DataFrame, arrivals: DataFrame, products: DataFrame
) -> DataFrame:
    """Find the days and categories whose orders or revenue would change by merging the arrivals.

    Each purchase is flagged as counting before the merge, after it, or both, so a single
    aggregation computes the old and new totals.
    """
    sales = events.filter(is_sale()).select(
        "event_id", "product_id", "amount", "event_time"
    )
    incoming_ids = (
        arrivals.select("event_id").distinct().withColumn("is_new", lit(False))
    )
    published_sales = (
        lookup_join(sales, incoming_ids, ["event_id"])
        .fillna({"is_new": True})
        .withColumn("is_old", lit(True))
    )
    incoming_sales = (
        get_latest_arrivals(arrivals)
        .filter(is_sale())
        .select(*sales.columns, lit(True).alias("is_new"), lit(False).alias("is_old"))
    )
    combined = join_products(
        published_sales.unionByName(incoming_sales),
        products.select("product_id", "category"),
        profile=sales,
    )

    old_orders = col("old_orders")
    new_orders = col("new_orders")
    delta_cents = col("new_cents") - col("old_cents")
    change_kind = (
        when(old_orders == 0, "added")
        .when(new_orders == 0, "removed")
        .otherwise("changed")
    )
    return (
        with_sale_date(combined)
        .groupBy(*GOLD_KEY)
        .agg(
            count_if("is_old").alias("old_orders"),
            count_if("is_new").alias("new_orders"),
            total_cents("amount", col("is_old")).alias("old_cents"),
            total_cents("amount", col("is_new")).alias("new_cents"),
        )
        .filter((old_orders != new_orders) | (delta_cents != 0))
        .select(
            *GOLD_KEY,
            change_kind.alias("change_kind"),
            old_orders,
            new_orders,
            from_cents("old_cents").alias("old_revenue"),
            from_cents("new_cents").alias("new_revenue"),
            from_cents(delta_cents).alias("revenue_change"),
        )
    )
