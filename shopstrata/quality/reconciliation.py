"""Row count and revenue reconciliation across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shopstrata.functions.clock import day_of
from shopstrata.functions.events import is_purchase, is_valid
from shopstrata.functions.money import from_cents, sum_or_zero, to_cents, total_cents
from shopstrata.plans.silver import join_products
from shopstrata.quality.audits import count_catalog_rows_per_product
from shopstrata.sources.layers import Layers, sibling_table_name
from shopstrata.sources.tables import Table

_ROW_COUNT_COLUMNS = ("bronze_rows", "dropped_rows", "added_rows", "silver_rows")
_REVENUE_COLUMNS = (
    "bronze_revenue",
    "dropped_revenue",
    "added_revenue",
    "gold_revenue",
)


class LayerReconciliationError(RuntimeError):
    """Raised when silver or gold totals do not reconcile with bronze."""


def daily_balance(
    events_df: DataFrame,
    products_df: DataFrame,
    silver_df: DataFrame,
    gold_df: DataFrame,
) -> DataFrame:
    """Return daily bronze totals, expected drops and additions, and silver and gold totals.

    Rows are dropped for a missing ID or timestamp, and added by join fan-out on duplicate
    product IDs in the catalog.
    """
    duplicate_products_df = count_catalog_rows_per_product(products_df).filter(
        col("catalog_rows") > 1
    )
    extra_copies = when(is_valid(), col("catalog_rows") - 1)
    purchase_cents = when(is_purchase(), to_cents("amount"))
    event_date = day_of("event_time").alias("event_date")
    bronze_totals_df = (
        join_products(events_df, duplicate_products_df)
        .groupBy(event_date)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~is_valid()).alias("dropped_rows"),
            F.sum(extra_copies).alias("added_rows"),
            F.sum(purchase_cents).alias("bronze_revenue"),
            sum_or_zero(purchase_cents, ~is_valid()).alias("dropped_revenue"),
            F.sum(purchase_cents * extra_copies).alias("added_revenue"),
        )
    )
    silver_totals_df = silver_df.groupBy(event_date).agg(
        count("*").alias("silver_rows")
    )
    gold_totals_df = gold_df.groupBy(col("sale_date").alias("event_date")).agg(
        total_cents("total_revenue").alias("gold_revenue"),
        F.sum("total_orders").alias("gold_orders"),
    )
    return (
        bronze_totals_df.unionByName(silver_totals_df, allowMissingColumns=True)
        .unionByName(gold_totals_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *[sum_or_zero(name).alias(name) for name in _ROW_COUNT_COLUMNS],
            *[from_cents(sum_or_zero(name)).alias(name) for name in _REVENUE_COLUMNS],
            sum_or_zero("gold_orders").alias("gold_orders"),
        )
    )


def find_unreconciled_days(balance_df: DataFrame) -> DataFrame:
    """Return days where ``bronze - dropped + added`` differs from silver rows or gold revenue."""
    bronze_rows, dropped_rows, added_rows, silver_rows = map(col, _ROW_COUNT_COLUMNS)
    bronze_cents, dropped_cents, added_cents, gold_cents = map(
        to_cents, _REVENUE_COLUMNS
    )
    return balance_df.filter(
        (bronze_rows - dropped_rows + added_rows != silver_rows)
        | (bronze_cents - dropped_cents + added_cents != gold_cents)
    )


def reconcile(spark: SparkSession, layers: Layers) -> DataFrame:
    """Write the layer reconciliation to a ``daily_balance`` table alongside gold and return it.

    Raises:
        LayerReconciliationError: If any day fails to reconcile. The table holds the details.
    """
    table = Table(spark, sibling_table_name(layers.gold, "daily_balance"))
    table.replace(daily_balance(*[Table(spark, name).read() for name in layers.tables]))
    balance_df = table.read()
    failed_days = sorted(
        str(day)
        for (day,) in find_unreconciled_days(balance_df).select("event_date").collect()
    )
    if failed_days:
        raise LayerReconciliationError(
            f"See {table.name} for the unbalanced days {', '.join(failed_days)}"
        )
    return balance_df
