"""Erasure of closed accounts from the date-partitioned layers, with a before-and-after report."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shopstrata.functions.events import is_purchase
from shopstrata.functions.money import from_cents, sum_or_zero, total_cents
from shopstrata.jobs.incremental import DailyLayers, get_affected_days
from shopstrata.operators.skew import lookup_join, filter_bloom_matches
from shopstrata.plans.gold import daily_sales, purchases
from shopstrata.plans.silver import EVENT_DATE
from shopstrata.session import materialize
from shopstrata.sources.daily_tables import DailyTable, collect_distinct_days

log = logging.getLogger(__name__)


def erase_accounts(daily_layers: DailyLayers, accounts_df: DataFrame) -> list[str]:
    """Delete all events for the given users, so that every layer matches a rebuild without them.

    Only partitions containing their events are rewritten. Gold is updated first and bronze last, so
    a rerun after an interruption can determine the remaining work from the rows not yet deleted.

    Args:
        accounts_df: Any DataFrame with a ``user_id``. Null, duplicate and unknown ids are ignored.

    Returns:
        The folders of previous table versions, which are no longer referenced but may still contain
        erased rows. This job does not delete them; erasure is complete only once their owner does.
    """
    user_ids_df = materialize(accounts_df.select("user_id").dropna().distinct())
    join_users = partial(
        lookup_join, lookup=user_ids_df, keys=["user_id"], spread_by=["event_id"]
    )
    exclude_users = partial(join_users, how="left_anti")

    def filter_to_users(df: DataFrame) -> DataFrame:
        return join_users(
            filter_bloom_matches(df, user_ids_df, "user_id"), how="left_semi"
        )

    tables = [daily_layers.events, daily_layers.silver, daily_layers.gold]
    for table in tables:
        table.catch_up()

    silver_days, sale_days = get_affected_days(
        filter_to_users(daily_layers.silver.read())
    )
    remaining_sales_df = exclude_users(
        purchases(daily_layers.silver.read_days(sale_days))
    )
    daily_layers.gold.overwrite_days(sale_days, daily_sales(remaining_sales_df))
    daily_layers.silver.rewrite_keys(silver_days, user_ids_df, "user_id", exclude_users)
    bronze_days = collect_distinct_days(
        filter_to_users(daily_layers.events.read()), EVENT_DATE
    )
    daily_layers.events.rewrite_keys(bronze_days, user_ids_df, "user_id", exclude_users)

    unmerged_table = daily_layers.unmerged_arrivals
    if unmerged_table.exists():
        tables.append(unmerged_table)
        if not filter_to_users(unmerged_table.read()).isEmpty():
            unmerged_table.replace(exclude_users(unmerged_table.read()))

    retired_folders = [folder for table in tables for folder in table.retired_folders()]
    if retired_folders:
        log.warning(
            "Erased rows may remain in %d folders of earlier versions",
            len(retired_folders),
        )
    return retired_folders


def compute_layer_totals(daily_layers: DailyLayers) -> DataFrame:
    """Snapshot the row count (``rows``) and revenue (``cents``) for each layer and date."""

    def aggregate_layer(layer: str, table: DailyTable, cents: Column) -> DataFrame:
        keys = lit(layer).alias("layer"), col(table.day_column).alias(EVENT_DATE)
        return (
            table.read()
            .groupBy(*keys)
            .agg(count("*").alias("rows"), cents.alias("cents"))
        )

    purchase_cents = total_cents("amount", is_purchase())
    totals_dfs = [
        aggregate_layer("bronze", daily_layers.events, purchase_cents),
        aggregate_layer("silver", daily_layers.silver, purchase_cents),
        aggregate_layer("gold", daily_layers.gold, total_cents("total_revenue")),
    ]
    return materialize(reduce(DataFrame.unionByName, totals_dfs))


def build_erasure_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``compute_layer_totals`` snapshots, zero-filling dates missing from one side."""
    is_before = col("is_before")
    return (
        before_df.withColumn("is_before", lit(True))
        .unionByName(after_df.withColumn("is_before", lit(False)))
        .groupBy("layer", EVENT_DATE)
        .agg(
            sum_or_zero("rows", is_before).alias("rows_before"),
            sum_or_zero("rows", ~is_before).alias("rows_after"),
            from_cents(sum_or_zero("cents", is_before)).alias("revenue_before"),
            from_cents(sum_or_zero("cents", ~is_before)).alias("revenue_after"),
        )
    )
