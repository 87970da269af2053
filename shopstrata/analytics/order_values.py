"""Order value statistics by month and category. All reports take silver rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shopstrata.functions.clock import month_of
from shopstrata.functions.money import from_cents, safe_ratio, to_cents, total_cents
from shopstrata.operators.ranking import with_running_totals
from shopstrata.plans.gold import purchases

_GROUP_KEYS = ("sale_month", "category")


def _get_purchases_with_month(silver: DataFrame) -> DataFrame:
    return purchases(silver).withColumn("sale_month", month_of("event_time"))


def exact_percentiles(
    silver: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of non-null order values.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This
    builds a histogram instead and uses a distributed running total to get each amount's rank range.
    """
    histogram = (
        _get_purchases_with_month(silver)
        .dropna(subset=["amount"])
        .groupBy(*_GROUP_KEYS, to_cents("amount").alias("cents"))
        .agg(count("*").alias("orders"))
    )
    cumulative_counts = with_running_totals(
        histogram, _GROUP_KEYS, ["cents"], orders=col("orders")
    )

    def compute_percentile(percent: int) -> Column:
        # Positions are zero-based and scaled by 100 so that they stay integers.
        position = (col("orders_in_all") - 1) * percent
        last_position = (col("orders_so_far") - 1) * 100
        lower = F.min(when(last_position > position - 100, col("cents")))
        upper = F.min(when(last_position >= position, col("cents")))
        hundredths_of_cents = lower * 100 + (upper - lower) * F.max(position % 100)
        return (hundredths_of_cents / 10_000).alias(f"p{percent}")

    return cumulative_counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("orders").alias("orders"),
        from_cents(F.min("cents")).alias("min_amount"),
        *map(compute_percentile, percents),
        from_cents(F.max("cents")).alias("max_amount"),
    )


def paid_against_list(silver: DataFrame) -> DataFrame:
    """Compare amounts paid with list prices for purchases where both are positive."""
    amount, price = col("amount"), col("price")
    is_comparable = (amount > 0) & (price > 0)
    paid_cents = total_cents(amount, is_comparable)
    list_cents = total_cents(price, is_comparable)
    return (
        _get_purchases_with_month(silver)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("orders"),
            count_if(is_comparable & (amount < price)).alias("below_list"),
            count_if(is_comparable & (amount == price)).alias("at_list"),
            count_if(is_comparable & (amount > price)).alias("above_list"),
            from_cents(paid_cents).alias("paid_total"),
            from_cents(list_cents).alias("list_total"),
            safe_ratio(paid_cents, list_cents).alias("realization"),
        )
    )
