"""Approximate aggregations using bounded-size data sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
)

from shopstrata.operators.ranking import with_running_totals
from shopstrata.plans.gold import GOLD_KEY, purchases, with_sale_date
from shopstrata.session import materialize, get_shuffle_partitions

# 2**14 entries give both HyperLogLog and Theta sketches a standard error of about 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with n counters overestimates by at most 3.5 / n of all rows.
_COUNTER_ERROR = 3.5


def _coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce input partitions to reduce the number of partial sketches merged per group."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def daily_buyer_sketches(silver: DataFrame) -> DataFrame:
    """Compute ``orders`` and a mergeable HyperLogLog sketch of ``buyers`` per day and category."""
    return (
        with_sale_date(purchases(silver))
        .groupBy(*GOLD_KEY)
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("buyers"),
        )
    )


def roll_up_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to orders and estimated buyers by day, month, category and overall."""
    grain = (
        when(grouping("sale_date") == 0, "day_category")
        .when(grouping("sale_month") == 0, "month_category")
        .when(grouping("category") == 0, "category")
        .otherwise("total")
    )
    grouping_sets = [
        ["sale_date", "category"],
        ["sale_month", "category"],
        ["category"],
        [],
    ]
    return (
        daily_sketches.withColumn("sale_month", trunc("sale_date", "month"))
        .groupingSets(grouping_sets, "sale_date", "sale_month", "category")
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .withColumn("period_start", coalesce("sale_date", "sale_month"))
        .select("grain", "period_start", "category", "orders", "approx_buyers")
    )


def order_value_quantiles(
    silver: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of non-null order values per category. Each is an observed amount."""
    fractions = [percent / 100 for percent in percents]
    return (
        _coalesce_partitions(
            purchases(silver).select("category", "amount").dropna(subset=["amount"])
        )
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias(
                "approx_amount"
            ),
        )
        .withColumn("pct", lit(list(percents)))
        .select("category", "orders", inline(arrays_zip("pct", "approx_amount")))
        .select("category", "pct", "orders", "approx_amount")
    )


def heavy_hitters(
    rows: DataFrame,
    keys: Sequence[str] = ("product_id", "user_id"),
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the most frequent non-null values of each key column in a single pass over ``rows``.

    Reports every value with a frequency of at least ``share``, and none below
    ``share - tolerance``. ``approx_rows`` never underestimates, and overestimates by at most
    ``tolerance / 2`` of the total row count.
    """
    if not 0 < tolerance < share:
        raise ValueError(
            f"The tolerance must lie between 0 and the share, not {tolerance}"
        )
    top_k = math.ceil(1 / (share - tolerance))
    num_counters = max(top_k, math.ceil(2 * _COUNTER_ERROR / tolerance))

    def find_frequent_items(key: str) -> Column:
        values = col(key).cast("bigint")
        return call_function("approx_top_k", values, lit(top_k), lit(num_counters))

    return (
        _coalesce_partitions(rows.select(*keys))
        .agg(
            count("*").alias("total_rows"),
            *[find_frequent_items(key).alias(key) for key in keys],
        )
        .unpivot("total_rows", list(keys), "key_name", "frequent")
        .select(
            "key_name",
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("approx_rows") >= (share - tolerance / 2) * col("total_rows"))
    )


def buyer_overlap(silver: DataFrame) -> DataFrame:
    """Estimate buyer union and intersection sizes for each pair of non-null categories.

    Buyers are aggregated into one Theta sketch per category before the self-join, so the join cost
    depends only on the number of categories.
    """
    sketches = materialize(
        _coalesce_partitions(purchases(silver).select("category", "user_id").dropna())
        .groupBy("category")
        .agg(theta_sketch_agg("user_id", _SKETCH_BITS).alias("buyers"))
    )
    numbered_sketches = with_running_totals(sketches, [], ["category"], place=lit(1))
    row_number = col("place_so_far")
    left = numbered_sketches.select(
        row_number.alias("place"),
        col("category").alias("category_a"),
        col("buyers").alias("a"),
    )
    right = numbered_sketches.filter(row_number > 1).select(
        explode(sequence(lit(1), row_number - 1)).alias("place"),
        col("category").alias("category_b"),
        col("buyers").alias("b"),
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, "place").select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
