"""Sales per category over time. All reports take silver rows.

Window functions run on daily or weekly aggregates, so window size is bounded by the date range
rather than by event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    dayofweek,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    rank,
    unix_date,
    when,
)

from shopstrata.functions.clock import day_of, month_of, week_of
from shopstrata.functions.events import EVENT_TYPES, is_purchase, is_event_type
from shopstrata.functions.money import (
    MONEY_PARTIAL_COLUMNS,
    from_cents,
    money_partial_aggs,
    safe_ratio,
    sum_or_zero,
    total_cents,
)
from shopstrata.plans.gold import GOLD_KEY, purchases, sales_measures, with_sale_date
from shopstrata.session import materialize
from shopstrata.sizing import limit_task_size


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate the gold measures by month and category, with subtotals and a grand total.

    Buyer counts are distinct at every grain. Purchases are pre-aggregated to one row per month,
    category and buyer before the cube expands them to the four grains.
    """
    group_keys = ("sale_month", "category")
    grain = lit(["month_category", "month", "category", "total"])[grouping_id()]
    return (
        purchases(silver)
        .groupBy(month_of("event_time").alias("sale_month"), "category", "user_id")
        .agg(*money_partial_aggs("amount"), count("*").alias("orders"))
        .cube(*group_keys)
        .agg(
            grain.alias("grain"),
            *[F.sum(name).alias(name) for name in (*MONEY_PARTIAL_COLUMNS, "orders")],
            count_distinct("user_id").alias("buyers"),
        )
        .select("grain", *group_keys, *sales_measures())
    )


def trailing_sales(silver: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute trailing revenue, orders and exact distinct buyers for each day with a sale.

    A buyer contributes +1 on each purchase day, and -1 on their next purchase day or when the
    period expires, whichever is first. The distinct count is the running sum of these deltas, so
    the cost is independent of period length.
    """
    day = col("day")
    next_purchase_day = lead(day).over(
        Window.partitionBy("category", "user_id").orderBy(day)
    )
    buyer_days = (
        purchases(silver)
        .groupBy("category", "user_id", unix_date(day_of("event_time")).alias("day"))
        .agg(total_cents("amount").alias("cents"), count("*").alias("orders"))
        .withColumn("next_day", next_purchase_day)
    )

    # Period 0 represents the purchase day, when the buyer enters every trailing window.
    period = col("period")
    daily_deltas = (
        buyer_days.withColumn("period", explode(lit([0, *periods])))
        .groupBy("category", least(day + period, col("next_day")).alias("day"))
        .agg(
            sum_or_zero("cents", period == 0).alias("cents"),
            sum_or_zero("orders", period == 0).alias("orders"),
            *[
                count(when(period == days, col("user_id"))).alias(f"movers_{days}")
                for days in (0, *periods)
            ],
        )
    )

    category_window = Window.partitionBy("category").orderBy(day)

    def build_measures(days: int) -> list[Column]:
        trailing_window = category_window.rangeBetween(1 - days, 0)
        buyer_delta = col("movers_0") - col(f"movers_{days}")
        return [
            from_cents(F.sum("cents").over(trailing_window)).alias(f"revenue_{days}d"),
            F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
            F.sum(buyer_delta).over(category_window).alias(f"buyers_{days}d"),
        ]

    measure_cols = [measure for days in periods for measure in build_measures(days)]
    sale_date = date_from_unix_date(day).alias("sale_date")
    return (
        daily_deltas.select(sale_date, "category", "orders", *measure_cols)
        .filter(col("orders") > 0)
        .drop("orders")
    )


def weekly_growth(silver: DataFrame) -> DataFrame:
    """Compute each category's weekly revenue, week-over-week growth, revenue share and rank."""
    cents = col("cents")
    previous_cents = col("previous_cents")
    week_window = Window.partitionBy("week_start")
    category_window = Window.partitionBy("category").orderBy(unix_date("week_start"))
    return (
        purchases(silver)
        .groupBy(week_of("event_time").alias("week_start"), "category")
        .agg(total_cents("amount").alias("cents"))
        .withColumn(
            "previous_cents", F.sum(cents).over(category_window.rangeBetween(-7, -7))
        )
        .select(
            "week_start",
            "category",
            from_cents(cents).alias("revenue"),
            from_cents(previous_cents).alias("previous_revenue"),
            safe_ratio(cents - previous_cents, previous_cents).alias("growth"),
            safe_ratio(cents, F.sum(cents).over(week_window)).alias("week_share"),
            rank().over(week_window.orderBy(cents.desc())).alias("week_rank"),
        )
    )


def revenue_anomalies(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare daily revenue per category with the same weekday's median over the prior four weeks.

    A day is ``high`` or ``low`` if it deviates by more than ``factor``. It is ``unknown`` if the
    baseline has fewer than three observations or is not positive.
    """
    baseline_window = (
        Window.partitionBy("category", dayofweek("sale_date"))
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-28, -7)
    )
    cents = col("cents")
    baseline = col("baseline_cents")
    num_days, sum_cents, min_cents, max_cents = (
        agg_fn(cents).over(baseline_window) for agg_fn in (count, F.sum, F.min, F.max)
    )
    # For three or four values, the median equals the mean after dropping the min and max.
    median = when(num_days >= 3, (sum_cents - min_cents - max_cents) / (num_days - 2))
    anomaly_label = (
        when(baseline.isNull() | (baseline <= 0), "unknown")
        .when(cents > baseline * factor, "high")
        .when(cents * factor < baseline, "low")
        .otherwise("normal")
    )
    return (
        with_sale_date(purchases(silver))
        .groupBy(*GOLD_KEY)
        .agg(total_cents("amount").alias("cents"))
        .withColumn("baseline_cents", median)
        .select(
            *GOLD_KEY,
            from_cents(cents).alias("revenue"),
            from_cents(baseline).alias("baseline"),
            anomaly_label.alias("verdict"),
        )
    )


def daily_activity(silver: DataFrame) -> DataFrame:
    """Count events of each type, active users and buyers per day and category."""
    with limit_task_size(silver):
        return materialize(_aggregate_daily_activity(silver))


def _aggregate_daily_activity(silver: DataFrame) -> DataFrame:
    count_conditions = {
        f"{event_type}_count": is_event_type(event_type) for event_type in EVENT_TYPES
    }
    count_conditions["other_count"] = ~is_event_type(*EVENT_TYPES).eqNullSafe(True)
    return (
        silver.groupBy(day_of("event_time").alias("event_date"), "category", "user_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            bool_or(is_purchase()).alias("bought"),
        )
        .groupBy("event_date", "category")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            count("user_id").alias("active_users"),
            count(when(col("bought"), col("user_id"))).alias("unique_buyers"),
        )
        .withColumn("buyer_rate", safe_ratio("unique_buyers", "active_users"))
    )
