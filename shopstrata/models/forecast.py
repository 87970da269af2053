"""Top-down forecasting of daily revenue per category.

Category-level revenue is noisy, so weekly seasonality and trend are fitted on total revenue and the
forecast is allocated by category share. The full history is used, with exponential time decay.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from shopstrata.functions.clock import day_of
from shopstrata.functions.money import from_cents, safe_ratio, sum_or_zero, total_cents
from shopstrata.plans.gold import purchases
from shopstrata.session import materialize

BASELINE_DAYS = 28

# Relative residual at which an outlier day, such as a sale or outage, gets half weight in the fit.
_TYPICAL_DEVIATION = 0.4
# Ridge penalty that halves the slope for one month of data and shrinks it less for longer history.
_TREND_PENALTY = 30**3 / 12
_FIT_ITERATIONS = 20


def forecast_revenue(
    silver: DataFrame, first_day: date, days: int = 14, half_life_days: float = 56
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day``, training only on earlier purchases.

    Returns one row per day for each category with an earlier purchase. For comparison, rows include
    ``actual_revenue`` and ``baseline_revenue``, the mean over the 28 days before ``first_day``.

    Args:
        half_life_days: Age in days at which an observation's weight is halved.
    """
    offset, cents = col("offset"), col("cents")
    daily_revenue = materialize(
        purchases(silver)
        .groupBy(
            "category", datediff(day_of("event_time"), lit(first_day)).alias("offset")
        )
        .agg(total_cents("amount").alias("cents"))
    )
    train_df = daily_revenue.filter(offset < 0)
    # Safe to collect: one row per calendar day.
    daily_totals = sorted(train_df.groupBy("offset").sum("cents").collect())
    offsets, daily_cents = np.array(daily_totals, float).reshape(-1, 2).T
    weights = 0.5 ** (-offsets / half_life_days)
    total_forecast = lit(_forecast_total_revenue(offsets, daily_cents, weights, days))

    weighted_cents = when(offset < 0, cents * F.pow(0.5, -offset / half_life_days))
    baseline_cents = when(offset.between(-BASELINE_DAYS, -1), cents).otherwise(0)
    category_window = Window.partitionBy("category")
    share = safe_ratio(
        F.sum(weighted_cents).over(category_window), lit(float(weights @ daily_cents))
    )
    date_spine = (
        train_df.select("category")
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
    )
    return (
        date_spine.unionByName(daily_revenue, allowMissingColumns=True)
        .groupBy("category", "offset")
        .agg(sum_or_zero("cents").alias("cents"))
        .select(
            "category",
            date_add(lit(first_day), offset).alias("sale_date"),
            from_cents("cents").alias("actual_revenue"),
            (
                from_cents(F.sum(baseline_cents).over(category_window)) / BASELINE_DAYS
            ).alias("baseline_revenue"),
            greatest(from_cents(share * get(total_forecast, offset)), lit(0.0)).alias(
                "predicted_revenue"
            ),
            (F.min(offset).over(category_window) < 0).alias("has_history"),
        )
        .filter(col("has_history"))
        .filter(
            col("sale_date").between(first_day, first_day + timedelta(days=days - 1))
        )
        .drop("has_history")
    )


def _forecast_total_revenue(
    offsets: np.ndarray, cents: np.ndarray, weights: np.ndarray, days: int
) -> list[float]:
    """Forecast total daily revenue in cents as a day-of-week level times a linear trend.

    The two components are fitted alternately, downweighting outliers on each iteration.
    """
    weekdays = offsets.astype(int) % 7
    trend = np.ones(len(offsets))
    levels = np.zeros(7)
    mean_offset = 0.0
    slope = 0.0
    robust_weights = weights
    for _ in range(_FIT_ITERATIONS):
        exposure = np.bincount(weekdays, robust_weights * trend, 7)
        levels = np.bincount(weekdays, robust_weights * cents, 7) / np.where(
            exposure > 0, exposure, 1
        )
        seasonal = levels[weekdays]
        deseasonalized = np.where(
            seasonal > 0, cents / np.where(seasonal > 0, seasonal, 1), 1
        )
        mean_offset = robust_weights @ offsets / (robust_weights.sum() or 1)
        centred = offsets - mean_offset
        slope = (
            (robust_weights * centred)
            @ (deseasonalized - 1)
            / (robust_weights @ centred**2 + _TREND_PENALTY)
        )
        trend = np.maximum(1 + slope * centred, 0.1)
        robust_weights = weights / (
            1 + ((deseasonalized / trend - 1) / _TYPICAL_DEVIATION) ** 2
        )
    horizon = np.arange(days)
    return np.maximum(
        levels[horizon % 7] * (1 + slope * (horizon - mean_offset)), 0
    ).tolist()
