"""Buyer acquisition, retention and RFM reports. All reports take bronze events.

Purchases are pre-aggregated to one row per buyer and day or week before any window function runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from shopstrata.functions.clock import day_of, week_of
from shopstrata.functions.events import is_purchase, is_sale, is_valid
from shopstrata.functions.money import (
    from_cents,
    sum_or_zero,
    to_cents,
    total_cents,
    total_money,
)
from shopstrata.operators.ranking import with_running_totals
from shopstrata.session import materialize

_SCORE_LEVELS = 5


def _filter_identified_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_valid("user_id") & is_purchase())


def new_and_returning(events: DataFrame) -> DataFrame:
    """Split daily buyers and revenue into new, returning or anonymous, with cumulative buyers."""
    first_sale_date = F.min("sale_date").over(Window.partitionBy("user_id"))
    is_new = col("is_new")
    is_anonymous = col("user_id").isNull()
    daily_totals = (
        events.filter(is_sale())
        .groupBy("user_id", day_of("event_time").alias("sale_date"))
        .agg(total_cents("amount").alias("cents"))
        .withColumn("is_new", when(~is_anonymous, col("sale_date") == first_sale_date))
        .groupBy("sale_date")
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("returning_buyers"),
            from_cents(sum_or_zero("cents", is_new)).alias("new_revenue"),
            from_cents(sum_or_zero("cents", ~is_new)).alias("returning_revenue"),
            from_cents(sum_or_zero("cents", is_anonymous)).alias("anonymous_revenue"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_totals.withColumn(
        "buyers_to_date", F.sum("new_buyers").over(Window.orderBy("sale_date"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active buyers, retention and revenue for cohorts by first purchase week."""
    week_number = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (
        _filter_identified_purchases(events)
        .groupBy("user_id", week_of("event_time").alias("week"))
        .agg(total_cents("amount").alias("cents"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(
            count("*").alias("active_buyers"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    # Every member is active in week 0, so the maximum weekly buyer count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def buyer_profiles(events: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``spend`` per buyer.

    Recency is relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        _filter_identified_purchases(events)
        .groupBy("user_id")
        .agg(
            F.max(day_of("event_time")).alias("last_day"),
            count("*").alias("orders"),
            total_money("amount").alias("spend"),
        )
    )
    (as_of_date,) = buyers.agg(F.max("last_day")).first()
    recency = datediff(lit(as_of_date), "last_day").alias("recency_days")
    return buyers.select("user_id", recency, "orders", "spend")


def rfm_scores(events: DataFrame) -> DataFrame:
    """Return buyer profiles with recency, frequency and monetary (RFM) scores from 1 to 5.

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of buyers with a strictly worse
    value. The four exact quintile thresholds are computed to avoid ranking individual buyers.
    """
    buyers = buyer_profiles(events)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": to_cents("spend"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("buyers"))
    )
    buyers_below = col("buyers_so_far") - col("buyers")
    threshold_aggs = [
        F.min(
            when(
                _SCORE_LEVELS * buyers_below >= level * col("buyers_in_all"),
                col("merit"),
            )
        )
        for level in range(1, _SCORE_LEVELS)
    ]
    thresholds = dict(
        with_running_totals(histogram, ["score"], ["merit"], buyers=col("buyers"))
        .groupBy("score")
        .agg(array_compact(array(*threshold_aggs)))
        .collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] >= value).cast("int")
                for value in thresholds.get(name, [])
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})
