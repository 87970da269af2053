"""Detect low-volume bots from event timing, using thresholds learned from staff reviews.

The fixed rules in ``bots`` need no labels but only catch accounts with crawler-level volume. A
script with fifty events can only be identified by the gaps between them.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    hour,
    lag,
    lit,
    minute,
    nullif,
    second,
    size,
    struct,
    trim,
    when,
)

from shopstrata.functions.clock import day_of
from shopstrata.functions.events import is_valid
from shopstrata.operators.skew import aggregate_by_key
from shopstrata.session import materialize

BOT, HUMAN = "bot", "human"

# Maps each signal to a feature. The signal fires when that feature reaches its threshold.
BOT_SIGNALS = {
    "too_fast": "quick_percent",
    "metronome": "even_percent",
    "never_sleeps": "daily_hours",
}

SHORT_GAP_SECONDS = 5
# Two consecutive gaps are regular if they differ by at most this fraction of the longer one.
REGULAR_GAP_TOLERANCE = 0.15
# Smoothing prior: add this many normal gaps per day so that a few clicks cannot trigger a signal.
_PRIOR_GAPS = 5


def pace_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's highest daily value of every ``BOT_SIGNALS`` feature.

    The maximum is used because an account may alternate between human and scripted use. The
    features are the percentages of short and regular gaps and the number of active clock hours.
    Events are deduplicated per second, so resends have no effect and no window exceeds 86,400 rows.
    """
    return aggregate_by_key(
        events.filter(is_valid("user_id")), ["user_id"], _compute_timing_features
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each account's latest bot or human verdict as ``reviewed_as_bot``.

    Verdicts are case-insensitive. Ties on ``reviewed_at`` resolve to human.
    """
    verdict = F.lower(trim("verdict"))
    latest = F.max(struct("reviewed_at", verdict.alias("verdict")))
    return (
        reviews.filter(col("user_id").isNotNull() & verdict.isin(BOT, HUMAN))
        .groupBy("user_id")
        .agg((latest["verdict"] == BOT).alias("reviewed_as_bot"))
    )


def fit_thresholds(profiles: DataFrame, reviews: DataFrame) -> dict[str, float]:
    """Fit a threshold per signal that maximizes true positives minus false positives.

    This minimizes classification errors and is robust to a few mislabeled reviews. Each threshold
    lies halfway between adjacent observed values, or is infinite if none beats flagging nobody.
    Features are integers up to 100, which bounds the rows collected to the driver.
    """
    net_bot_counts = (
        profiles.join(get_latest_verdicts(reviews), "user_id")
        .unpivot("reviewed_as_bot", list(BOT_SIGNALS.values()), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.sum(when(col("reviewed_as_bot"), 1).otherwise(-1)).alias("surplus"))
        .collect()
    )
    return {
        signal: _find_best_threshold(
            {row.value: row.surplus for row in net_bot_counts if row.measure == feature}
        )
        for signal, feature in BOT_SIGNALS.items()
    }


def detect_scripts(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each user's timing features, triggered signals (``reasons``) and ``is_bot`` flag.

    Reviews are only used to fit thresholds; reviewed accounts are classified like any other.
    Without reviews, no user is flagged. The result can be passed to ``bots.exclude_bots``.
    """
    profiles = materialize(pace_profiles(events))
    thresholds = fit_thresholds(profiles, reviews)
    reasons = concat_ws(
        ",",
        *[
            when(col(feature) >= thresholds[signal], signal)
            for signal, feature in BOT_SIGNALS.items()
        ]
    )
    return profiles.withColumns(
        {"reasons": nullif(reasons, lit("")), "is_bot": reasons != ""}
    )


def _find_best_threshold(net_bots_by_value: dict[int, int]) -> float:
    values = sorted(net_bots_by_value, reverse=True)
    gains = accumulate(net_bots_by_value[value] for value in values)
    thresholds = ((value + lower) / 2 for value, lower in zip(values, values[1:]))
    return max([(0, math.inf), *zip(gains, thresholds)])[1]


def _smoothed_percent(condition: Column) -> Column:
    return floor(100 * count_if(condition) / (count("pause") + _PRIOR_GAPS))


def _compute_timing_features(events: DataFrame) -> DataFrame:
    event_time, gap, prev_gap = map(col, ("event_time", "pause", "pause_before"))
    second_of_day = (
        hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy("second")
    is_short = gap <= SHORT_GAP_SECONDS
    is_regular = ~is_short & (
        F.abs(gap - prev_gap) <= REGULAR_GAP_TOLERANCE * greatest(gap, prev_gap)
    )
    return (
        events.select(
            "user_id", day_of("event_time").alias("day"), second_of_day.alias("second")
        )
        .distinct()
        .withColumn("pause", col("second") - lag("second").over(user_day_window))
        .withColumn("pause_before", lag(gap).over(user_day_window))
        .groupBy("user_id", "day")
        .agg(
            _smoothed_percent(is_short).alias("quick_percent"),
            _smoothed_percent(is_regular).alias("even_percent"),
            size(collect_set(floor(col("second") / 3600))).alias("daily_hours"),
        )
        .groupBy("user_id")
        .agg(
            *[
                F.max(feature).cast("int").alias(feature)
                for feature in BOT_SIGNALS.values()
            ]
        )
    )
