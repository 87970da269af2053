"""Detect crawlers and scripted accounts so they can be excluded from activity metrics."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    sqrt,
    when,
)

from shopstrata.functions.clock import day_of, time_bucket
from shopstrata.functions.events import CART, PURCHASE, is_event_type, is_valid
from shopstrata.functions.money import safe_ratio
from shopstrata.operators.skew import (
    can_broadcast,
    lookup_join,
    filter_bloom_matches,
    exclude_bloom_matches,
    aggregate_by_key,
)
from shopstrata.session import materialize


@dataclass(frozen=True)
class BotThresholds:
    """Thresholds for flagging a user's activity as automated.

    Attributes:
        min_events: Minimum event count for ``browses_without_buying``.
        intent_factor: For ``browses_without_buying``, the share of cart and purchase events must be
            below the average user's share divided by this factor.
        events_per_hour: Minimum distinct events in one clock hour for ``too_fast``.
        hours_per_day: Minimum active hours in one day for ``never_sleeps``.
        steady_hours: Minimum total active hours for ``metronome``.
        steady_variation: For ``metronome``, the coefficient of variation of hourly event counts
            must be below this value.
    """

    min_events: int = 50
    intent_factor: float = 5
    events_per_hour: int = 600
    hours_per_day: int = 22
    steady_hours: int = 48
    steady_variation: float = 0.1


def detect_bots(events: DataFrame, rules: BotThresholds = BotThresholds()) -> DataFrame:
    """Return each user's activity metrics, an ``is_bot`` flag and the ``reasons`` for it.

    Duplicate events are counted once. Activity is aggregated by hour and then by day to avoid
    sending all events of a high-volume account, such as a bot, to a single task.
    """
    user_activity = materialize(
        aggregate_by_key(
            events.dropna(subset=["user_id"]), ["user_id"], _aggregate_user_activity
        )
    )
    (avg_intent_share,) = user_activity.agg(avg("intent_share")).first()

    signals = {
        "browses_without_buying": (
            (col("event_count") >= rules.min_events)
            & (col("intent_share") * rules.intent_factor < lit(avg_intent_share))
        ),
        "too_fast": col("peak_hourly_events") >= rules.events_per_hour,
        "never_sleeps": col("peak_daily_hours") >= rules.hours_per_day,
        "metronome": (
            (col("active_hours") >= rules.steady_hours)
            & (col("hourly_variation") < rules.steady_variation)
        ),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in signals.items()]
    )
    return user_activity.withColumns(
        {"reasons": nullif(reasons, lit("")), "is_bot": reasons != ""}
    )


def exclude_bots(events: DataFrame, bot_flags: DataFrame) -> DataFrame:
    """Filter out events from users flagged by ``detect_bots``, keeping anonymous events."""
    bots = materialize(bot_flags.filter("is_bot").select("user_id"))
    anti_join_bots = partial(
        lookup_join,
        lookup=bots,
        keys=["user_id"],
        how="left_anti",
        spread_by=["event_id"],
    )
    if can_broadcast(bots):
        return anti_join_bots(events)
    # Use a Bloom filter so that only potential bot events are shuffled.
    candidates = filter_bloom_matches(events, bots, "user_id")
    return exclude_bloom_matches(events, bots, "user_id").unionByName(
        anti_join_bots(candidates)
    )


def _aggregate_user_activity(events: DataFrame) -> DataFrame:
    hourly_events = col("events").cast("double")
    mean = F.sum("events") / F.sum("hours")
    variance = greatest(F.sum("squares") / F.sum("hours") - mean * mean, lit(0.0))
    return (
        events.filter(is_valid("user_id"))
        .groupBy(
            "user_id",
            day_of("event_time").alias("day"),
            time_bucket("event_time", timedelta(hours=1)).alias("hour"),
            "event_id",
        )
        .agg(bool_or(is_event_type(CART, PURCHASE)).alias("shows_intent"))
        .groupBy("user_id", "day", "hour")
        .agg(count("*").alias("events"), count_if("shows_intent").alias("intents"))
        .groupBy("user_id", "day")
        .agg(
            F.sum("events").alias("events"),
            F.sum("intents").alias("intents"),
            F.sum(hourly_events * hourly_events).alias("squares"),
            F.max("events").alias("peak"),
            count("*").alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("active_days"),
            F.sum("hours").alias("active_hours"),
            F.max("hours").alias("peak_daily_hours"),
            F.max("peak").alias("peak_hourly_events"),
            (sqrt(variance) / mean).alias("hourly_variation"),
            safe_ratio(F.sum("intents"), F.sum("events")).alias("intent_share"),
        )
    )
