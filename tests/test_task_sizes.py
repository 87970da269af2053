"""Task count must scale with row count, even when the session has few shuffle partitions."""

import pytest
from pyspark.sql.functions import expr

from shopstrata import sizing
from shopstrata.analytics.sales import daily_activity
from shopstrata.models.bots import detect_bots, exclude_bots
from shopstrata.models.recommendations import recommend
from shopstrata.models.scripts import pace_profiles
from shopstrata.operators.skew import HotKeys
from shopstrata.plans.silver import enrich
from shopstrata.plans.visits import sessions
from shopstrata.quality.audits import repeated_events
from shopstrata.quality.parity import diff_rows
from shopstrata.quality.profile import profile_columns
from shopstrata.session import materialize, settings_applied
from tests.rows import to_multiset
from tests.workload import (
    generate_catalog,
    generate_events,
    recorded_stages,
    peak_avg_rows_per_task,
)

TASK_ROWS = 2000


@pytest.fixture(scope="module")
def events(spark):
    return materialize(generate_events(spark))


@pytest.fixture
def two_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, settings):
        yield


@pytest.fixture
def assert_small_tasks(spark, two_partitions, monkeypatch):
    def check(build_report):
        expected = to_multiset(build_report())
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", 10 * TASK_ROWS)
        settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
        with settings_applied(spark, settings), recorded_stages(spark) as stages:
            assert to_multiset(build_report()) == expected
        assert expected and peak_avg_rows_per_task(stages) < 2 * TASK_ROWS

    return check


def test_hot_key_threshold_depends_on_rows_per_task(
    spark, as_if_huge, two_partitions, monkeypatch
):
    df = spark.range(24_000).selectExpr("if(id < 12000, id % 12, id) AS key")
    assert not HotKeys.measure(df, ["key"])
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    assert len(HotKeys.measure(df, ["key"]).pieces) == 12


def test_pace_profiles_use_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: pace_profiles(events))


def test_table_diff_uses_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: diff_rows(events, events.filter("event_id % 100 > 0")))


def test_recommendations_use_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: recommend(events))


def test_limit_task_size_keeps_stricter_limits_and_restores_settings(spark, events):
    key = "spark.sql.files.maxPartitionBytes"
    with settings_applied(spark, {key: "1m"}):
        before = spark.conf.getAll
        with sizing.limit_task_size(events):
            assert spark.conf.get(key) == "1m" and spark.conf.getAll != before
        assert spark.conf.getAll == before


def test_duplicate_detection_uses_small_tasks(events, assert_small_tasks):
    assert_small_tasks(
        lambda: repeated_events(events.union(events.filter("event_id < 50")))
    )


def test_sessionization_uses_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: sessions(events))


def test_daily_activity_uses_small_tasks(spark, events, assert_small_tasks):
    assert_small_tasks(lambda: daily_activity(enrich(events, generate_catalog(spark))))


def test_bot_detection_uses_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: detect_bots(events))


def test_column_profiling_uses_small_tasks(events, assert_small_tasks):
    assert_small_tasks(lambda: profile_columns(events))


def test_daily_activity_without_bots_uses_small_tasks(
    spark, events, assert_small_tasks
):
    def build_report():
        human_events = exclude_bots(events, detect_bots(events))
        return daily_activity(enrich(human_events, generate_catalog(spark)))

    assert_small_tasks(build_report)


def _with_hot_key(events, key):
    return events.withColumn(key, expr(f"if(event_id % 2 = 0, 7, {key})"))


def test_duplicate_detection_with_skewed_event_id_uses_small_tasks(
    events, assert_small_tasks
):
    assert_small_tasks(lambda: repeated_events(_with_hot_key(events, "event_id")))


def test_sessionization_with_skewed_user_id_uses_small_tasks(
    events, assert_small_tasks
):
    assert_small_tasks(lambda: sessions(_with_hot_key(events, "user_id")))


@pytest.mark.parametrize(
    "judge", [detect_bots, pace_profiles], ids=lambda func: func.__name__
)
def test_bot_detection_with_skewed_user_id_uses_small_tasks(
    events, assert_small_tasks, judge
):
    assert_small_tasks(lambda: judge(_with_hot_key(events, "user_id")))
