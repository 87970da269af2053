"""Shuffle volume of the daily-layer jobs when no table is small enough to broadcast."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, rand, spark_partition_id, xxhash64

from shopstrata import sizing
from shopstrata.jobs.erasure import erase_accounts
from shopstrata.jobs.incremental import DailyLayers
from shopstrata.plans.gold import daily_sales
from shopstrata.plans.silver import enrich, with_event_date
from shopstrata.session import materialize
from shopstrata.sources import file_order
from tests import rows
from tests.rows import to_multiset
from tests.workload import (
    EVENT_COUNT,
    generate_catalog,
    generate_events,
    recorded_stages,
    count_shuffled_rows,
)


@pytest.fixture
def daily(spark, layers, as_if_huge):
    daily_layers = DailyLayers(spark, layers)
    daily_layers.initialize(generate_events(spark), generate_catalog(spark))
    return daily_layers


def assert_matches_full_refresh(daily, events):
    silver = enrich(events, daily.products.read())
    expected_by_table = {
        daily.events: events,
        daily.silver: silver,
        daily.gold: daily_sales(silver),
    }
    for table, expected in expected_by_table.items():
        assert to_multiset(table.read().select(expected.columns)) == to_multiset(
            expected
        )


@pytest.mark.parametrize("id_type", ["bigint", "int", "string"])
def test_join_by_day_matches_plain_join_and_mitigates_skew(spark, monkeypatch, id_type):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    skewed_id = expr(
        "CASE event_id % 4 WHEN 0 THEN 5 WHEN 1 THEN null ELSE product_id END"
    )
    events = with_event_date(generate_events(spark).withColumn("product_id", skewed_id))
    catalog = generate_catalog(spark).withColumn(
        "product_id", col("product_id").cast(id_type)
    )
    catalog = catalog.filter("product_id < 190").union(catalog.filter("product_id < 9"))
    silver = enrich(events, catalog, by_day=True)
    assert to_multiset(silver) == to_multiset(enrich(events, catalog))
    assert (
        max(to_multiset(silver.select(spark_partition_id())).values())
        < 0.12 * EVENT_COUNT
    )


def test_initial_load_shuffles_events_once_per_layer(spark, layers, as_if_huge):
    daily = DailyLayers(spark, layers)
    with recorded_stages(spark) as stages:
        daily.initialize(generate_events(spark), generate_catalog(spark))
    assert count_shuffled_rows(stages) < 2.5 * EVENT_COUNT
    assert {day.files for day in daily.silver.files_per_day().collect()} == {1}


def test_erasure_does_not_shuffle_rows_of_other_accounts(spark, daily):
    with recorded_stages(spark) as stages:
        erase_accounts(daily, rows.make_df(spark, "user_id int", [(3,), (4,)]))
    assert count_shuffled_rows(stages) < 0.5 * EVENT_COUNT
    assert_matches_full_refresh(
        daily, generate_events(spark).filter("user_id NOT IN (3, 4)")
    )


def test_corrections_shuffle_unchanged_events_only_for_catalog_join(spark, daily):
    events = generate_events(spark)
    is_corrected = col("event_id") % 500 == 0
    corrected = events.filter(is_corrected).withColumn("amount", lit(99.0))
    arrivals = corrected.selectExpr(
        "event_id AS arrival_id", "event_time AS arrived_at", "*"
    )
    with recorded_stages(spark) as stages:
        daily.merge_arrivals(arrivals, publish=True)
    assert count_shuffled_rows(stages) < 1.5 * EVENT_COUNT
    assert_matches_full_refresh(daily, events.filter(~is_corrected).union(corrected))


def test_catalog_changes_shuffle_events_once(spark, daily):
    changes = rows.changes(spark, (1, "2024-02-01", "upsert", 1, "Kite", "Garden", 5.0))
    with recorded_stages(spark) as stages:
        daily.apply_catalog_changes(changes)
    assert count_shuffled_rows(stages) < 1.5 * EVENT_COUNT
    assert_matches_full_refresh(daily, generate_events(spark))


def test_batch_is_shuffled_once_per_layer(spark, daily):
    events = generate_events(spark)
    with recorded_stages(spark) as stages:
        daily.apply_batch(events, "resent")
    assert count_shuffled_rows(stages) < 2.5 * EVENT_COUNT
    assert daily.apply_batch(events.filter("event_id < 0"), "empty")
    assert_matches_full_refresh(daily, events.union(events))


def test_backfill_shuffles_events_once(spark, daily):
    with recorded_stages(spark) as stages:
        daily.backfill(date(2024, 1, 1), date(2024, 1, 12))
    assert count_shuffled_rows(stages) < 1.5 * EVENT_COUNT
    assert daily.backfill(date(2023, 1, 1), date(2023, 1, 2)) == 0
    assert_matches_full_refresh(daily, generate_events(spark))


@pytest.fixture
def event_log(spark, as_if_huge, monkeypatch):
    """Time-ordered event files with some late events, null timestamps and duplicates."""
    monkeypatch.setattr(file_order, "STRETCH_ROWS", 2000)
    monkeypatch.setattr(file_order, "MIN_RUN_ROWS", 400)
    event_time = expr(
        "CASE event_id % 100 WHEN 0 THEN event_time - INTERVAL 5 DAYS WHEN 1 THEN null "
        "ELSE event_time END"
    )
    copies = expr("explode(sequence(0, int(event_id % 70 = 0)))")
    events = generate_events(spark).withColumn("event_time", event_time)
    return materialize(events.withColumn("copy", copies).drop("copy"))


def test_events_clustered_by_day_are_written_to_bronze_without_shuffle(
    spark, layers, event_log
):
    daily = DailyLayers(spark, layers)
    with recorded_stages(spark) as stages:
        daily.initialize(event_log, generate_catalog(spark))
        daily.append_to_bronze(event_log, "resent")
    assert count_shuffled_rows(stages) < 1.5 * EVENT_COUNT
    daily.backfill(date(2023, 12, 27), date(2024, 1, 12))
    assert_matches_full_refresh(daily, event_log.union(event_log))


@pytest.mark.parametrize(
    "source",
    [
        lambda df: materialize(
            df.repartition(4).sortWithinPartitions(xxhash64("event_id"))
        ),
        lambda df: df.dropDuplicates(["event_id"]),
        lambda df: df.filter(rand(0) < 0.9),
    ],
    ids=["unordered", "aggregated", "random"],
)
def test_fallback_shuffle_writes_one_file_per_day(spark, layers, event_log, source):
    daily = DailyLayers(spark, layers)
    events = source(event_log)
    daily.store_events(events)
    assert to_multiset(daily.events.read().select(events.columns)) == to_multiset(
        events
    )
    assert {day.files for day in daily.events.files_per_day().collect()} == {1}


def test_all_events_are_shuffled_when_tasks_are_too_large_to_sort(
    spark, layers, event_log, monkeypatch
):
    monkeypatch.setattr(file_order, "MAX_TASK_ROWS", 1000)
    with recorded_stages(spark) as stages:
        rows_written = DailyLayers(spark, layers).store_events(event_log)
    assert count_shuffled_rows(stages) >= rows_written == event_log.count()
