from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, xxhash64

from shopstrata.jobs import compaction
from shopstrata.jobs.incremental import DailyLayers, upsert_products
from shopstrata.jobs.queries import silver_compaction
from shopstrata.plans.gold import daily_sales
from shopstrata.plans.silver import enrich
from shopstrata.schemas import EVENT_COLUMNS, GOLD_COLUMNS
from shopstrata.sources.daily_tables import DailyTable
from tests import rows
from tests.comparison import assert_same_table, exact
from tests.rows import to_multiset, with_failing_partition
from tests.stops import PUBLISH_CRASH_POINTS, Stopped, stop_after, stop_during_overwrite

MEGABYTE = 1024 * 1024

HISTORY = [
    (1, 1, "purchase", 1, 5.0, "2024-01-01 10:00"),
    (2, 2, "purchase", 2, 7.0, "2024-01-02 10:00"),
    (3, 2, "view", 1, 0.0, "2024-01-02 11:00"),
    (4, 3, "purchase", 2, 9.0, "2024-01-03 10:00"),
]
BATCH = [
    (5, 1, "purchase", 1, 2.0, "2024-01-01 12:00"),
    (5, 1, "purchase", 1, 2.0, "2024-01-01 12:00"),
    (6, 4, "view", 1, 0.0, "2024-01-03 12:00"),
    (7, 4, "purchase", 9, 3.0, "2024-01-04 12:00"),
    (8, 4, "purchase", 1, 3.0, None),
]


@pytest.fixture
def daily(spark, layers):
    daily_layers = DailyLayers(spark, layers)
    products_df = rows.products(
        spark, (1, "Kite", "Toys", 5.0), (2, "Pan", "Kitchen", 7.0)
    )
    daily_layers.initialize(rows.events(spark, *HISTORY), products_df)
    return daily_layers


def _get_files_by_day(table):
    files_df = (
        table.read().groupBy(F.day(table.day_column)).agg(F.max("_metadata.file_path"))
    )
    return dict(files_df.collect())


def _get_rewritten_days(table, files_before):
    return {
        day
        for day, path in _get_files_by_day(table).items()
        if files_before.get(day) != path
    }


def _assert_matches_full_refresh(spark, daily, events):
    silver_df = enrich(rows.events(spark, *events), daily.products.read())
    assert to_multiset(daily.events.read().select(*EVENT_COLUMNS)) == to_multiset(
        rows.events(spark, *events)
    )
    assert to_multiset(daily.silver.read().select(silver_df.columns)) == to_multiset(
        silver_df
    )
    assert to_multiset(daily.gold.read().select(*GOLD_COLUMNS)) == to_multiset(
        daily_sales(silver_df)
    )


def test_batch_rewrites_only_affected_gold_partitions_and_is_idempotent(spark, daily):
    files_before = _get_files_by_day(daily.gold)
    assert daily.apply_batch(rows.events(spark, *BATCH), "b1")
    assert _get_rewritten_days(daily.gold, files_before) == {1, 4}
    assert not daily.apply_batch(rows.events(spark, *BATCH), "b1")
    _assert_matches_full_refresh(spark, daily, HISTORY + BATCH)


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stop_after(DailyTable, "append_once", calls=1),
        lambda: stop_after(DailyTable, "append_once", calls=2),
        stop_during_overwrite,
    ],
    ids=["after bronze", "after silver", "within gold"],
)
def test_batch_retried_after_crash_is_applied_exactly_once(spark, daily, stop):
    with stop(), pytest.raises(Stopped):
        daily.apply_batch(rows.events(spark, *BATCH), "b1")
    assert daily.apply_batch(rows.events(spark, *BATCH), "b1")
    _assert_matches_full_refresh(spark, daily, HISTORY + BATCH)


def test_partially_written_batch_is_completed(spark, daily):
    daily.append_to_bronze(rows.events(spark, BATCH[0], BATCH[3]), "b1")
    daily.apply_batch(rows.events(spark, *BATCH), "b1")
    _assert_matches_full_refresh(spark, daily, HISTORY + BATCH)


def test_backfill_rewrites_only_requested_date_range(spark, daily):
    files_before = _get_files_by_day(daily.gold)
    daily.append_to_bronze(rows.events(spark, *BATCH), "late")
    for _ in range(2):
        daily.backfill(date(2023, 12, 30), date(2024, 1, 2))
    assert _get_rewritten_days(daily.gold, files_before) == {1, 2}
    assert to_multiset(daily.gold.read().select("total_revenue")) == to_multiset(
        [(9.0,), (7.0,), (9.0,)]
    )


def test_correction_moves_event_and_backfill_clears_old_partition(spark, daily):
    moved_event = (1, 1, "purchase", 1, 6.0, "2024-01-03 09:00")
    arrivals_df = rows.arrivals(
        spark,
        (10, "2024-02-01", *moved_event),
        (11, "2024-01-31", 1, 1, "purchase", 1, 99.0, "2024-01-02 09:00"),
        (12, "2024-02-01", None, 1, "view", 1, 0.0, "2024-01-02 09:00"),
    )
    assert daily.merge_arrivals(arrivals_df) == {date(2024, 1, 1), date(2024, 1, 3)}
    daily.merge_arrivals(arrivals_df)
    assert to_multiset(
        daily.unmerged_arrivals.read().select("arrival_id")
    ) == to_multiset([(12,)])
    daily.backfill(date(2024, 1, 1), date(2024, 1, 3))
    _assert_matches_full_refresh(spark, daily, [moved_event, *HISTORY[1:]])


@pytest.mark.parametrize("calls", [1, 2])
def test_correction_retried_after_crash_updates_old_partition(spark, daily, calls):
    moved_event = (1, 1, "purchase", 1, 6.0, "2024-01-03 09:00")
    arrivals_df = rows.arrivals(spark, (10, "2024-02-01", *moved_event))
    with stop_after(DailyTable, "overwrite_days", calls), pytest.raises(Stopped):
        daily.merge_arrivals(arrivals_df, publish=True)
    daily.merge_arrivals(arrivals_df, publish=True)
    _assert_matches_full_refresh(spark, daily, [moved_event, *HISTORY[1:]])


@pytest.mark.parametrize("order", ["ABA", "BA", "BBAB"])
def test_merge_arrivals_is_order_independent(spark, daily, order):
    latest_event = (1, 1, "purchase", 1, 3.0, "2024-01-02 09:00")
    arrivals = {
        "A": (11, "2024-02-01 10:00", 1, 1, "purchase", 1, 2.0, None),
        "B": (10, "2024-02-01 11:00", *latest_event),
    }
    for name in order:
        daily.merge_arrivals(rows.arrivals(spark, arrivals[name]), publish=True)
    _assert_matches_full_refresh(spark, daily, [latest_event, *HISTORY[1:]])


@pytest.mark.parametrize("stop", PUBLISH_CRASH_POINTS)
def test_interrupted_merge_leaves_exactly_one_version_of_moved_event(
    spark, daily, stop
):
    moved_event = (1, 1, "purchase", 1, 6.0, "2024-01-03 09:00")
    daily.merge_arrivals(rows.arrivals(spark))
    with stop(), pytest.raises(Stopped):
        daily.merge_arrivals(rows.arrivals(spark, (10, "2024-02-01", *moved_event)))
    assert to_multiset(daily.events.read().select(*EVENT_COLUMNS)) in [
        to_multiset(rows.events(spark, version, *HISTORY[1:]))
        for version in (HISTORY[0], moved_event)
    ]


def test_late_arriving_change_does_not_overwrite_newer_change(spark, daily):
    march_changes = [
        (1, "2024-03-01", "upsert", 1, "Kite", "Garden", 5.0),
        (2, "2024-03-01", "delete", 2, None, None, None),
    ]
    january_changes = [
        (2 + i, "2024-01-01", "upsert", i, "Old", "Old", 1.0) for i in (1, 2)
    ]
    for changes in (march_changes, january_changes):
        upsert_products(daily.products, rows.changes(spark, *changes))
    assert to_multiset(daily.products.read()) == to_multiset(
        [(1, "Kite", "Garden", 5.0)]
    )


def test_noop_upsert_rewrites_no_files(spark, daily):
    files_before = _get_files_by_day(daily.silver)
    changes_df = rows.changes(
        spark, (1, "2024-02-01", "upsert", 1, "Kite", "Toys", 5.0)
    )
    assert daily.apply_catalog_changes(changes_df) == 0
    assert _get_files_by_day(daily.silver) == files_before


def test_failed_merges_leave_tables_readable(spark, daily):
    with pytest.raises(SparkRuntimeException):
        daily.merge_arrivals(with_failing_partition(rows.arrivals(spark)))
    changes_df = rows.changes(
        spark, (1, "2024-02-01", "upsert", 1, "Kite", "Garden", 5.0)
    )
    with pytest.raises(SparkRuntimeException):
        upsert_products(
            daily.products, changes_df.withColumn("name", raise_error("failed"))
        )
    _assert_matches_full_refresh(spark, daily, HISTORY)


def test_catalog_changes_rewrite_only_affected_partitions(spark, daily):
    silver_before = _get_files_by_day(daily.silver)
    gold_before = _get_files_by_day(daily.gold)
    daily.apply_catalog_changes(
        rows.changes(spark, (1, "2024-02-01", "upsert", 1, "Kite", "Garden", 5.0))
    )
    assert _get_rewritten_days(daily.silver, silver_before) == {1, 2}
    assert _get_rewritten_days(daily.gold, gold_before) == {1}
    _assert_matches_full_refresh(spark, daily, HISTORY)
    assert daily.gold.read().filter("category = 'Toys'").isEmpty()


def test_interrupted_restatement_can_be_retried(spark, daily):
    deletes_df = rows.changes(spark, (1, "2024-02-01", "delete", 1, None, None, None))
    with stop_during_overwrite(), pytest.raises(Stopped):
        daily.apply_catalog_changes(deletes_df)
    daily.apply_catalog_changes(deletes_df)
    _assert_matches_full_refresh(spark, daily, HISTORY)


@pytest.mark.parametrize(
    ("files", "megabytes", "wanted"),
    [
        (1, 5, 1),
        (2, 127, 1),
        (9, 130, 1),
        (4, 130, 4),
        (400, 1280, 10),
        (10, 1280, 10),
        (2, 1280, 10),
    ],
)
def test_compute_target_file_count(files, megabytes, wanted):
    assert compaction.compute_target_file_count(files, megabytes * MEGABYTE) == wanted


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, daily
):
    daily.apply_batch(rows.events(spark, *BATCH), "b1")
    files_before = _get_files_by_day(daily.silver)
    with stop_during_overwrite(), pytest.raises(Stopped):
        compaction.compact(daily.silver)
    compaction.compact(daily.silver)
    assert _get_rewritten_days(daily.silver, files_before) == {1, 3}
    assert {stats.files for stats in daily.silver.files_per_day().collect()} == {1}
    _assert_matches_full_refresh(spark, daily, HISTORY + BATCH)


def test_compaction_splits_large_partition_into_files_near_target_size(spark, layers):
    table = DailyTable(spark, layers.silver, "day")
    target_bytes = MEGABYTE // 8
    random_df = spark.range(60_000).select(
        xxhash64("id").alias("n"), lit(date(2024, 1, 1)).alias("day")
    )
    table.replace(random_df)
    compaction.compact(table, target_bytes)
    (stats,) = table.files_per_day().collect()
    assert (
        stats.files > 1
        and target_bytes / 2 < stats.bytes / stats.files < 2 * target_bytes
    )
    assert compaction.compact(table, target_bytes) == {}
    assert to_multiset(table.read()) == to_multiset(random_df)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_appended_silver_is_compacted_to_one_file_per_day(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    stats_df = silver_compaction(spark, data_dir)
    assert_same_table(
        stats_df.drop("files_before", "files_after"),
        exact("jobs", "arriving_silver_by_day", data_dir),
    )
    assert stats_df.filter(
        "files_after <> 1 OR files_before NOT BETWEEN 1 AND 3"
    ).isEmpty()
