from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shopstrata import session
from shopstrata.sources.daily_tables import DailyTable
from shopstrata.sources.files import read_marker, write_marker
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import MissingTableError, Table
from tests.rows import to_multiset, with_failing_partition, make_df
from tests.stops import (
    PUBLISH_CRASH_POINTS,
    Stopped,
    stop_after,
    crash_at_statement,
    stop_during_overwrite,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def _make_int_df(spark, *values):
    return make_df(spark, "n int", [(value,) for value in values])


def _make_dated_df(spark, *rows):
    return make_df(spark, "n int, day date", rows)


def _drop_catalog_entry(spark, table):
    """Drop the table's catalog entry but keep its files, simulating the end of a session."""
    spark.sql(f"DROP TABLE {table.name}")


@pytest.fixture
def table(spark, layers):
    return Table(spark, layers.silver)


@pytest.fixture
def daily(spark, layers):
    daily_table = DailyTable(spark, layers.silver, "day")
    daily_table.replace(_make_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, None)))
    return daily_table


def test_replace_overwrites_data_and_schema(spark, table):
    assert table.replace(_make_int_df(spark, 1, 2)) == 2
    assert table.replace(_make_int_df(spark, 3)) == 1
    assert to_multiset(spark.table(table.name)) == to_multiset([(3,)])
    table.replace(make_df(spark, "`odd name` string, m int", [("x", 1)]))
    assert spark.table(table.name).first().asDict() == {"odd name": "x", "m": 1}


def test_table_can_be_repeatedly_replaced_from_itself(spark, table):
    table.replace(_make_int_df(spark, 1))
    for _ in range(3):
        table.replace(table.read().select((col("n") * 2).alias("n")))
    assert to_multiset(table.read()) == to_multiset([(8,)])


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.replace(_make_int_df(spark, 0))
    table.replace(_make_int_df(spark, 1))
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_partition(_make_int_df(spark, 2)))
    assert to_multiset(table.read()) == to_multiset([(1,)])
    _drop_catalog_entry(spark, table)
    assert to_multiset(table.read()) == to_multiset([(1,)])


def test_reader_keeps_snapshot_when_next_version_is_published(spark, table):
    table.replace(_make_int_df(spark, 1))
    snapshot = table.read()
    table.replace(_make_int_df(spark, 2))
    assert to_multiset(snapshot) == to_multiset([(1,)])


def test_reading_missing_table_raises(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    with pytest.raises(MissingTableError):
        Table(spark, "no_such_schema.events").read()


def test_three_part_names(spark, tmp_path):
    layers = Layers.with_prefix("spark_catalog.three_part_", str(tmp_path))
    layers.create_schemas(spark)
    table = Table(spark, layers.gold)
    table.replace(_make_int_df(spark, 1))
    table.replace(_make_dated_df(spark, (2, MONDAY)))
    assert to_multiset(spark.table(layers.gold)) == to_multiset([(2, MONDAY)])


def test_linked_files_are_never_changed(spark, table, tmp_path):
    path = str(tmp_path / "given")
    df = _make_int_df(spark, 1)
    df.write.parquet(path)
    table.link(path, df.schema)
    with pytest.raises(ValueError, match="was not written"):
        table.append(_make_int_df(spark, 2))
    table.replace(_make_int_df(spark, 3))
    assert to_multiset(table.read()) == to_multiset([(3,)])
    assert to_multiset(spark.read.parquet(path)) == to_multiset([(1,)])


def test_externally_created_table_can_be_read_and_replaced(spark, table):
    _make_int_df(spark, 1).write.saveAsTable(table.name)
    for _ in range(2):
        table.replace(table.read().select((col("n") + 1).alias("n")))
    table.replace(table.read().withColumn("m", lit(0)))
    assert to_multiset(table.read()) == to_multiset([(3, 0)])


def test_overwrite_days_leaves_other_partitions_unchanged(spark, daily):
    files_before = daily.read_days([None]).select("_metadata.file_path").collect()
    df = _make_dated_df(spark, (10, MONDAY), (50, FRIDAY), (99, None))
    assert daily.overwrite_days([MONDAY, TUESDAY, FRIDAY, date(2030, 1, 1)], df) == 2
    expected = to_multiset([(10, MONDAY), (50, FRIDAY), (3, None)])
    assert to_multiset(daily.read()) == expected
    assert (
        daily.read_days([None]).select("_metadata.file_path").collect() == files_before
    )
    _drop_catalog_entry(spark, daily)
    assert to_multiset(daily.read()) == expected


def test_null_partition_can_be_rewritten_and_removed(daily):
    daily.rewrite_days([None], lambda df: df.withColumn("n", lit(4)))
    assert to_multiset(daily.read_days([None])) == to_multiset([(4, None)])
    daily.rewrite_days([None], lambda df: df.limit(0))
    assert to_multiset(daily.read()) == to_multiset([(1, MONDAY), (2, TUESDAY)])


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, daily):
    with session.settings_applied(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        daily.replace(_make_dated_df(spark, (4, TUESDAY)))
        daily.replace(_make_dated_df(spark, (5, FRIDAY)))
    assert to_multiset(daily.read()) == to_multiset([(5, FRIDAY)])


def test_large_partition_is_split_across_tasks_when_session_disables_aqe(spark, daily):
    day = when(col("id") < 8, lit(TUESDAY)).otherwise(lit(MONDAY))
    df = spark.range(100_000, numPartitions=8).select(
        F.hash("id").alias("n"), day.alias("day")
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session.settings_applied(spark, settings):
        daily.replace(df)
    assert to_multiset(daily.files_per_day().drop("bytes")) == to_multiset(
        [(MONDAY, 8), (TUESDAY, 1)]
    )


@pytest.mark.parametrize(
    "stop",
    [*PUBLISH_CRASH_POINTS, lambda: stop_after(Table, "_add_partitions", calls=2)],
)
@pytest.mark.parametrize("new_process", [False, True])
def test_rewrite_days_is_atomic_at_every_crash_point(spark, daily, stop, new_process):
    def move_rows(df):
        day = when(col("n") == 1, lit(TUESDAY)).otherwise(lit(FRIDAY))
        return df.select((col("n") + 10).alias("n"), day.alias("day"))

    days = [MONDAY, TUESDAY, FRIDAY, None]
    old = to_multiset(daily.read())
    new = to_multiset([(11, TUESDAY), (12, FRIDAY), (13, FRIDAY)])
    with stop(), pytest.raises(Stopped):
        daily.rewrite_days(days, move_rows, once_for="move")
    assert to_multiset(spark.table(daily.name)) in (old, new)
    if new_process:
        _drop_catalog_entry(spark, daily)
    assert to_multiset(daily.read()) in (old, new)
    daily.rewrite_days(days, move_rows, once_for="move")
    assert to_multiset(spark.table(daily.name)) == new
    assert spark.sql(f"SHOW PARTITIONS {daily.name}").count() == 2


def test_table_recovers_from_crash_during_catalog_swap(spark, daily):
    with crash_at_statement(" RENAME TO "), pytest.raises(Stopped):
        daily.replace(_make_dated_df(spark, (5, FRIDAY)))
    assert to_multiset(daily.read()) == to_multiset([(5, FRIDAY)])


def test_append_does_not_expose_deleted_or_uncommitted_rows(spark, daily):
    daily.overwrite_days([MONDAY], _make_dated_df(spark))
    with stop_during_overwrite(), pytest.raises(Stopped):
        daily.overwrite_days([FRIDAY], _make_dated_df(spark, (50, FRIDAY)))
    new_rows = [(7, MONDAY), (8, TUESDAY), (9, FRIDAY)]
    daily.append(_make_dated_df(spark, *new_rows))
    assert to_multiset(daily.read()) == to_multiset(
        [*new_rows, (2, TUESDAY), (3, None)]
    )
    assert dict(daily.files_per_day().drop("bytes").collect())[MONDAY] == 1


def test_rows_are_sorted_within_file(spark, layers):
    table = DailyTable(spark, layers.silver, "day", sort_by=["n"])
    table.replace(_make_dated_df(spark, *[(n * 7 % 10, MONDAY) for n in range(10)]))
    assert [row.n for row in table.read().collect()] == list(range(10))


@pytest.mark.parametrize("table_format", ["orc", "json"])
@pytest.mark.parametrize("partitioning", [(), ("day",), ("day", "half")])
def test_replace_preserves_format_and_partitioning(
    spark, table, table_format, partitioning
):
    def make_input_df(*rows):
        return _make_dated_df(spark, *rows).withColumn("half", col("n") % 2)

    make_input_df((1, MONDAY)).write.saveAsTable(
        table.name, table_format, partitionBy=[*partitioning]
    )
    for day in (TUESDAY, FRIDAY):
        assert table.replace(make_input_df((2, day))) == 1
    with pytest.raises(SparkRuntimeException):
        table.replace(with_failing_partition(make_input_df()))
    layout = table.layout()
    assert (layout.format, layout.partition_columns) == (table_format, partitioning)
    assert to_multiset(
        spark.table(table.name).select("n", "day", "half")
    ) == to_multiset([(2, FRIDAY, 0)])


def test_rewrite_with_idempotency_key_is_applied_once(daily):
    def add_ten(df):
        return df.withColumn("n", col("n") + 10)

    daily.rewrite_days([MONDAY], add_ten, once_for="batch 1")
    daily.rewrite_days([MONDAY], lambda df: df)
    daily.rewrite_days([MONDAY], add_ten, once_for="batch 1")
    assert to_multiset(daily.read_days([MONDAY])) == to_multiset([(11, MONDAY)])


def test_overwrite_days_rejects_unpartitioned_table(spark, table):
    table.replace(_make_dated_df(spark, (1, MONDAY)))
    with pytest.raises(ValueError, match="partitioned by day"):
        DailyTable(spark, table.name, "day").overwrite_days(
            [MONDAY], _make_dated_df(spark)
        )


def test_truncated_or_missing_marker_reads_as_empty(spark, tmp_path):
    write_marker(spark, str(tmp_path / "whole"), {"version": 2})
    # Simulate a truncated marker file.
    (tmp_path / "cut").write_text('{"vers')
    actual = [
        read_marker(spark, str(tmp_path / name)) for name in ("whole", "cut", "absent")
    ]
    assert actual == [{"version": 2}, {}, {}]
