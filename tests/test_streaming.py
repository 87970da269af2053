"""Tests for stream restarts and late events. All final outputs are compared with SQL elsewhere."""

import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from shopstrata.operators.skew import HotKeys
from shopstrata.plans.visits import SESSION_COLUMNS
from shopstrata.sources.daily_tables import DailyTable
from shopstrata.sources.tables import Table
from shopstrata.streaming import journeys, monitors
from shopstrata.streaming import layers as streamed
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.sinks import StreamRunner
from tests import rows
from tests.awkward_shop import EVENT_HEADER
from tests.rows import at, to_multiset
from tests.stops import PUBLISH_CRASH_POINTS, stop_after


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def streams(tmp_path):
    return StreamRunner(str(tmp_path / "checkpoints"))


@pytest.fixture
def catalog(spark):
    return rows.products(spark, (1, "Kite", "Toys", 5.0))


def _make_arrival(
    event_id, event_time, event_type="purchase", user=1, arrived="2024-01-09"
):
    return event_id, arrived, event_id, user, event_type, 1, 2.5, event_time


def _run(streams, job, *args):
    job(streams, *args)
    streams.wait()


def _delete_last_commit(streams):
    """Delete the last checkpoint commit to simulate a crash just after its batch was written."""
    last_commit = max(Path(streams.checkpoints).glob("*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_landing_files_are_ingested_exactly_once(spark, layers, streams, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("a.csv", "b.csv"):
        (landing / name).write_text(
            f"{EVENT_HEADER}\n1,2,view,3,0.0,2024-01-01 00:00:00\n"
        )
        _run(streams, streamed.ingest_files, spark, str(landing), layers.events)
    _delete_last_commit(streams)
    _run(streams, streamed.ingest_files, spark, str(landing), layers.events)
    actual = Table(spark, layers.events).read().select("file_name")
    assert to_multiset(actual) == to_multiset([("a.csv",), ("b.csv",)])


def test_ingestion_preserves_min_and_max_timestamps(spark, layers, streams, tmp_path):
    times = ["0001-01-01 00:00:00", "9999-12-31 23:59:59"]
    landing = tmp_path / "landing"
    landing.mkdir()
    lines = [EVENT_HEADER, *(f"1,2,view,3,0.0,{time}" for time in times)]
    (landing / "a.csv").write_text("\n".join(lines))
    _run(streams, streamed.ingest_files, spark, str(landing), layers.events)
    actual = Table(spark, layers.events).read().selectExpr("string(event_time)")
    assert to_multiset(actual) == to_multiset(zip(times))


def _backdate(files):
    for file in files:
        os.utime(file, (0, at("2020-01-01").timestamp()))


def test_file_with_old_modification_time_is_ingested_exactly_once(
    spark, layers, streams, inbox, catalog, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in (1, 2):
        existing_files = set(tmp_path.glob("*/*.*"))
        (landing / f"{i}.csv").write_text(f"{EVENT_HEADER}\n{i}\n")
        inbox.deliver(rows.arrivals(spark, _make_arrival(i, "2024-01-01")))
        _backdate(set(tmp_path.glob("*/*.*")) - existing_files if i == 2 else ())
        for _ in range(i):
            _run(streams, streamed.ingest_files, spark, str(landing), layers.events)
            _run(streams, streamed.enrich_events, inbox, catalog, layers.silver)
    for table in (layers.events, layers.silver):
        assert to_multiset(
            Table(spark, table).read().select("event_id")
        ) == to_multiset([(1,), (2,)])


def _inbox_jobs(spark, layers, catalog):
    return {
        "silver": (streamed.enrich_events, catalog, layers.gold),
        "gold": (streamed.maintain_gold, catalog, layers.gold),
        "close": (monitors.close_days, catalog, layers.gold, layers.silver),
        "sliding": (monitors.track_sliding_sales, catalog, layers.gold),
        "quality": (monitors.monitor_quality, catalog, layers.gold),
        "resends": (streamed.drop_resends, rows.events(spark), layers.gold),
        "sessions": (journeys.maintain_sessions, layers.gold),
        "matches": (journeys.match_carts_to_purchases, layers.gold),
    }


@pytest.mark.parametrize(
    ("name", "row_count"),
    dict(
        silver=4,
        gold=2,
        close=1,
        sliding=8,
        quality=1,
        resends=4,
        sessions=2,
        matches=2,
    ).items(),
)
def test_streams_handle_min_and_max_timestamps(
    spark, layers, streams, inbox, catalog, name, row_count
):
    job, *args = _inbox_jobs(spark, layers, catalog)[name]
    for batch_index, event_type in enumerate(["cart", "purchase"]):
        times = enumerate(["0001-01-01 00:00", "9999-12-31 23:59:59"], 2 * batch_index)
        inbox.deliver(
            rows.arrivals(
                spark, *[_make_arrival(i, time, event_type) for i, time in times]
            )
        )
        _run(streams, job, inbox, *args)
    assert Table(spark, layers.gold).read().count() == row_count


@pytest.mark.parametrize("name", ["silver", "close", "sliding", "quality"])
def test_stream_started_on_old_backlog_salts_hot_product_key(
    spark, layers, streams, inbox, catalog, as_if_huge, name
):
    job, *args = _inbox_jobs(spark, layers, catalog)[name]
    inbox.deliver(
        rows.arrivals(spark, *[_make_arrival(i, "2024-01-09") for i in range(50)])
    )
    _backdate(Path(inbox.path).iterdir())
    with mock.patch.object(
        HotKeys, "spread", autospec=True, side_effect=HotKeys.spread
    ) as spread_spy:
        _run(streams, job, inbox, *args)
    assert ("product_id",) in [call.args[0].keys for call in spread_spy.call_args_list]


def test_batch_does_not_rewrite_unaffected_session_partitions(
    spark, layers, streams, inbox
):
    files = []
    for user in (1, 2):
        inbox.deliver(
            rows.arrivals(spark, _make_arrival(user, f"2024-01-0{user}", user=user))
        )
        _run(streams, journeys.maintain_sessions, inbox, layers.silver)
        sessions = Table(spark, layers.silver).read()
        files.append(
            sessions.filter("user_id = 1").select("_metadata.file_path").collect()
        )
    assert files[0] == files[1]


def test_stream_rejects_table_written_by_batch_job(
    spark, layers, streams, catalog, tmp_path
):
    Table(spark, layers.silver).replace(catalog)
    with pytest.raises(ValueError, match="no stream wrote"):
        streamed.ingest_files(streams, spark, str(tmp_path), layers.silver)


def test_batch_append_to_streaming_sink_is_rejected(spark, layers, streams, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(f"{EVENT_HEADER}\n1\n")
    _run(
        streams, streamed.ingest_files, spark, str(tmp_path / "landing"), layers.events
    )
    bronze = Table(spark, layers.events)
    with pytest.raises(ValueError, match="its stream writes"):
        bronze.append(bronze.read())


@pytest.mark.parametrize(
    "stop", [*PUBLISH_CRASH_POINTS, lambda: stop_after(DailyTable, "append_once")]
)
def test_gold_counts_distinct_buyers_across_batches_and_crashes(
    spark, layers, streams, inbox, catalog, stop
):
    job = (streamed.maintain_gold, inbox, catalog, layers.gold)
    inbox.deliver(rows.arrivals(spark, _make_arrival(1, "2024-01-01 10:00")))
    _run(streams, *job)
    inbox.deliver(
        rows.arrivals(
            spark,
            _make_arrival(2, "2024-01-01 09:00"),
            _make_arrival(3, "2024-01-01", user=2),
        )
    )
    with stop(), pytest.raises(StreamingQueryException):
        _run(streams, *job)
    _run(streams, *job)
    gold = Table(spark, layers.gold).read()
    assert to_multiset(
        gold.select("total_revenue", "total_orders", "unique_buyers")
    ) == to_multiset([(7.5, 3, 2)])


@pytest.mark.parametrize(
    "stop", [*PUBLISH_CRASH_POINTS, lambda: stop_after(DailyTable, "rewrite_days")]
)
def test_late_event_merges_sessions_across_midnight_exactly_once(
    spark, layers, streams, inbox, stop
):
    job = (journeys.maintain_sessions, inbox, layers.silver)
    inbox.deliver(
        rows.arrivals(
            spark,
            _make_arrival(1, "2024-01-01 23:40"),
            _make_arrival(2, "2024-01-02 00:40"),
        )
    )
    _run(streams, *job)
    assert Table(spark, layers.silver).read().count() == 2

    inbox.deliver(rows.arrivals(spark, _make_arrival(3, "2024-01-02 00:10", "view")))
    with stop(), pytest.raises(StreamingQueryException):
        _run(streams, *job)
    _run(streams, *job)
    assert to_multiset(
        Table(spark, layers.silver).read().select(*SESSION_COLUMNS)
    ) == to_multiset([(1, at("2024-01-01 23:40"), at("2024-01-02 00:40"), 3, 2, 5.0)])


@pytest.mark.parametrize(
    "stop", [*PUBLISH_CRASH_POINTS, lambda: stop_after(DailyTable, "rewrite_days")]
)
def test_retried_batch_preserves_other_windows_in_partition(
    spark, layers, streams, inbox, catalog, stop
):
    job = (monitors.track_sliding_sales, inbox, catalog, layers.gold)
    inbox.deliver(rows.arrivals(spark, _make_arrival(1, "2024-01-01 10:00")))
    _run(streams, *job)
    inbox.deliver(rows.arrivals(spark, _make_arrival(2, "2024-01-01 10:45")))
    with stop(), pytest.raises(StreamingQueryException):
        _run(streams, *job)
    _run(streams, *job)
    windows = Table(spark, layers.gold).read().orderBy("window_start").collect()
    assert [window.orders for window in windows] == [1, 1, 1, 2, 1, 1, 1]


def test_new_event_extends_multi_day_session(spark, layers, streams, inbox):
    times = [
        at("2024-01-01 23:00") + timedelta(minutes=30 * step) for step in range(196)
    ]
    for batch in (times[:-1], times[-1:]):
        inbox.deliver(
            rows.arrivals(
                spark, *[_make_arrival(times.index(time), time) for time in batch]
            )
        )
        _run(streams, journeys.maintain_sessions, inbox, layers.silver)
    sessions = (
        Table(spark, layers.silver)
        .read()
        .select("session_start", "session_end", "orders")
    )
    assert to_multiset(sessions) == to_multiset(
        [(times[0], at("2024-01-06 00:30"), 196)]
    )


def test_reused_batch_ids_are_not_skipped_after_checkpoint_reset(
    spark, layers, streams, tmp_path
):
    for i in (1, 2):
        inbox = Inbox(spark, str(tmp_path / f"inbox{i}"))
        inbox.deliver(rows.arrivals(spark, _make_arrival(i, f"2024-01-01 10:0{i}")))
        _run(streams, journeys.maintain_sessions, inbox, layers.silver)
        Path(streams.checkpoints).rename(tmp_path / f"retired{i}")
    assert Table(spark, layers.silver).read().first().event_count == 2


def test_running_stream_processes_new_arrivals(spark, layers, inbox, catalog, tmp_path):
    streams = StreamRunner(str(tmp_path / "checkpoints"), interval="100 milliseconds")
    inbox.deliver(rows.arrivals(spark, _make_arrival(1, "2024-01-01")))
    monitors.monitor_quality(streams, inbox, catalog, layers.gold)
    try:
        (query,) = spark.streams.active
        query.processAllAvailable()
        inbox.deliver(rows.arrivals(spark, _make_arrival(2, None)))
        query.processAllAvailable()
    finally:
        streams.stop()
    metrics = Table(spark, layers.gold).read().first()
    assert (metrics.arrivals, metrics.invalid_rows, metrics.passed) == (2, 1, False)


def test_deduplication_state_persists_after_crash(spark, layers, streams, inbox):
    old = _make_arrival(1, "2020-01-01")
    new = _make_arrival(2, "2024-01-01")
    job = (streamed.drop_resends, inbox, rows.events(spark, old[2:]), layers.events)
    inbox.deliver(rows.arrivals(spark, old, new))
    with stop_after(DailyTable, "append"), pytest.raises(StreamingQueryException):
        _run(streams, *job)
    inbox.deliver(rows.arrivals(spark, new, _make_arrival(2, "2024-01-01", user=None)))
    _run(streams, *job)
    actual = Table(spark, layers.events).read().select("event_id", "user_id")
    assert to_multiset(actual) == to_multiset([(2, 1), (2, None)])


def test_purchase_matches_late_arriving_cart(spark, layers, streams, inbox):
    job = (journeys.match_carts_to_purchases, inbox, layers.silver)
    inbox.deliver(
        rows.arrivals(
            spark, _make_arrival(1, "2024-01-02 10:00"), _make_arrival(2, "2025-06-01")
        )
    )
    _run(streams, *job)
    carts = [
        _make_arrival(3, "2024-01-01 10:00", "cart"),
        _make_arrival(4, "2024-01-01 09:59:59.999999", "cart"),
    ]
    inbox.deliver(rows.arrivals(spark, *carts))
    _run(streams, *job)
    _delete_last_commit(streams)
    _run(streams, *job)
    pairs = (
        Table(spark, layers.silver)
        .read()
        .select("cart_arrival_id", "purchase_arrival_id")
    )
    assert to_multiset(pairs) == to_multiset([(3, 1)])


def test_daily_close_cutoff_is_exactly_2am(spark, layers, streams, inbox, catalog):
    inbox.deliver(
        rows.arrivals(
            spark,
            _make_arrival(1, "2024-03-09 23:00", arrived="2024-03-10 01:59:59.999999"),
            _make_arrival(2, "2024-03-09 23:00", arrived="2024-03-10 02:00:00"),
        )
    )
    _run(streams, monitors.close_days, inbox, catalog, layers.gold, layers.silver)
    assert Table(spark, layers.gold).read().first().closed_orders == 1
    assert to_multiset(
        Table(spark, layers.silver).read().select("arrival_id")
    ) == to_multiset([(2,)])


def test_starting_stream_leaves_spark_session_unchanged(
    spark, layers, streams, inbox, catalog
):
    inbox.deliver(rows.arrivals(spark, _make_arrival(1, "2024-01-01")))
    before = spark.conf.getAll
    _run(streams, monitors.close_days, inbox, catalog, layers.gold, layers.silver)
    assert spark.conf.getAll == before
    assert not spark.streams.active
