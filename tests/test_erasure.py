"""Tests for erasing account data from the bronze, silver and gold layers."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shopstrata.jobs.erasure import (
    erase_accounts,
    build_erasure_report,
    compute_layer_totals,
)
from shopstrata.jobs.incremental import DailyLayers
from shopstrata.plans.gold import daily_sales
from shopstrata.plans.silver import enrich
from shopstrata.sources import tables
from shopstrata.sources.daily_tables import DailyTable
from tests import rows
from tests.rows import to_multiset
from tests.stops import Stopped, stop_after

RETAINED_EVENTS = [
    (1, 1, "purchase", 1, 5.0, "2024-01-01 10:00"),
    (2, None, "purchase", 1, 2.0, "2024-01-01 11:00"),
    (3, 1, "purchase", 1, 4.0, "2024-01-03 10:00"),
]
ERASED_EVENTS = [
    (4, 2, "purchase", 1, 7.0, "2024-01-01 12:00"),
    (5, 2, "purchase", 1, 9.0, "2024-01-02 10:00"),
    (None, 2, "purchase", 1, 1.0, "2024-01-02 10:00"),
    (6, 2, "view", 1, 0.0, None),
]


@pytest.fixture
def daily(spark, layers):
    daily_layers = DailyLayers(spark, layers)
    products_df = rows.products(spark, (1, "Kite", "Toys", 5.0))
    daily_layers.initialize(
        rows.events(spark, *RETAINED_EVENTS, *ERASED_EVENTS), products_df
    )
    return daily_layers


@pytest.fixture
def closed(spark):
    return rows.make_df(
        spark, "user_id long, amount long", [(2, 0), (2, 1), (None, 0), (99, 0)]
    )


def assert_matches_full_refresh(spark, daily):
    events_df = rows.events(spark, *RETAINED_EVENTS)
    silver_df = enrich(events_df, daily.products.read())
    expected_by_table = {
        daily.events: events_df,
        daily.silver: silver_df,
        daily.gold: daily_sales(silver_df),
    }
    for table, expected_df in expected_by_table.items():
        assert to_multiset(table.read().select(expected_df.columns)) == to_multiset(
            expected_df
        )


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, daily, closed
):
    def get_data_files():
        layer_tables = (daily.events, daily.silver, daily.gold)
        return {path for table in layer_tables for path in table.read().inputFiles()}

    totals_before = compute_layer_totals(daily)
    files_before = get_data_files()
    erase_accounts(daily, closed)
    assert_matches_full_refresh(spark, daily)
    assert to_multiset(
        build_erasure_report(totals_before, compute_layer_totals(daily)).filter(
            "layer <> 'silver'"
        )
    ) == to_multiset(
        [
            ("bronze", None, 1, 0, 0.0, 0.0),
            ("bronze", date(2024, 1, 1), 3, 2, 14.0, 7.0),
            ("bronze", date(2024, 1, 2), 2, 0, 10.0, 0.0),
            ("bronze", date(2024, 1, 3), 1, 1, 4.0, 4.0),
            ("gold", date(2024, 1, 1), 1, 1, 14.0, 7.0),
            ("gold", date(2024, 1, 2), 1, 0, 9.0, 0.0),
            ("gold", date(2024, 1, 3), 1, 1, 4.0, 4.0),
        ]
    )
    files_after = get_data_files()
    assert files_before & files_after == {
        path for path in files_before if "2024-01-03" in path
    }
    erase_accounts(daily, closed)
    assert get_data_files() == files_after


def test_erased_rows_remain_only_in_reported_retired_directories(
    spark, layers, daily, closed
):
    null_id_arrival = (
        1,
        "2024-01-04 00:00",
        None,
        2,
        "view",
        1,
        0.0,
        "2024-01-03 10:00",
    )
    daily.merge_arrivals(rows.arrivals(spark, null_id_arrival))
    daily.silver.replace(daily.silver.read())
    retired_dirs = {
        Path(urlparse(directory).path) for directory in erase_accounts(daily, closed)
    }

    def is_retired(path):
        return not retired_dirs.isdisjoint(Path(urlparse(str(path)).path).parents)

    parquet_files = Path(urlparse(layers.location).path).rglob("*.parquet")
    files_with_erased_rows = [
        path
        for path in parquet_files
        if any(
            row.get("user_id") == 2 for row in pq.ParquetFile(path).read().to_pylist()
        )
    ]
    assert files_with_erased_rows and all(map(is_retired, files_with_erased_rows))
    for table in (daily.events, daily.silver, daily.gold, daily.unmerged_arrivals):
        assert not any(map(is_retired, table.read().inputFiles()))


@pytest.mark.parametrize(
    ("owner", "method", "calls"),
    [
        (DailyTable, "rewrite_days", 1),
        (tables, "write_marker", 2),
        (DailyTable, "_write", 3),
    ],
    ids=["after_gold", "while_publishing_silver", "before_publishing_bronze"],
)
def test_rerun_completes_erasure_after_crash(
    spark, daily, closed, owner, method, calls
):
    with stop_after(owner, method, calls), pytest.raises(Stopped):
        erase_accounts(daily, closed)
    erase_accounts(daily, closed)
    assert_matches_full_refresh(spark, daily)
