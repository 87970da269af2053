import os
import subprocess
import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shopstrata.cli import main
from shopstrata.cli.reports import REPORTS
from shopstrata.cli.streams import JOBS
from shopstrata.sources.datasets import dataset_path
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import Table
from tests.awkward_shop import EVENT_HEADER, PRODUCT_HEADER
from tests.rows import to_multiset


class CliRunner:
    """Runs CLI commands in the test Spark session against an isolated set of layers."""

    def __init__(self, spark, location):
        self.spark = spark
        self.prefix = f"cli_{uuid.uuid4().hex}_"
        self.layers = Layers.with_prefix(self.prefix, str(location))

    def __call__(self, *args):
        options = ["--location", self.layers.location, "--prefix", self.prefix]
        return main([*options, *map(str, args)], self.spark)

    def read(self, name):
        return Table(self.spark, self.prefix + name).read()

    def revenue(self):
        return to_multiset(
            self.read("gold.daily_sales_by_category").select(
                "category", "total_revenue"
            )
        )


@pytest.fixture
def run(spark, tmp_path):
    return CliRunner(spark, tmp_path / "tables")


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(name, *lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return tmp_path / name

    return write_csv


@pytest.fixture
def events(csv_file):
    return csv_file(
        "events.csv",
        EVENT_HEADER,
        "1,1,purchase,1,5.25,2024-01-01 10:00:00",
        "2,2,view,1,3.0,2024-01-01 11:00:00",
    )


@pytest.fixture
def products(csv_file):
    return csv_file("products.csv", PRODUCT_HEADER, "1,Kite,Toys,6.0")


@pytest.fixture
def changes(csv_file):
    header = f"change_id,changed_at,change_type,{PRODUCT_HEADER}"
    return csv_file(
        "changes.csv", header, "1,2024-01-01 10:30:00,upsert,1,Kite,Garden,6.0"
    )


def test_tasks_in_separate_processes_share_only_persisted_tables(
    run, events, products, tmp_path
):
    def run_in_subprocess(*args):
        options = ["--location", run.layers.location, "--prefix", run.prefix]
        command = [sys.executable, "-m", "shopstrata", *options, *args]
        environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
        return subprocess.run(
            command, cwd=tmp_path, env=environment, capture_output=True, timeout=300
        )

    run("ingest-products", products)
    run("ingest-events", events, "--mode", "text")
    result = run_in_subprocess("build-silver")
    assert result.returncode == 0 and b"with 2 rows" in result.stderr
    run("build-gold")
    assert run.revenue() == to_multiset([("Toys", 5.25)])


def test_task_fails_when_input_is_missing(run):
    assert run("build-gold") == 1


@pytest.mark.parametrize(
    "mode", ["typed", "text", "inferred", "validated", "by-header"]
)
def test_all_ingest_modes_produce_same_gold_table(run, events, products, mode):
    run("ingest-events", events, "--mode", mode)
    run("ingest-products", products, "--mode", "inferred")
    run("build-silver")
    run("build-gold")
    assert run.revenue() == to_multiset([("Toys", 5.25)])


@pytest.mark.parametrize(("expected", "status"), [(5.25, 0), (5.26, 1)])
def test_verify_exit_code_reflects_check_results(
    run, events, products, csv_file, caplog, expected, status
):
    checks_csv = csv_file(
        "checks.csv",
        "check_id,check_label,metric,comparison,expected",
        f"1,revenue is signed off,total_revenue,==,{expected}",
        "2,silver has rows,silver_rows,>=,1",
    )
    assert run("refresh", events, products) == 0
    assert run("verify", checks_csv) == status
    assert ("revenue is signed off" in caplog.text) == bool(status)


def test_compare_and_reconcile_exit_codes_reflect_mismatches(
    spark, run, events, products, changes, tmp_path
):
    other_runner = CliRunner(spark, run.layers.location)
    run("bootstrap", events, products, tmp_path / "landing")
    other_runner("refresh", events, products)
    assert (run("compare", other_runner.prefix), other_runner("reconcile")) == (0, 0)
    other_runner("ingest-events", products)
    assert (run("compare", other_runner.prefix), other_runner("reconcile")) == (1, 1)


def test_text_and_date_partitioned_layers_match_full_refresh(
    spark, run, events, products
):
    text_runner, daily_runner = (
        CliRunner(spark, run.layers.location) for _ in range(2)
    )
    run("refresh", events, products)
    daily_runner("init-daily", events, products)
    text_runner("ingest-events", events, "--mode", "text")
    text_runner("ingest-products", products, "--mode", "text")
    text_runner("build-silver")
    text_runner("build-gold")
    assert (
        run("compare", text_runner.prefix),
        run("compare", daily_runner.prefix),
    ) == (0, 0)


def test_all_reports_run_on_date_partitioned_layers(run, odd_shop):
    run(
        "init-daily",
        dataset_path(odd_shop, "raw_events"),
        dataset_path(odd_shop, "products"),
    )

    def report_has_rows(name):
        table = "gold." + name.replace("-", "_")
        run("report", name, "--into", run.prefix + table)
        return not run.read(table).isEmpty()

    with ThreadPoolExecutor(max_workers=6) as pool:
        assert dict(zip(REPORTS, pool.map(report_has_rows, REPORTS))) == dict.fromkeys(
            REPORTS, True
        )


def test_commands_build_derived_tables(run, events, products, changes):
    run("refresh", events, products)
    run("build-rejects")
    run("build-gold-without-repeats")
    run("build-product-history", changes)
    run("build-silver-as-of", changes)
    run("upsert-products", changes)
    run("sample-users", f"{run.prefix}bronze.everyone", "--fraction", 1)
    assert run.read("silver.rejected_events").isEmpty()
    assert (
        run.read("silver.product_history").count()
        == run.read("bronze.everyone").count()
        == 2
    )
    categories_df = run.read("silver.events_enriched").select("category")
    assert to_multiset(categories_df) == to_multiset([("Toys",), ("Garden",)])


def test_bot_detection_and_account_erasure_commands(
    run, events, products, csv_file, capsys
):
    assert run("init-daily", events, products) == 0
    header = "user_id,reviewed_at,verdict,bot_kind"
    reviews_csv = csv_file("reviews.csv", header, "2,2024-01-02 00:00:00,human,")
    assert (
        run("detect-scripts", reviews_csv, "--into", f"{run.prefix}gold.scripts") == 0
    )
    assert dict(run.read("gold.scripts").select("user_id", "is_bot").collect()) == {
        1: False,
        2: False,
    }

    assert run("erase-accounts", csv_file("closed.csv", "ticket,user_id", "2,1")) == 0
    assert to_multiset(run.read("bronze.raw_events").select("user_id")) == to_multiset(
        [(2,)]
    )
    assert not run.revenue()
    assert capsys.readouterr().out.count("\nretired ") == 3


def test_incremental_commands_end_to_end(run, events, products, changes, csv_file):
    late_events_csv = csv_file(
        "late.csv", EVENT_HEADER, "3,1,purchase,1,1.0,2024-01-01 09:00:00"
    )
    correction_csv = csv_file(
        "correction.csv",
        f"arrival_id,arrived_at,{EVENT_HEADER}",
        "1,2024-01-05 00:00:00,1,1,purchase,1,4.0,2024-01-01 10:00:00",
    )
    run("init-daily", events, products)
    run("apply-batch", late_events_csv, "night-1")
    run("compact")
    assert run.revenue() == to_multiset([("Toys", 6.25)])
    run("merge-arrivals", correction_csv, "--bronze-only")
    run("backfill", "2024-01-01", "2024-01-01")
    run("restate", changes)
    assert run.revenue() == to_multiset([("Garden", 5.0)])
    assert run("reconcile") == 0


@pytest.mark.parametrize("nightly", ["refresh", "refresh-inferred"])
def test_nightly_refresh_preserves_date_partitioning(
    run, events, products, csv_file, nightly
):
    late_events_csv = csv_file(
        "late.csv", EVENT_HEADER, f"{2**40},1,purchase,1,1.0,2024-01-01 09:00:00"
    )
    run("init-daily", late_events_csv, products)
    assert run(nightly, events, *[products] * (nightly == "refresh")) == 0
    run("backfill", "2024-01-01", "2024-01-02")
    run("apply-batch", late_events_csv, "night-1")
    assert run.revenue() == to_multiset([("Toys", 6.25)])


def test_commands_print_results_to_stdout(
    spark, run, events, products, odd_shop, capsys
):
    arrivals_path = dataset_path(odd_shop, "event_arrivals")
    sketches_table = f"{run.prefix}gold.sketches"
    run("refresh", events, products)
    run("report", "buyer-sketches", "--into", sketches_table)
    spark.sql(f"DROP TABLE {sketches_table}")
    expected_outputs = {
        ("row-counts",): "events_enriched",
        ("sql", f"SELECT max(name) FROM {run.layers.silver}"): "Kite",
        ("sql", f"SELECT category FROM {sketches_table}"): "Toys",
        ("roll-up-buyers", sketches_table): "month_category",
        ("audit-arrivals", arrivals_path): "days_late",
        ("audit-arrivals", arrivals_path, "--sales"): "added",
        ("audit-landing", events): "events.csv",
        ("audit-landing", events, "--types"): "timestamp",
        ("profile", run.layers.gold): "avg_order_value",
        ("report", "revenue-classes"): "5.25",
        ("forecast", "2024-01-02"): "2024-01-15",
        ("score-carts", "2024-01-02", "2024-01-03"): "converted",
    }
    for args, expected_text in expected_outputs.items():
        assert run(*args) == 0
        assert expected_text in capsys.readouterr().out


@pytest.mark.parametrize("job", [job for job in JOBS if job != "ingest"])
def test_streaming_jobs_run_and_write_output(
    spark, run, events, products, odd_shop, tmp_path, job
):
    spark.read.parquet(dataset_path(odd_shop, "event_arrivals")).write.parquet(
        str(tmp_path / "in")
    )
    run("ingest-events", events)
    run("ingest-products", products)
    assert (
        run(
            "stream", job, tmp_path / "in", f"{run.prefix}gold.live", tmp_path / "state"
        )
        == 0
    )
    assert not run.read("gold.live").isEmpty()
