import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from shopstrata.jobs import build, inspection, refresh
from shopstrata.quality import parity, reconciliation
from shopstrata.sources import csv_files
from shopstrata.sources.layers import Workspace, sibling_table_name
from shopstrata.sources.tables import MissingTableError, Table
from tests import rows
from tests.rows import to_multiset, with_failing_partition


@pytest.fixture
def events(spark):
    return rows.events(
        spark,
        (1, 1, "purchase", 1, 5.0, "2024-01-01 10:00"),
        (1, 1, "purchase", 1, 5.0, "2024-01-01 10:00"),
        (2, 2, "purchase", 2, 7.0, "2024-01-02 10:00"),
        (3, 2, "purchase", 2, 1.0, None),
    )


@pytest.fixture
def products(spark):
    return rows.products(
        spark,
        (1, "Kite", "Toys", 5.0),
        (2, "Pan", "Kitchen", 7.0),
        (2, "Pan", "Kitchen", 7.0),
    )


def _collect_layer_rows(spark, layers):
    return [to_multiset(Table(spark, name).read()) for name in layers.tables]


def test_refresh_reports_row_counts_and_is_idempotent(spark, events, products):
    layers = Workspace.reserve(spark).layers
    assert refresh.refresh(layers, events, products) == dict(
        zip(layers.tables, [4, 3, 4, 2])
    )
    first_run_rows = _collect_layer_rows(spark, layers)
    refresh.refresh(layers, events, products)
    assert _collect_layer_rows(spark, layers) == first_run_rows


def test_failed_stage_blocks_downstream_stages(spark, layers, events, products):
    refresh.refresh(layers, events, products)
    rows_before = _collect_layer_rows(spark, layers)
    with pytest.raises(SparkRuntimeException):
        refresh.refresh(layers, events.limit(0), with_failing_partition(products))
    assert _collect_layer_rows(spark, layers) == [to_multiset([]), *rows_before[1:]]


def test_restart_skips_completed_stages(spark, layers, events, products):
    with pytest.raises(SparkRuntimeException):
        refresh.refresh(
            layers, events, with_failing_partition(products), run_id="tonight"
        )
    counts = refresh.refresh(
        layers, with_failing_partition(events), products, run_id="tonight"
    )
    assert list(counts.values()) == [4, 3, 4, 2]
    with pytest.raises(SparkRuntimeException):
        refresh.refresh(
            layers, with_failing_partition(events), products, run_id="tomorrow"
        )


def test_refresh_with_inferred_schema_restarts_without_rereading_files(
    spark, layers, events, products, tmp_path
):
    csv_files.export(events, str(tmp_path / "events"))
    with pytest.raises(MissingTableError):
        refresh.refresh_with_inferred_schema(
            spark, str(tmp_path / "events"), layers, "tonight"
        )
    Table(spark, layers.products).replace(products)
    counts = refresh.refresh_with_inferred_schema(
        spark, str(tmp_path / "absent"), layers, "tonight"
    )
    assert list(counts.values()) == [4, 4, 2]
    assert dict(spark.table(layers.events).dtypes)["event_id"] == "int"


def test_unknown_catalog_raises_error(layers, events):
    with pytest.raises(ValueError, match="no catalog named elsewhere"):
        refresh.refresh_in_catalog("elsewhere", layers, events)


@pytest.mark.parametrize("as_text", [False, True])
def test_refresh_handles_eighteen_digit_amount(spark, layers, products, as_text):
    events_df = rows.events(spark, (1, 1, "purchase", 1, 1e17, "2024-01-01 10:00"))
    if as_text:
        events_df = events_df.select(
            [col(name).cast("string") for name in events_df.columns]
        )
    refresh.refresh(layers, events_df, products)
    assert spark.table(layers.gold).first().total_revenue == 1e17


def test_task_with_missing_input_writes_nothing(spark, layers, events):
    Table(spark, layers.events).replace(events)
    for task in (build.build_silver, build.build_gold):
        with pytest.raises(MissingTableError):
            task(spark, layers)
    assert not Table(spark, layers.silver).exists()
    with pytest.raises(AnalysisException):
        inspection.summarize_gold(spark, layers)


def test_bootstrap_reports_total_revenue(spark, events, products):
    workspace = Workspace.reserve(spark)
    report = refresh.bootstrap(
        events, products, workspace.path("landing"), workspace.layers
    )
    assert list(report.values()) == [4, 3, 6, 3, 26.0]


def test_jobs_report_rejected_and_duplicate_row_counts(spark, layers, events, products):
    refresh.refresh(layers, events, products)
    rejects_table = sibling_table_name(layers.silver, "rejects")
    assert build.build_rejects(spark, layers, rejects_table) == {"missing_time": 1}
    assert build.build_gold_without_repeats(spark, layers) == {
        "gold_rows": 2,
        "repeated_events": 1,
        "repeated_products": 1,
    }


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_reconciliation_reports_mismatched_day(spark, layers, events, products, layer):
    refresh.refresh(layers, events, products)
    corrupted_table = Table(spark, getattr(layers, layer))
    corrupted_table.replace(corrupted_table.read().filter(col("category") != "Toys"))
    with pytest.raises(
        reconciliation.LayerReconciliationError, match="days 2024-01-01$"
    ):
        reconciliation.reconcile(spark, layers)


def test_parity_counts_duplicates_and_writes_mismatched_rows(
    spark, layers, events, products
):
    target_layers = Workspace.create(spark).layers
    refresh.refresh(layers, events, products)
    refresh.refresh(
        target_layers, events.distinct().replace(1.0, 2.0, subset="amount"), products
    )

    summary = {
        row.table_name: row[1:]
        for row in parity.compare_layers(spark, layers, target_layers).collect()
    }
    assert summary["raw_events"] == (4, 3, 2, 2, 1, False)
    assert summary["products"] == (3, 3, 3, 0, 0, True)
    diff_df = spark.table(f"{target_layers.events}_differences").select(
        "amount", "side", "surplus"
    )
    assert to_multiset(diff_df) == to_multiset(
        [(5.0, "source", 1), (1.0, "source", 1), (2.0, "target", 1)]
    )
