"""Data quality and inspection commands. Pass/fail checks exit with status 1 on failure."""

import logging

from pyspark.sql.functions import col

from shopstrata import schemas
from shopstrata.cli.command import (
    FAILED,
    INTO_ARG,
    SUCCEEDED,
    CommandGroup,
    Run,
    argument,
)
from shopstrata.jobs import inspection
from shopstrata.jobs.build import read_bronze
from shopstrata.quality import audits, expectations, landing, parity, reconciliation
from shopstrata.sources.file_lines import read_lines
from shopstrata.sources.layers import Layers

log = logging.getLogger(__name__)

commands = CommandGroup()


@commands.add(argument("checks", "data checks, as Parquet or a .csv file"))
def verify(run: Run, checks: str) -> int:
    """Compare metrics of the stored layers with their expected values."""
    summary = expectations.verify(
        run.spark, run.layers, run.files(checks, schemas.DATA_CHECKS)
    )
    run.output(summary)
    return SUCCEEDED if summary.first().all_passed else FAILED


@commands.add()
def reconcile(run: Run) -> int:
    """Reconcile row counts and amounts across bronze, silver and gold."""
    try:
        run.output(reconciliation.reconcile(run.spark, run.layers))
    except reconciliation.LayerReconciliationError as error:
        log.error("%s", error)
        return FAILED
    return SUCCEEDED


@commands.add(
    argument("target_prefix", "prefix of the schemas that hold the other layers")
)
def compare(run: Run, target_prefix: str) -> int:
    """Compare every layer with a migrated copy, row by row."""
    target_layers = Layers.with_prefix(target_prefix, run.layers.location)
    target_layers.create_schemas(run.spark)
    summary = parity.compare_layers(run.spark, run.layers, target_layers)
    run.output(summary)
    return SUCCEEDED if summary.filter(~col("identical")).isEmpty() else FAILED


@commands.add(
    argument("path", "event CSV file, or flat folder of them"),
    argument(
        "--types", "report each column's inferred type instead", action="store_true"
    ),
    INTO_ARG,
)
def audit_landing(run: Run, path: str, types: bool, into: str | None) -> None:
    """Check for header mismatches, ragged rows and duplicate files before ingestion."""
    audit_fn = landing.type_drift if types else landing.audit_files
    run.output(audit_fn(read_lines(run.spark, path)), into)


@commands.add(
    argument("arrivals", "received events, as Parquet or a .csv file"),
    argument(
        "--sales", "report the daily sales that they would change", action="store_true"
    ),
    INTO_ARG,
)
def audit_arrivals(run: Run, arrivals: str, sales: bool, into: str | None) -> None:
    """Summarize late-arriving events before merging them."""
    incoming_events = run.files(arrivals, schemas.ARRIVALS)
    if sales:
        events, products = read_bronze(run.spark, run.layers)
        run.output(audits.find_restated_sales(events, incoming_events, products), into)
    else:
        run.output(audits.summarize_late_arrivals(incoming_events), into)


@commands.add()
def row_counts(run: Run) -> None:
    """Show the row count of each layer."""
    run.output(inspection.row_counts(run.spark, run.layers))


@commands.add(argument("text", "SQL over any layer table"), INTO_ARG)
def sql(run: Run, text: str, into: str | None) -> None:
    """Run a SQL query against the stored layers."""
    run.output(inspection.run_sql(run.spark, run.layers, text), into)
