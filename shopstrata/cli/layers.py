"""Commands that load and fully rebuild layers."""

from shopstrata import schemas
from shopstrata.cli.command import CommandGroup, Run, argument
from shopstrata.functions.events import REQUIRED_COLUMNS
from shopstrata.jobs import build, ingest
from shopstrata.jobs import refresh as refresh_jobs
from shopstrata.sources.file_lines import read_lines
from shopstrata.sources.layers import sibling_table_name

commands = CommandGroup()

CHANGES_ARG = argument("changes", "log of catalog edits, as Parquet or a .csv file")

_LANDING_PATH_ARG = argument("path", "CSV file, or folder of CSV files")
_RUN_ID_ARG = argument(
    "--run-id", "name of the run; repeat it to restart at the stage that failed"
)


@commands.add(
    argument("events", "events, as Parquet or a .csv file"),
    argument("products", "catalog, as Parquet or a .csv file"),
    argument(
        "landing_area", "folder whose events/ and products/ are replaced by CSV exports"
    ),
    argument(
        "--require",
        "columns an event needs for silver",
        nargs="*",
        default=["event_id"],
    ),
)
def bootstrap(
    run: Run, events: str, products: str, landing_area: str, require: list[str]
) -> None:
    """Export events and products to the landing area as CSV and build all layers from them."""
    datasets = run.files(events, schemas.EVENTS), run.files(products, schemas.PRODUCTS)
    refresh_jobs.bootstrap(*datasets, landing_area, run.layers, require)


@commands.add(
    argument("events", "CSV file or folder of events"),
    argument("products", "CSV file or folder of the catalog"),
    _RUN_ID_ARG,
)
def refresh(run: Run, events: str, products: str, run_id: str | None) -> None:
    """Rebuild bronze, silver and gold from the landing files."""
    refresh_jobs.refresh_from_landing(run.spark, events, products, run.layers, run_id)


@commands.add(_LANDING_PATH_ARG, _RUN_ID_ARG)
def refresh_inferred(run: Run, path: str, run_id: str | None) -> None:
    """Load event files with schema inference, and rebuild silver and gold."""
    refresh_jobs.refresh_with_inferred_schema(run.spark, path, run.layers, run_id)


@commands.add(
    _LANDING_PATH_ARG,
    argument(
        "--mode",
        "how fields become columns",
        choices=["typed", "text", "inferred", "validated", "by-header"],
        default="typed",
    ),
)
def ingest_events(run: Run, path: str, mode: str) -> None:
    """Overwrite bronze events from landing files."""
    spark, table = run.spark, run.layers.events
    match mode:
        case "typed":
            ingest.load_events(spark, path, table)
        case "text":
            ingest.load_events_as_text(spark, path, table)
        case "inferred":
            ingest.load_inferred(spark, path, table)
        case "validated":
            quarantine_table = sibling_table_name(table, "quarantined_lines")
            ingest.load_validated_events(
                read_lines(spark, path), table, quarantine_table
            )
        case "by-header":
            layouts_table = sibling_table_name(table, "file_layouts")
            ingest.load_events_by_header(read_lines(spark, path), table, layouts_table)


@commands.add(
    _LANDING_PATH_ARG,
    argument(
        "--mode",
        "how fields are typed",
        choices=["typed", "text", "inferred"],
        default="typed",
    ),
)
def ingest_products(run: Run, path: str, mode: str) -> None:
    """Overwrite the bronze product catalog from landing files."""
    loaders = {
        "typed": ingest.load_products,
        "text": ingest.load_products_as_text,
        "inferred": ingest.load_inferred,
    }
    loaders[mode](run.spark, path, run.layers.products)


@commands.add(
    argument("--require", "columns an event needs", nargs="*", default=REQUIRED_COLUMNS)
)
def build_silver(run: Run, require: list[str]) -> None:
    """Rebuild silver from the bronze tables."""
    build.build_silver(run.spark, run.layers, require)


@commands.add()
def build_gold(run: Run) -> None:
    """Rebuild gold from the silver table."""
    build.build_gold(run.spark, run.layers)


@commands.add(CHANGES_ARG)
def build_silver_as_of(run: Run, changes: str) -> None:
    """Rebuild silver with product attributes as of each event's time."""
    build.build_silver_as_of(
        run.spark, run.layers, run.files(changes, schemas.PRODUCT_CHANGES)
    )


@commands.add()
def build_gold_without_repeats(run: Run) -> None:
    """Rebuild gold from bronze, deduplicating by event id."""
    build.build_gold_without_repeats(run.spark, run.layers)


@commands.add()
def build_rejects(run: Run) -> None:
    """Write the events excluded from silver to rejected_events."""
    build.build_rejects(
        run.spark, run.layers, sibling_table_name(run.layers.silver, "rejected_events")
    )


@commands.add(CHANGES_ARG)
def build_product_history(run: Run, changes: str) -> None:
    """Write every version of each product to product_history."""
    history_table = sibling_table_name(run.layers.silver, "product_history")
    changes_df = run.files(changes, schemas.PRODUCT_CHANGES)
    build.build_product_history(run.spark, run.layers, changes_df, history_table)
