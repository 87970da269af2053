"""Commands for incremental updates and table maintenance."""

from datetime import date

from pyspark.sql import DataFrame

from shopstrata import schemas
from shopstrata.cli.command import INTO_ARG, CommandGroup, Run, argument
from shopstrata.cli.layers import CHANGES_ARG
from shopstrata.jobs import compaction, erasure, extract, incremental
from shopstrata.jobs.incremental import DailyLayers
from shopstrata.plans.silver import EVENT_DATE
from shopstrata.sources.daily_tables import DailyTable
from shopstrata.sources.tables import Table

commands = CommandGroup()


@commands.add(
    argument("events", "events so far, as Parquet or a .csv file"),
    argument("products", "catalog, as Parquet or a .csv file"),
)
def init_daily(run: Run, events: str, products: str) -> None:
    """Build all layers partitioned by day, as the incremental commands need them."""
    datasets = run.files(events, schemas.EVENTS), run.files(products, schemas.PRODUCTS)
    DailyLayers(run.spark, run.layers).initialize(*datasets)


@commands.add(
    argument("events", "new and late events, as Parquet or a .csv file"),
    argument("batch_id", "name of the batch; repeating a batch changes nothing"),
    argument(
        "--bronze-only",
        "leave silver and gold to a later backfill",
        action="store_true",
    ),
)
def apply_batch(run: Run, events: str, batch_id: str, bronze_only: bool) -> None:
    """Append a batch of events and rewrite the affected gold partitions."""
    daily_layers = DailyLayers(run.spark, run.layers)
    apply_fn = (
        daily_layers.append_to_bronze if bronze_only else daily_layers.apply_batch
    )
    apply_fn(run.files(events, schemas.EVENTS), batch_id)


@commands.add(
    argument(
        "first_day", "first day to rebuild, as YYYY-MM-DD", type=date.fromisoformat
    ),
    argument("last_day", "last day to rebuild", type=date.fromisoformat),
)
def backfill(run: Run, first_day: date, last_day: date) -> None:
    """Rebuild silver and gold from bronze for a date range."""
    DailyLayers(run.spark, run.layers).backfill(first_day, last_day)


@commands.add(
    argument("arrivals", "received events, as Parquet or a .csv file"),
    argument(
        "--bronze-only",
        "leave silver and gold to a later backfill",
        action="store_true",
    ),
)
def merge_arrivals(run: Run, arrivals: str, bronze_only: bool) -> None:
    """Upsert events by id, keeping the latest arrival, and restate the affected partitions."""
    arrivals_df = run.files(arrivals, schemas.ARRIVALS)
    DailyLayers(run.spark, run.layers).merge_arrivals(
        arrivals_df, publish=not bronze_only
    )


@commands.add(CHANGES_ARG)
def upsert_products(run: Run, changes: str) -> None:
    """Apply upserts and deletes to the bronze product catalog."""
    changes_df = run.files(changes, schemas.PRODUCT_CHANGES)
    incremental.upsert_products(Table(run.spark, run.layers.products), changes_df)


@commands.add(CHANGES_ARG)
def restate(run: Run, changes: str) -> None:
    """Apply upserts and deletes to the product catalog, and restate silver and gold to match."""
    changes_df = run.files(changes, schemas.PRODUCT_CHANGES)
    DailyLayers(run.spark, run.layers).apply_catalog_changes(changes_df)


@commands.add(
    argument("accounts", "rows with a user_id, as Parquet or a .csv file"), INTO_ARG
)
def erase_accounts(run: Run, accounts: str, into: str | None) -> None:
    """Erase accounts from all layers, and list the retired folders that need manual deletion."""
    daily_layers = DailyLayers(run.spark, run.layers)
    before_df = erasure.compute_layer_totals(daily_layers)
    retired_folders = erasure.erase_accounts(
        daily_layers, _read_user_ids(run, accounts)
    )
    run.output(
        erasure.build_erasure_report(
            before_df, erasure.compute_layer_totals(daily_layers)
        ),
        into,
    )
    for folder in retired_folders:
        print("retired", folder)


def _read_user_ids(run: Run, path: str) -> DataFrame:
    """Read the ``user_id`` column by name. A missing column or a malformed id is an error."""
    reader = run.spark.read
    df = (
        reader.csv(path, header=True)
        if path.lower().endswith(".csv")
        else reader.parquet(path)
    )
    return df.select(df["user_id"].cast("long"))


@commands.add(
    argument("--table", "table stored by day (default: silver)"),
    argument("--day-column", "its partition column", default=EVENT_DATE),
)
def compact(run: Run, table: str | None, day_column: str) -> None:
    """Compact small files in the date partitions that need it."""
    silver_table = DailyLayers(run.spark, run.layers).silver
    compaction.compact(
        DailyTable(run.spark, table, day_column) if table else silver_table
    )


@commands.add(
    argument("table", "table to replace with the extract"),
    argument(
        "--fraction", "share of users", type=float, default=extract.DEFAULT_FRACTION
    ),
    argument("--seed", "decides which users", type=int, default=extract.DEFAULT_SEED),
)
def sample_users(run: Run, table: str, fraction: float, seed: int) -> None:
    """Extract all bronze events for a deterministic sample of users."""
    extract.extract_users(run.table(run.layers.events), table, fraction, seed)
