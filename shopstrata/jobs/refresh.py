"""Full refresh of all layers: the nightly job, resuming a failed run, and the initial load."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.events import REQUIRED_COLUMNS
from shopstrata.jobs import ingest
from shopstrata.jobs.build import build_gold, build_silver, replace_events
from shopstrata.plans.gold import compute_gold_totals
from shopstrata.sources.layers import Layers, sibling_table_name
from shopstrata.sources.ledger import RunLog
from shopstrata.sources.tables import Table, require_catalog

log = logging.getLogger(__name__)

# Maps each table name to the function that builds it, in execution order.
Stages = dict[str, Callable[[], int]]


def build_refresh_stages(
    layers: Layers,
    events: DataFrame,
    products: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> Stages:
    """Return the four stages of a refresh. Stages share data only through persisted tables."""
    spark = events.sparkSession
    return {
        layers.events: lambda: replace_events(events, layers.events),
        layers.products: lambda: Table(spark, layers.products).replace(products),
        layers.silver: lambda: build_silver(spark, layers, required),
        layers.gold: lambda: build_gold(spark, layers),
    }


def run_stages(
    spark: SparkSession, layers: Layers, stages: Stages, run_id: str | None = None
) -> dict[str, int]:
    """Run stages in order and return each table's row count. A failure stops the later stages.

    With a ``run_id``, completed stages are recorded in the bronze schema's ``refresh_log`` table,
    and a retry with the same id resumes from the first incomplete stage.
    """
    layers.create_schemas(spark)
    run_log = RunLog(spark, sibling_table_name(layers.events, "refresh_log"))
    row_counts = run_log.finished_steps(run_id) if run_id else {}
    for table, build_table in stages.items():
        if table in row_counts:
            log.info("Run %s has already built %s", run_id, table)
            continue
        row_counts[table] = build_table()
        if run_id:
            run_log.record(run_id, table, row_counts[table])
    return {table: row_counts[table] for table in stages}


def refresh(
    layers: Layers,
    events: DataFrame,
    products: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    run_id: str | None = None,
) -> dict[str, int]:
    """Write events and products to bronze and rebuild silver and gold; returns the row counts."""
    stages = build_refresh_stages(layers, events, products, required)
    return run_stages(events.sparkSession, layers, stages, run_id)


def refresh_from_landing(
    spark: SparkSession,
    events_path: str,
    products_path: str,
    layers: Layers,
    run_id: str | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> dict[str, int]:
    """Run the nightly refresh of every layer from the landing files; returns the row counts."""
    events = ingest.read_events(spark, events_path)
    products = ingest.read_products(spark, products_path)
    return refresh(layers, events, products, required, run_id)


def refresh_with_inferred_schema(
    spark: SparkSession, events_path: str, layers: Layers, run_id: str | None = None
) -> dict[str, int]:
    """Run the nightly refresh with an inferred event schema, using the existing products table.

    Schema inference is part of the first stage, so resuming after it does not reread the files.
    """
    load_events = partial(ingest.load_inferred, spark, events_path, layers.events)
    return run_stages(
        spark, layers, _build_event_stages(spark, layers, load_events), run_id
    )


def refresh_in_catalog(
    catalog: str, layers: Layers, events: DataFrame, run_id: str | None = None
) -> dict[str, int]:
    """Rebuild the layers in a named table catalog, using its existing products table.

    Raises:
        ValueError: If the catalog is not registered in the session.
    """
    spark = events.sparkSession
    layers = layers.in_catalog(catalog)
    require_catalog(spark, catalog)
    load_events = partial(replace_events, events, layers.events)
    return run_stages(
        spark, layers, _build_event_stages(spark, layers, load_events), run_id
    )


def _build_event_stages(
    spark: SparkSession, layers: Layers, load_events: Callable[[], int]
) -> Stages:
    return {
        layers.events: load_events,
        layers.silver: lambda: build_silver(spark, layers),
        layers.gold: lambda: build_gold(spark, layers),
    }


def bootstrap(
    events: DataFrame,
    products: DataFrame,
    landing_area: str,
    layers: Layers,
    required: Sequence[str] = ("event_id",),
) -> dict[str, int | float | None]:
    """Run the initial load: export both datasets as CSV and build every layer from those files.

    By default only ``event_id`` is required, so purchases with no timestamp get a null gold date.

    Returns:
        Each table's row count, and gold's ``total_revenue``.
    """
    spark = events.sparkSession
    events_path, products_path = ingest.export_to_landing(
        events, products, landing_area
    )
    row_counts = refresh_from_landing(
        spark, events_path, products_path, layers, required=required
    )
    (revenue,) = (
        compute_gold_totals(Table(spark, layers.gold).read())
        .select("total_revenue")
        .first()
    )
    log.info("Setup finished with a total revenue of %s", revenue)
    return {**row_counts, "total_revenue": revenue}
