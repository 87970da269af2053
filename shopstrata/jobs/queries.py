"""Entry points that run each batch job end to end on a directory of datasets.

Each run uses an isolated workspace and returns the output that the job wrote there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shopstrata import schemas
from shopstrata.functions.money import total_money
from shopstrata.jobs import (
    build,
    compaction,
    extract,
    incremental,
    ingest,
    inspection,
    refresh,
)
from shopstrata.jobs.erasure import (
    erase_accounts,
    build_erasure_report,
    compute_layer_totals,
)
from shopstrata.jobs.incremental import DailyLayers
from shopstrata.plans.silver import EVENT_DATE, enrich, with_event_date
from shopstrata.quality.profile import build_schema_report
from shopstrata.session import fork_session, materialize, get_shuffle_partitions
from shopstrata.sources import csv_files
from shopstrata.sources.arrivals import split_by_arrival_time
from shopstrata.sources.daily_tables import DailyTable
from shopstrata.sources.datasets import dataset_path, load, load_all_events, load_bronze
from shopstrata.sources.file_lines import write_files
from shopstrata.sources.layers import Layers, Workspace, sibling_table_name
from shopstrata.sources.tables import Table

BACKFILL_DAYS = (date(2024, 3, 25), date(2024, 4, 10))


def create_external_bronze(spark: SparkSession, data_dir: str) -> Layers:
    """Create layers with external bronze tables that read the source datasets in place."""
    layers = Workspace.create(spark).layers
    Table(spark, layers.events).link(
        dataset_path(data_dir, "raw_events"), schemas.EVENTS
    )
    Table(spark, layers.products).link(
        dataset_path(data_dir, "products"), schemas.PRODUCTS
    )
    return layers


def create_refreshed_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Create layers and populate all four tables with a full refresh."""
    layers = Workspace.reserve(spark).layers
    refresh.refresh(layers, *load_bronze(spark, data_dir))
    return layers


def _create_daily_layers(spark: SparkSession, data_dir: str) -> DailyLayers:
    layers = DailyLayers(spark, Workspace.create(spark).layers)
    layers.initialize(*load_bronze(spark, data_dir))
    return layers


def _land_dataset(
    spark: SparkSession, data_dir: str, workspace: Workspace, dataset: str
) -> str:
    landing_dir = workspace.path(f"landing/{dataset}")
    write_files(load(spark, data_dir, dataset), landing_dir)
    return landing_dir


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh of every layer from the landing files and return gold."""
    workspace = Workspace.reserve(spark)
    refresh.refresh_from_landing(
        spark,
        _land_dataset(spark, data_dir, workspace, "event_csv_lines"),
        _land_dataset(spark, data_dir, workspace, "product_csv_lines"),
        workspace.layers,
    )
    return Table(spark, workspace.layers.gold).read()


def inferred_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh with schema inference on the event files and return gold."""
    workspace = Workspace.create(spark)
    events, products = load_bronze(spark, data_dir)
    num_files = max(2, get_shuffle_partitions(spark))
    csv_files.export(events.repartition(num_files), workspace.path("landing"))
    Table(spark, workspace.layers.products).replace(products)
    refresh.refresh_with_inferred_schema(
        spark, workspace.path("landing"), workspace.layers, "nightly"
    )
    return Table(spark, workspace.layers.gold).read()


def named_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and describe the layers in a catalog with existing tables and ORC as the default."""
    orc_session = fork_session(spark, {"spark.sql.sources.default": "orc"})
    catalog = orc_session.catalog.currentCatalog()
    layers = Workspace.create(orc_session).layers.in_catalog(catalog)
    events, products = load_bronze(orc_session, data_dir)
    existing_events = load(orc_session, data_dir, "event_arrivals").select(
        *schemas.EVENT_COLUMNS
    )
    products.write.saveAsTable(layers.products)
    existing_events.write.saveAsTable(layers.events)
    existing_silver = with_event_date(enrich(existing_events, products)).hint(
        "rebalance", EVENT_DATE
    )
    existing_silver.write.saveAsTable(layers.silver, "parquet", partitionBy=EVENT_DATE)

    refresh.refresh_in_catalog(catalog, layers, events)
    return inspection.describe_layers(spark, layers)


def bootstrap_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, which keeps events with a null timestamp, and return gold."""
    workspace = Workspace.reserve(spark)
    refresh.bootstrap(
        *load_bronze(spark, data_dir), workspace.path("landing"), workspace.layers
    )
    return Table(spark, workspace.layers.gold).read()


def chained_tasks_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold in three separate tasks that keep bronze as strings and share only table names."""
    workspace = Workspace.create(spark)
    layers = workspace.layers
    events_path = _land_dataset(spark, data_dir, workspace, "event_csv_lines")
    products_path = _land_dataset(spark, data_dir, workspace, "product_csv_lines")
    ingest.load_products_as_text(spark, products_path, layers.products)

    ingest.load_events_as_text(spark, events_path, layers.events)
    build.build_silver(spark, layers)
    build.build_gold(spark, layers)
    return Table(spark, layers.gold).read()


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze events loaded from the landing files without cleaning."""
    workspace = Workspace.create(spark)
    path = _land_dataset(spark, data_dir, workspace, "event_csv_lines")
    ingest.load_events(spark, path, workspace.layers.events)
    return Table(spark, workspace.layers.events).read()


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze products loaded from the landing files without cleaning."""
    workspace = Workspace.create(spark)
    path = _land_dataset(spark, data_dir, workspace, "product_csv_lines")
    ingest.load_products(spark, path, workspace.layers.products)
    return Table(spark, workspace.layers.products).read()


def csv_scan_header_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze events as string columns, with each row's source file name."""
    workspace = Workspace.create(spark)
    path = _land_dataset(spark, data_dir, workspace, "event_csv_lines")
    ingest.load_events_as_text(spark, path, workspace.layers.events)
    return Table(spark, workspace.layers.events).read()


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events and products as CSV, reload them and report the inferred schemas."""
    workspace = Workspace.create(spark)
    events_path, products_path = ingest.export_to_landing(
        *load_bronze(spark, data_dir), workspace.path("landing")
    )

    def report_inferred_schema(dataset: str, path: str, table: str) -> DataFrame:
        ingest.load_inferred(spark, path, table)
        return build_schema_report(Table(spark, table).read()).select(
            lit(dataset).alias("dataset"), "*"
        )

    return report_inferred_schema(
        "events", events_path, workspace.layers.events
    ).unionByName(
        report_inferred_schema("products", products_path, workspace.layers.products)
    )


def land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip events and products through CSV landing files and return their union."""
    landing_area = Workspace.reserve(spark).path("landing")
    events_path, products_path = ingest.export_to_landing(
        *load_bronze(spark, data_dir), landing_area
    )
    events = ingest.read_events(spark, events_path)
    products = ingest.read_products(spark, products_path)
    return events.select(lit("events").alias("dataset"), "*").unionByName(
        products.withColumn("dataset", lit("products")), allowMissingColumns=True
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing file lines that fail validation, each with its rejection reason."""
    layers = Workspace.create(spark).layers
    quarantine_table = sibling_table_name(layers.events, "quarantined_lines")
    ingest.load_validated_events(
        load(spark, data_dir, "event_csv_lines"), layers.events, quarantine_table
    )
    return Table(spark, quarantine_table).read()


def bronze_events_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze events with columns mapped by name from each file's header."""
    layers = Workspace.create(spark).layers
    lines = load(spark, data_dir, "event_csv_lines")
    ingest.load_events_by_header(
        lines, layers.events, sibling_table_name(layers.events, "file_layouts")
    )
    return Table(spark, layers.events).read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze events through the table catalog by qualified name."""
    return Table(spark, create_external_bronze(spark, data_dir).events).read()


def silver_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: valid events enriched with product attributes and revenue."""
    layers = create_external_bronze(spark, data_dir)
    build.build_silver(spark, layers)
    return Table(spark, layers.silver).read()


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold: revenue, orders, buyers and average order value per day and category."""
    layers = create_external_bronze(spark, data_dir)
    build.build_silver(spark, layers)
    build.build_gold(spark, layers)
    return Table(spark, layers.gold).read()


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the gold table's row count, grand totals and distinct category count with SQL."""
    return inspection.summarize_gold(spark, create_refreshed_layers(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each layer table after a refresh."""
    return inspection.row_counts(spark, create_refreshed_layers(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events rejected from silver, with the reason and the revenue lost."""
    layers = create_external_bronze(spark, data_dir)
    rejects_table = sibling_table_name(layers.silver, "rejected_events")
    build.build_rejects(spark, layers, rejects_table)
    return Table(spark, rejects_table).read()


def gold_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from deduplicated events and products, so duplicates do not inflate sales."""
    layers = create_external_bronze(spark, data_dir)
    build.build_gold_without_repeats(spark, layers)
    return Table(spark, layers.gold).read()


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity period (SCD Type 2)."""
    layers = create_external_bronze(spark, data_dir)
    history_table = sibling_table_name(layers.silver, "product_history")
    build.build_product_history(
        spark, layers, load(spark, data_dir, "product_changes"), history_table
    )
    return Table(spark, history_table).read()


def silver_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with product attributes as of each event's timestamp."""
    layers = create_external_bronze(spark, data_dir)
    build.build_silver_as_of(spark, layers, load(spark, data_dir, "product_changes"))
    return Table(spark, layers.silver).read()


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log of upserts and deletes and return the product catalog."""
    products = Table(spark, Workspace.create(spark).layers.products)
    products.replace(load(spark, data_dir, "products"))
    incremental.upsert_products(products, load(spark, data_dir, "product_changes"))
    return products.read()


def bronze_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, resent and corrected events by event id and return bronze."""
    layers = DailyLayers(spark, Workspace.create(spark).layers)
    layers.store_events(load(spark, data_dir, "raw_events"))
    layers.merge_arrivals(load(spark, data_dir, "event_arrivals"))
    return layers.events.read().select(*schemas.EVENT_COLUMNS, "origin")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the arrivals in incremental batches and return gold."""
    layers = _create_daily_layers(spark, data_dir)
    for index, batch in enumerate(
        split_by_arrival_time(load(spark, data_dir, "event_arrivals"), 2)
    ):
        layers.apply_batch(batch, f"arrivals-{index}")
    return layers.gold.read().select(*schemas.GOLD_COLUMNS)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving data to bronze, backfill one date range and return gold."""
    layers = _create_daily_layers(spark, data_dir)
    layers.append_to_bronze(load(spark, data_dir, "event_arrivals"), "arrivals")
    layers.backfill(*BACKFILL_DAYS)
    return layers.gold.read().select(*schemas.GOLD_COLUMNS)


def gold_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after restating the old and new partitions of resent and corrected events."""
    layers = _create_daily_layers(spark, data_dir)
    layers.merge_arrivals(load(spark, data_dir, "event_arrivals"), publish=True)
    return layers.gold.read().select(*schemas.GOLD_COLUMNS)


def gold_after_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after restating all history against the current product catalog."""
    layers = _create_daily_layers(spark, data_dir)
    layers.apply_catalog_changes(load(spark, data_dir, "product_changes"))
    return layers.gold.read().select(*schemas.GOLD_COLUMNS)


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layer's daily row count and revenue before and after erasing bot accounts."""
    layers = DailyLayers(spark, Workspace.create(spark).layers)
    layers.initialize(
        load_all_events(spark, data_dir), load(spark, data_dir, "products")
    )
    totals_before = compute_layer_totals(layers)
    erase_accounts(
        layers, load(spark, data_dir, "account_reviews").filter(col("verdict") == "bot")
    )
    return build_erasure_report(totals_before, compute_layer_totals(layers))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to silver, compact it and report each day's row count, revenue and file counts."""
    silver = DailyTable(spark, Workspace.create(spark).layers.silver, EVENT_DATE)
    products = load(spark, data_dir, "products")
    for batch in split_by_arrival_time(load(spark, data_dir, "event_arrivals"), 3):
        silver.append(with_event_date(enrich(batch, products)))

    def count_files(output_column: str) -> DataFrame:
        return silver.files_per_day().select(
            EVENT_DATE, col("files").alias(output_column)
        )

    files_before = materialize(count_files("files_before"))
    compaction.compact(silver)
    return (
        silver.read()
        .groupBy(EVENT_DATE)
        .agg(count("*").alias("row_count"), total_money("revenue").alias("revenue"))
        .join(files_before, EVENT_DATE)
        .join(count_files("files_after"), EVENT_DATE)
    )


def user_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a 10% sample of users and report whether it contains each user's events."""
    sample = Table(
        spark,
        sibling_table_name(Workspace.create(spark).layers.events, "sampled_events"),
    )
    events = load(spark, data_dir, "raw_events")
    extract.extract_users(events, sample.name)
    return extract.compute_extract_coverage(events, sample.read())
