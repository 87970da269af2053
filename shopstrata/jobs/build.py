"""Jobs that build a single table from its upstream tables.

Each job reads its inputs by name and fails before writing anything if one is missing. A job that
fails later leaves the previous table readable. Existing date partitioning is preserved.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopstrata.functions.events import REQUIRED_COLUMNS, is_purchase
from shopstrata.functions.money import sum_or_zero
from shopstrata.functions.parsing import typed_column
from shopstrata.plans import catalog, corrections
from shopstrata.plans.gold import daily_sales, purchases
from shopstrata.plans.silver import (
    EVENT_DATE,
    enrich,
    join_products,
    rejected_events,
    with_event_date,
)
from shopstrata.schemas import EVENTS
from shopstrata.session import materialize
from shopstrata.sources.daily_tables import with_batch_id
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import Table, Transform

log = logging.getLogger(__name__)

# Sort each date partition's files by event type so purchase scans can skip most Parquet pages.
SORT_COLUMNS = ("event_type",)


def as_daily_bronze(events: DataFrame) -> DataFrame:
    """Cast events to the declared schema and add the columns required by incremental jobs."""
    typed_columns = {
        field.name: typed_column(events, field.name, field.dataType).cast(
            field.dataType
        )
        for field in EVENTS
    }
    return with_event_date(
        with_batch_id(
            corrections.mark_as_initial_load(events.withColumns(typed_columns))
        )
    )


def replace_events(events: DataFrame, table: str) -> int:
    """Overwrite bronze events and return the row count."""
    return _overwrite_layer(events, table, as_daily_bronze)


def _overwrite_layer(df: DataFrame, table_name: str, daily_transform: Transform) -> int:
    table = Table(df.sparkSession, table_name, SORT_COLUMNS)
    return table.replace(
        daily_transform(df) if EVENT_DATE in table.layout().partition_columns else df
    )


def read_bronze(spark: SparkSession, layers: Layers) -> tuple[DataFrame, DataFrame]:
    """Read the bronze events and product catalog."""
    events = Table(spark, layers.events).read().drop(*corrections.MERGE_COLUMNS)
    return events, Table(spark, layers.products).read()


def build_silver(
    spark: SparkSession, layers: Layers, required: Sequence[str] = REQUIRED_COLUMNS
) -> int:
    """Rebuild silver from typed or all-string bronze tables and return the row count."""
    silver_df = enrich(*read_bronze(spark, layers), required)
    return _overwrite_layer(silver_df, layers.silver, with_event_date)


def build_gold(spark: SparkSession, layers: Layers) -> int:
    """Rebuild gold from silver and return the row count."""
    silver_df = Table(spark, layers.silver).read()
    return Table(spark, layers.gold).replace(daily_sales(silver_df))


def build_silver_as_of(
    spark: SparkSession, layers: Layers, changes_df: DataFrame
) -> int:
    """Rebuild silver with product attributes as of each event's time."""
    silver_df = catalog.enrich_as_of(*read_bronze(spark, layers), changes_df)
    return _overwrite_layer(silver_df, layers.silver, with_event_date)


def build_product_history(
    spark: SparkSession, layers: Layers, changes_df: DataFrame, history_table: str
) -> int:
    """Rebuild the product history table and return the number of product versions."""
    products_df = Table(spark, layers.products).read()
    return Table(spark, history_table).replace(
        catalog.build_product_versions(products_df, changes_df)
    )


def build_rejects(
    spark: SparkSession, layers: Layers, rejects_table: str
) -> dict[str, int]:
    """Rebuild the table of events excluded from silver and return counts by rejection reason."""
    table = Table(spark, rejects_table)
    table.replace(rejected_events(Table(spark, layers.events).read()))
    counts_by_reason = dict(table.read().groupBy("reason").count().collect())
    log.info("Rejected events by reason: %s", counts_by_reason)
    return counts_by_reason


def build_gold_without_repeats(spark: SparkSession, layers: Layers) -> dict[str, int]:
    """Rebuild gold, deduplicating events by id and keeping one category per product.

    Returns the gold row count and the number of duplicate event and product rows dropped.
    """
    events, products_df = read_bronze(spark, layers)
    is_purchase_or_duplicated = is_purchase() | (col("copies") > 1)
    deduplicated_df = materialize(
        corrections.deduplicate_events(events).filter(is_purchase_or_duplicated)
    )
    categories_df = corrections.deduplicate_product_categories(products_df)
    sales_df = daily_sales(
        join_products(purchases(deduplicated_df), categories_df.drop("copies"))
    )

    duplicate_count = sum_or_zero(col("copies") - 1)
    metrics = {
        "gold_rows": Table(spark, layers.gold).replace(sales_df),
        "repeated_events": deduplicated_df.agg(duplicate_count).first()[0],
        "repeated_products": categories_df.agg(duplicate_count).first()[0],
    }
    log.info("Built gold without repeats: %s", metrics)
    return metrics
