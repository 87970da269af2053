"""Ingest landing files into bronze. Each load overwrites its table; a failure leaves it intact."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shopstrata import schemas
from shopstrata.jobs.build import replace_events
from shopstrata.plans import landing
from shopstrata.session import materialize
from shopstrata.sources import csv_files
from shopstrata.sources.tables import Table

log = logging.getLogger(__name__)


def export_to_landing(
    events: DataFrame, products: DataFrame, landing_area: str
) -> tuple[str, str]:
    """Export events and products as CSV to separate directories; returns both paths."""
    events_path = f"{landing_area}/events"
    products_path = f"{landing_area}/products"
    csv_files.export(events.select(*schemas.EVENT_COLUMNS), events_path)
    csv_files.export(products.select(*schemas.PRODUCT_COLUMNS), products_path)
    return events_path, products_path


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a landing file or directory using the declared schema."""
    return csv_files.read_typed(spark, path, schemas.EVENTS).drop("file_name")


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read products from a landing file or directory using the declared schema."""
    return csv_files.read_typed(spark, path, schemas.PRODUCTS).drop("file_name")


def load_events(spark: SparkSession, path: str, table: str) -> int:
    """Load event files, applying the declared schema by position; returns the row count."""
    return replace_events(read_events(spark, path), table)


def load_products(spark: SparkSession, path: str, table: str) -> int:
    """Load product files, applying the declared schema by position; returns the row count."""
    return Table(spark, table).replace(read_products(spark, path))


def load_events_as_text(spark: SparkSession, path: str, table: str) -> int:
    """Load event files as strings to preserve malformed values, adding the source file name."""
    return Table(spark, table).replace(csv_files.read_text(spark, path, schemas.EVENTS))


def load_products_as_text(spark: SparkSession, path: str, table: str) -> int:
    """Load product files as strings, adding the source file name."""
    return Table(spark, table).replace(
        csv_files.read_text(spark, path, schemas.PRODUCTS)
    )


def load_inferred(spark: SparkSession, path: str, table: str) -> int:
    """Load CSV files with schema inference, taking column names from the header."""
    return replace_events(csv_files.read_inferred(spark, path), table)


def load_events_by_header(lines: DataFrame, table: str, layouts_table: str) -> int:
    """Load event files with different headers into one table; returns the row count.

    Each file's unknown and missing columns are written to ``layouts_table``.
    """
    spark = lines.sparkSession
    layouts = landing.file_layouts(lines)
    row_count = replace_events(landing.parse_events_by_header(lines, layouts), table)
    report = layouts.select("file_name", "unknown_columns", "missing_columns")
    Table(spark, layouts_table).replace(report)
    return row_count


def load_validated_events(
    lines: DataFrame, table: str, quarantine_table: str
) -> dict[str, int]:
    """Load well-formed lines and quarantine the rest; returns the accepted and rejected counts.

    The quarantine table is written first, so bronze is only replaced once its rejects are saved.
    """
    spark = lines.sparkSession
    is_accepted = col("reason").isNull()
    # Parse the lines once for both tables, and keep the raw text only for rejected lines.
    rejected_text = when(~is_accepted, col("line_text"))
    validated = materialize(
        landing.validate_lines(lines).withColumn("line_text", rejected_text)
    )
    rejects = validated.filter(~is_accepted).drop(*schemas.EVENT_COLUMNS)
    rejected_count = Table(spark, quarantine_table).replace(rejects)
    accepted_count = replace_events(
        validated.filter(is_accepted).select(*schemas.EVENT_COLUMNS), table
    )
    log.info("Accepted %d lines and rejected %d", accepted_count, rejected_count)
    return {"accepted": accepted_count, "rejected": rejected_count}
