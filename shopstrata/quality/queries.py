"""Entry points that run each data quality check and audit against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstrata.jobs.queries import create_refreshed_layers
from shopstrata.quality import audits, expectations, landing, profile, reconciliation
from shopstrata.sources.datasets import load, load_bronze


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data check's observed value and pass/fail status for the stored layers."""
    metrics = expectations.compute_layer_metrics(
        spark, create_refreshed_layers(spark, data_dir)
    )
    return expectations.evaluate_checks(load(spark, data_dir, "data_checks"), metrics)


def expectation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passed and failed data checks for the stored layers."""
    layers = create_refreshed_layers(spark, data_dir)
    return expectations.verify(spark, layers, load(spark, data_dir, "data_checks"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and revenue across bronze, silver and gold."""
    return reconciliation.reconcile(spark, create_refreshed_layers(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid headers, ragged lines, empty files and duplicate files."""
    return landing.audit_files(load(spark, data_dir, "event_csv_lines"))


def landing_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and columns that would cause drift in an inferred bronze schema."""
    return landing.type_drift(load(spark, data_dir, "event_csv_lines"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of every bronze column."""

    def profile_table(table_name: str) -> DataFrame:
        profile_df = profile.profile_columns(load(spark, data_dir, table_name))
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return profile_table("raw_events").unionByName(profile_table("products"))


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs."""
    return audits.repeated_events(load(spark, data_dir, "raw_events"))


def product_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs that match zero or multiple catalog rows."""
    return audits.product_matches(*load_bronze(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays, which determine the lookback window for a refresh."""
    return audits.summarize_late_arrivals(load(spark, data_dir, "event_arrivals"))


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published daily sales that change after merging late and corrected events."""
    events_df, products_df = load_bronze(spark, data_dir)
    return audits.find_restated_sales(
        events_df, load(spark, data_dir, "event_arrivals"), products_df
    )
