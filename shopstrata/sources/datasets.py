"""The shop's input datasets, each stored as a Parquet file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata import schemas

DATASETS = {
    "raw_events": schemas.EVENTS,
    "products": schemas.PRODUCTS,
    "event_arrivals": schemas.ARRIVALS,
    "product_changes": schemas.PRODUCT_CHANGES,
    "event_csv_lines": schemas.FILE_LINES,
    "product_csv_lines": schemas.FILE_LINES,
    "data_checks": schemas.DATA_CHECKS,
    "app_events": schemas.EVENTS,
    "account_reviews": schemas.ACCOUNT_REVIEWS,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def load_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the events and the product catalog."""
    return load(spark, data_dir, "raw_events"), load(spark, data_dir, "products")


def load_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of website and app events."""
    return load(spark, data_dir, "raw_events").unionByName(
        load(spark, data_dir, "app_events")
    )
