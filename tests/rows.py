"""Helpers for building small test DataFrames and inspecting results."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from shopstrata import schemas


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from rows. Timestamps may be given as ISO 8601 strings."""

    def coerce_value(value, field):
        is_timestamp_string = isinstance(
            field.dataType, TimestampNTZType
        ) and isinstance(value, str)
        return at(value) if is_timestamp_string else value

    records = [
        {
            field.name: coerce_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def events(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, schemas.EVENTS, rows)


def products(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, schemas.PRODUCTS, rows)


def arrivals(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, schemas.ARRIVALS, rows)


def changes(spark: SparkSession, *rows) -> DataFrame:
    return make_df(spark, schemas.PRODUCT_CHANGES, rows)


def enumerate_file_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Return ``df`` with an appended partition whose task raises an error."""
    failing_df = df.sparkSession.range(1).where(
        raise_error(col("id").cast("string")).isNull()
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
