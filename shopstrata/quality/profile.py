"""Schema reports and column profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from shopstrata.functions.money import sum_or_zero
from shopstrata.session import materialize
from shopstrata.sizing import limit_task_size


def get_type_family(data_type: DataType) -> str:
    """Classify a type as ``integer`` (any width), ``double``, ``timestamp`` or ``string``."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return "integer"
        case FractionalType():
            return "double"
        case TimestampType() | TimestampNTZType():
            return "timestamp"
    return "string"


def build_schema_report(df: DataFrame) -> DataFrame:
    """Return each column's position, type family, row count and non-null count."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(index + 1).alias("column_position"),
            lit(get_type_family(field.dataType)).alias("inferred_kind"),
            count("*").alias("row_count"),
            count(df[index]).alias("value_count"),
        )
        for index, field in enumerate(df.schema)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and top value frequency.

    Grouping sets count the values of all columns in one scan, without casting. Each task holds
    every distinct value it reads, so task size is limited.
    """
    with limit_task_size(df):
        return materialize(_profile_columns(df))


def _profile_columns(df: DataFrame) -> DataFrame:
    columns = df.columns
    grouped_column = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    # Columns outside the grouping set are null, so any non-null value is from the grouped column.
    has_value = greatest(lit(False), *[col(name).isNotNull() for name in columns])
    value_counts_df = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(grouped_column.alias("_column"), count("*").alias("_rows"))
        .select("_column", "_rows", has_value.alias("_present"))
    )
    # Zero-count placeholders ensure every column is reported, even for an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("_column"),
        lit(0).alias("_rows"),
        lit(False).alias("_present"),
    )
    return (
        value_counts_df.unionByName(placeholder_df)
        .groupBy(col("_column").alias("column_name"))
        .agg(
            F.sum("_rows").alias("row_count"),
            sum_or_zero("_rows", ~col("_present")).alias("null_count"),
            count_if("_present").alias("distinct_count"),
            F.max(when(col("_present"), col("_rows")).otherwise(0)).alias("top_count"),
        )
    )
