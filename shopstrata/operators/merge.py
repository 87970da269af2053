"""Deduplication by key and multiset comparison of DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from shopstrata.operators.skew import transform_by_key


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, dropping rows with a null key.

    Uses an aggregation rather than a window, so each input partition shuffles one row per key.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_columns)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )


def compare_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``source_copies`` and ``target_copies``.

    Columns are matched by name and nulls compare equal. Most rows are unique, so they are shuffled
    into small partitions before counting; only frequent rows use map-side aggregation.
    """
    combined = source.withColumn("_in_source", lit(True)).unionByName(
        target.withColumn("_in_source", lit(False))
    )

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*source.columns).agg(
            count_if("_in_source").alias("source_copies"),
            count_if(~col("_in_source")).alias("target_copies"),
        )

    # Spark normalizes floats before grouping, so partitioning by them would cause a second shuffle.
    dtypes = combined.drop("_in_source").dtypes
    keys = [
        name for name, dtype in dtypes if "double" not in dtype and "float" not in dtype
    ]
    return (
        transform_by_key(combined, keys, count_occurrences)
        if keys
        else count_occurrences(combined)
    )
