"""Migration parity checks that compare two sets of layer tables row by row."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shopstrata.functions.money import sum_or_zero
from shopstrata.functions.parsing import is_string_column
from shopstrata.operators.merge import compare_row_counts
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import Table


def diff_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the ``side`` that has more and its ``surplus`` count.

    Only source columns are compared. String columns in the target are cast to the source types.
    """
    target_df = target_df.withColumns(
        {
            name: col(name).try_cast(dtype)
            for name, dtype in source_df.dtypes
            if is_string_column(target_df, name)
        }
    ).select(source_df.columns)
    count_diff = col("source_copies") - col("target_copies")
    side = when(count_diff > 0, "source").otherwise("target")
    return (
        compare_row_counts(source_df, target_df)
        .filter(count_diff != 0)
        .select(
            *source_df.columns, side.alias("side"), F.abs(count_diff).alias("surplus")
        )
    )


def compare_tables(source: Table, target: Table, diff_table: Table) -> DataFrame:
    """Write the row-level diff of two tables to ``diff_table`` and return a one-row summary.

    The summary is derived from the diff and the source row count, so the tables are shuffled once.
    """
    diff_table.replace(diff_rows(source.read(), target.read()))
    source_count_df = source.read().agg(count("*").alias("rows"))
    totals_df = (
        diff_table.read()
        .select("side", "surplus")
        .unionByName(source_count_df, allowMissingColumns=True)
        .agg(
            sum_or_zero("rows").alias("source_rows"),
            sum_or_zero("surplus", col("side") == "source").alias("source_only"),
            sum_or_zero("surplus", col("side") == "target").alias("target_only"),
        )
    )
    matched_count = col("source_rows") - col("source_only")
    return totals_df.select(
        lit(source.short_name).alias("table_name"),
        "source_rows",
        (matched_count + col("target_only")).alias("target_rows"),
        matched_count.alias("matched_rows"),
        "source_only",
        "target_only",
        (col("source_only") + col("target_only") == 0).alias("identical"),
    )


def compare_layers(spark: SparkSession, source: Layers, target: Layers) -> DataFrame:
    """Return one summary row per layer table, writing diffs to ``<target table>_differences``."""
    summary_dfs = [
        compare_tables(
            Table(spark, source_name),
            Table(spark, target_name),
            Table(spark, f"{target_name}_differences"),
        )
        for source_name, target_name in zip(source.tables, target.tables)
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
