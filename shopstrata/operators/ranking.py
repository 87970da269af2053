"""Running totals and ranks over groups of any size, up to a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shopstrata.session import materialize, get_shuffle_partitions

RANGE_COLUMN = "_range"
IS_DATA_ROW = "_is_row"


def assign_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows roughly evenly and store the partition ID in ``RANGE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to keep it stable across reads.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned.withColumn(RANGE_COLUMN, spark_partition_id()))


def union_range_offsets(partitioned: DataFrame, offsets: DataFrame) -> DataFrame:
    """Union data rows with the offsets from preceding ranges, with one partition per range.

    ``IS_DATA_ROW`` is false for offset rows, so they sort first and can be filtered out later.
    """
    return (
        partitioned.withColumn(IS_DATA_ROW, lit(True))
        .unionByName(
            offsets.withColumn(IS_DATA_ROW, lit(False)), allowMissingColumns=True
        )
        .repartitionById(get_shuffle_partitions(partitioned.sparkSession), RANGE_COLUMN)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add running totals of integer measures. ``order_by`` must be unique within each group.

    For each measure ``m``, adds ``m_so_far`` (the cumulative sum including the current row) and
    ``m_in_all`` (the group total). A constant measure of 1 produces a rank.

    Rows are range-partitioned and summed in parallel. Only one subtotal per range and group is
    needed to compute each range's starting offset.
    """
    running_columns = {name: f"{name}_so_far" for name in measures}
    total_columns = {name: f"{name}_in_all" for name in measures}

    summands = {
        running_columns[name]: value.cast("bigint") for name, value in measures.items()
    }
    partitioned = assign_ranges(df.withColumns(summands), [*group_by, *order_by])

    group_window = Window.partitionBy(*group_by).orderBy(RANGE_COLUMN)
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_by, RANGE_COLUMN)
        .agg(*[F.sum(column).alias(column) for column in running_columns.values()])
        .select(
            *group_by,
            RANGE_COLUMN,
            *[
                F.sum(running_columns[name]).over(all_ranges).alias(total_columns[name])
                for name in measures
            ],
            *[
                F.sum(running_columns[name])
                .over(preceding_ranges)
                .alias(running_columns[name])
                for name in measures
            ],
        )
    )

    running_window = (
        Window.partitionBy(*group_by, RANGE_COLUMN)
        .orderBy(IS_DATA_ROW, *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_range_offsets(partitioned, offsets)
        .withColumns(
            {
                column: F.sum(column).over(running_window)
                for column in running_columns.values()
            }
            | {
                column: F.max(column).over(running_window)
                for column in total_columns.values()
            }
        )
        .filter(IS_DATA_ROW)
        .drop(RANGE_COLUMN, IS_DATA_ROW)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a large group
    shuffles at most ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= count)
