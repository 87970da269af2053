"""Reducing shuffle in partitioned writes by using the existing row order of source files.

Logs are written in roughly chronological order, so most rows are already clustered by date and need
no shuffle. Clustering is measured at runtime and affects only performance, not results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from shopstrata.operators.skew import (
    can_broadcast,
    filter_bloom_matches,
    exclude_bloom_matches,
)
from shopstrata.session import materialize
from shopstrata.sources.tables import limit_write_task_size

# Files are analyzed in segments of this many rows. A run is one partition's rows within a segment.
STRETCH_ROWS = 500_000
# Shorter runs are shuffled to avoid small files.
MIN_RUN_ROWS = 50_000
# Write tasks sort their rows, so a task that reads more than this has all its rows shuffled.
MAX_TASK_ROWS = 2_000_000

_RUN = "_run"


def cluster_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows for a partitioned write, keeping long runs in the tasks that read them.

    The remaining rows are shuffled. Falls back to a full shuffle unless ``df`` is a direct Parquet
    scan that is too large to broadcast and has most of its rows in long runs.
    """

    def rebalance(input_df: DataFrame) -> DataFrame:
        return input_df.drop(_RUN).hint("rebalance", partition_column)

    if can_broadcast(df) or not _is_parquet_scan(df):
        return rebalance(df)
    file_metadata = df.metadataColumn("_metadata")
    segment = floor(file_metadata["row_index"] / STRETCH_ROWS)
    tagged_df = df.withColumn(
        _RUN, xxhash64(file_metadata["file_path"], segment, partition_column)
    )
    task_row_count = F.sum("count").over(Window.partitionBy("task"))
    with limit_write_task_size(df.sparkSession):
        runs_df = materialize(
            tagged_df.groupBy(spark_partition_id().alias("task"), _RUN)
            .count()
            .withColumn(
                "stays",
                (col("count") >= MIN_RUN_ROWS) & (task_row_count <= MAX_TASK_ROWS),
            )
        )
    row_counts = dict(runs_df.groupBy("stays").sum("count").collect())
    if row_counts.get(True, 0) <= row_counts.get(False, 0):
        return rebalance(df)
    long_runs_df = runs_df.filter("stays")
    unshuffled_df = filter_bloom_matches(tagged_df, long_runs_df, _RUN).drop(_RUN)
    return unshuffled_df.unionByName(
        rebalance(exclude_bloom_matches(tagged_df, long_runs_df, _RUN))
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan with only deterministic projections and filters."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
