"""Task sizing helpers that scale the task count with the input to keep task size bounded.

Spark sizes tasks by compressed bytes. Events compress to a few bytes each, so a default-sized task
reads millions of them, and every sort and aggregation in that task holds them uncompressed.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shopstrata.session import settings_applied, get_shuffle_partitions

MEGABYTE = 1 << 20

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 8 * MEGABYTE
# Upper bound on shuffle partitions, unless the session is configured with more.
_MAX_TASKS = 1 << 15

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def estimate_task_count(row_count: float) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``row_count`` rows."""
    return min(max(math.ceil(row_count / ROWS_PER_TASK), 1), _MAX_TASKS)


def get_task_size_settings(
    spark: SparkSession, file_bytes: int, shuffle_bytes: int
) -> dict[str, str]:
    """Return settings that cap input bytes per task, preserving any lower session limits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": file_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    return {
        key: str(size)
        for key, size in limits.items()
        if size < parse_bytes(spark.conf.get(key))
    }


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits tasks processing ``df`` to about ``BYTES_PER_TASK``.

    The initial shuffle partition count scales with the input size of ``df``, and AQE coalesces
    small partitions. Only actions executed inside the context are affected.
    """
    spark = df.sparkSession
    settings = get_task_size_settings(spark, BYTES_PER_TASK, BYTES_PER_TASK)
    # Shuffled rows take about twice the space of stored ones.
    num_partitions = min(
        math.ceil(2 * _estimate_input_bytes(df) / BYTES_PER_TASK), _MAX_TASKS
    )
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        settings[_INITIAL_PARTITIONS_SETTING] = str(num_partitions)
    return settings_applied(spark, settings)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics, skipping sources of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)
