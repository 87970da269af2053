"""Checkpointing for long jobs, so only the current step is recomputed if an executor is lost."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shopstrata.session import new_scratch_path, settings_applied

CheckpointFn = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A step's shuffle files are not needed once its output is written, so Spark can clean them up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def save_result(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage, retaining the files for downstream readers."""
    return _save(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints to a new shared directory, which is deleted on exit."""
    checkpoint_dir = new_scratch_path(spark)
    step_ids = count()
    try:
        yield lambda rows: _save(rows, f"{checkpoint_dir}/{next(step_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def _save(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with settings_applied(spark, _STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
