"""A persistent log of completed steps, so that a restarted job can skip them."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from shopstrata.sources.tables import Table


class RunLog:
    """An append-only table with one row per completed step of a run."""

    def __init__(self, spark: SparkSession, name: str):
        self.table = Table(spark, name)

    def finished_steps(self, run_id: str) -> dict[str, int]:
        """Return the number of rows written by each completed step of a run."""
        if not self.table.exists():
            return {}
        steps_df = self.table.read().filter(col("run_id") == run_id)
        return dict(steps_df.select("step", "row_count").collect())

    def record(self, run_id: str, step: str, row_count: int) -> None:
        """Record a step as completed."""
        self.table.append(
            self.table.spark.range(1, numPartitions=1).select(
                lit(run_id).alias("run_id"),
                lit(step).alias("step"),
                lit(row_count).cast("bigint").alias("row_count"),
                current_timestamp().alias("finished_at"),
            )
        )
