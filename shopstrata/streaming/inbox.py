"""The landing directory for incoming events, with support for replaying an arrival log."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shopstrata.schemas import ARRIVALS
from shopstrata.sources.arrivals import split_by_arrival_time

# Process a backlog in micro-batches of this size rather than all at once.
MAX_BATCH_BYTES = 64 * 1024**3
# Spark skips files that are much older than the newest it has seen. A file moved in late keeps its
# modification time, so the age limit must be effectively disabled.
_UNLIMITED_FILE_AGE = "3650000d"


def build_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Build a stream reader that processes each file once, regardless of its age."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


@dataclass(frozen=True)
class Inbox:
    """An append-only landing directory of event arrivals stored as Parquet."""

    spark: SparkSession
    path: str
    max_batch_bytes: int = MAX_BATCH_BYTES

    def deliver(self, arrivals_df: DataFrame) -> None:
        """Append arrivals as new Parquet files."""
        arrivals_df.select(ARRIVALS.names).write.parquet(self.path, mode="append")

    def stream(self) -> DataFrame:
        """Read the arrivals as a streaming DataFrame."""
        return (
            build_file_stream_reader(self.spark, self.max_batch_bytes)
            .schema(ARRIVALS)
            .parquet(self.path)
        )

    def replay(
        self,
        arrivals_df: DataFrame,
        process_available: Callable[[], None],
        num_batches: int = 3,
    ) -> None:
        """Replay an arrival log in ordered batches, calling ``process_available`` after each."""
        for batch_df in split_by_arrival_time(arrivals_df, num_batches):
            self.deliver(batch_df)
            process_available()
