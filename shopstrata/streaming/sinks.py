"""Run streaming queries that write to tables without data loss or duplicates on restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.session import cached, is_local_mode, settings_applied
from shopstrata.sources.files import read_marker
from shopstrata.sources.tables import Table

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _get_checkpoint_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that reduce checkpoint overhead in local mode, or none on a cluster.

    On a local disk, the default checkpoint writer spawns several processes per file.
    """
    if not is_local_mode(spark):
        return {}
    return {
        _FILE_MANAGER_SETTING: spark.conf.get(
            _FILE_MANAGER_SETTING, _PLAIN_FILE_MANAGER
        )
    }


class StreamRunner:
    """Start and await streaming queries, with a separate checkpoint for each target table.

    Args:
        checkpoint_dir: Durable directory shared by all executors. Reuse it across restarts.
        interval: Trigger interval, such as ``5 minutes``. If omitted, each query processes all
            available data and stops.
    """

    def __init__(self, checkpoint_dir: str, interval: str | None = None):
        self.checkpoints = checkpoint_dir
        self.interval = interval
        self._running: list[StreamingQuery] = []

    def append(self, df: DataFrame, table: Table) -> None:
        """Append each row exactly once through Spark's file sink, which then owns the table."""
        table.create_if_missing(df.schema)
        if not table.is_stream_sink() and table.read().inputFiles():
            raise ValueError(
                f"{table.name} holds files that no stream wrote, which would be hidden"
            )
        self._start(
            df.writeStream.format("parquet").option("path", table.own_folder()), table
        )

    def for_each_batch(
        self, df: DataFrame, table: Table, write_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``write_batch`` with each micro-batch, cached for the call, and its unique ID.

        A restart may replay the last batch with the same ID, so ``write_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so prefix the query ID to keep them unique.
            query_id = read_marker(table.spark, f"{self._checkpoint(table)}/metadata")[
                "id"
            ]
            with cached(batch_df):
                write_batch(batch_df, f"{query_id}/{batch_id}")

        self._start(df.writeStream.foreachBatch(process_batch), table)

    def wait(self) -> None:
        """Block until all started queries terminate. If one fails, stop the others and raise."""
        try:
            while self._running:
                self._running = [
                    query for query in self._running if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all started queries."""
        while self._running:
            self._running.pop().stop()

    def _checkpoint(self, table: Table) -> str:
        return f"{self.checkpoints}/{table.name}"

    def _start(self, writer: DataStreamWriter, table: Table) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self._checkpoint(table)).trigger(
            **trigger
        )
        with settings_applied(table.spark, _get_checkpoint_settings(table.spark)):
            self._running.append(writer.start())
