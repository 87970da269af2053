"""Date-partitioned tables that support atomically overwriting any set of partitions.

Each partition alternates between two storage slots. New rows are written to the inactive slots,
a commit marker records each partition's active slot, and a single catalog operation updates the
locations of all changed partitions. Readers see either all the old data or all the new data.

Date lists are handled on the driver, since they grow with the date range and not the row count.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, regexp_extract, when

from shopstrata.operators.skew import filter_bloom_matches, exclude_bloom_matches
from shopstrata.session import materialize
from shopstrata.sources.files import list_entry_names, list_files
from shopstrata.sources.tables import (
    NULL_PARTITION,
    SLOT,
    VERSION_PROPERTY,
    Table,
    Transform,
    as_arranged,
    partition,
    quoted,
    strip_catalog,
)

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"

# None represents the null date partition.
Days = Collection[date | None]
_Slots = Mapping[date | None, int]

# Always-empty placeholder location for partitions being added to or dropped from the catalog.
_EMPTY_SLOT = "none"
# Prefixes of the staging directories that Spark leaves behind after an interrupted write.
_STAGING_DIR_PREFIXES = ("_temporary", ".spark-staging")


def with_batch_id(df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Add the batch ID column required by ``append_once``."""
    return df.withColumn(BATCH_ID, lit(batch_id).cast("string"))


def collect_distinct_days(df: DataFrame, day_column: Column | str) -> set[date | None]:
    """Collect the distinct dates in ``df`` to the driver."""
    return {day for (day,) in df.select(day_column).distinct().collect()}


def is_in_days(day_column: str, days: Days) -> Column:
    """Build a predicate matching ``day_column`` against ``days``, where None matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    matches_date = (
        expr(f"{quoted(day_column)} IN ({date_literals})")
        if date_literals
        else lit(False)
    )
    return matches_date | isnull(day_column) if None in days else matches_date


class DailyTable(Table):
    """A table partitioned by a date column."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        day_column: str,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, name, sort_by)
        self.day_column = day_column
        self.partition_columns = (day_column,)

    def read_days(self, days: Days) -> DataFrame:
        """Read the given date partitions, pruning all others."""
        return self.read().filter(is_in_days(self.day_column, days))

    def catch_up(self) -> None:
        """Sync the catalog to the latest committed version after an interrupted write."""
        self._own_version()

    def append(self, df: DataFrame, arrange: Transform | None = None) -> int:
        """Append rows to their date partitions, creating the table if it does not exist."""
        if not self.exists():
            return self.replace(df, arrange)
        table_dir, marker = self._own_version()
        slots = _parse_slots(marker)
        # New partitions must not pick up stale files from interrupted writes or emptied partitions.
        clean_slot = next(
            slot
            for slot in count(0, 2)
            if self._days_with_files(table_dir, slot) <= set(slots)
        )
        row_count, written_slots = self._write(
            df, table_dir, marker, slots, clean_slot, "append", arrange
        )
        if written_slots.keys() <= slots.keys():
            self.spark.catalog.refreshTable(quoted(self.name))
        else:
            self._publish_days(table_dir, marker, slots | written_slots)
        log.info("Appended %d rows to %s", row_count, self.name)
        return row_count

    def append_once(
        self, df: DataFrame, days: Days, batch_id: str, arrange: Transform | None = None
    ) -> int:
        """Append a batch idempotently, skipping rows already written under its ``batch_id``.

        Args:
            days: Partitions to check for a previous attempt. Empty if this cannot be a retry.
        """
        df = with_batch_id(df, batch_id)
        if days:
            self.catch_up()
            existing_df = self.read_days(days).filter(col(BATCH_ID) == batch_id)
            if not existing_df.isEmpty():
                df = materialize(df.exceptAll(existing_df.select(df.columns)))
        return self.append(df, arrange)

    def overwrite_days(
        self, days: Days, df: DataFrame, arrange: Transform | None = None
    ) -> int:
        """Overwrite the given date partitions with ``df``, leaving all others unchanged."""
        return self.rewrite_days(days, lambda _: df, arrange=arrange)

    def rewrite_days(
        self,
        days: Days,
        transform: Transform,
        *,
        arrange: Transform | None = None,
        once_for: str | None = None,
    ) -> int:
        """Rewrite the given partitions with ``transform`` and return the number of rows written.

        Args:
            arrange: Distributes the new rows across write tasks, and therefore across files.
            once_for: Idempotency key. The rewrite is skipped if it matches the last recorded key.
        """
        table_dir, marker = self._own_version()
        if not days or (once_for is not None and once_for == marker.get("change")):
            return 0
        unchanged_slots = dict(_parse_slots(marker))
        inactive_slots = {day: unchanged_slots.pop(day, 1) ^ 1 for day in days}
        df = transform(self.read_days(days)).filter(is_in_days(self.day_column, days))
        row_count, written_slots = self._write(
            df, table_dir, marker, inactive_slots, 0, "overwrite", arrange
        )
        change_metadata = {"change": once_for} if once_for else {}
        self._publish_days(
            table_dir, marker | change_metadata, unchanged_slots | written_slots
        )
        log.info("Rewrote %d days of %s with %d rows", len(days), self.name, row_count)
        return row_count

    def rewrite_keys(
        self, days: Days, keys: DataFrame, key_column: str, transform: Transform
    ) -> int:
        """Rewrite partitions like ``rewrite_days`` when only rows matching ``keys`` change.

        A Bloom filter lets most other rows be copied to the new files without a shuffle.

        Args:
            transform: Receives the rows matching ``keys`` plus any Bloom filter false positives.
                It must return the false positives unchanged.
        """

        def transform_matches(existing_df: DataFrame) -> DataFrame:
            updated_df = transform(
                filter_bloom_matches(existing_df, keys, key_column)
            ).hint("rebalance", self.day_column)
            return exclude_bloom_matches(existing_df, keys, key_column).unionByName(
                updated_df
            )

        return self.rewrite_days(days, transform_matches, arrange=as_arranged)

    def files_per_day(self) -> DataFrame:
        """Return each partition's data file count and total bytes, without reading the files."""
        table_dir, marker = self._own_version()
        slot, day = (
            regexp_extract("path", r"=(\d+)/[^/]+=([^/=]+)/[^/]+$", group)
            for group in (1, 2)
        )
        return (
            list_files(self.spark, table_dir)
            .withColumn(self.day_column, day.try_cast("date"))
            .filter(slot.try_cast("int") == self._slot_of_row(_parse_slots(marker), -1))
            .groupBy(self.day_column)
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def retired_folders(self) -> list[str]:
        """List directories holding superseded or uncommitted table or partition versions."""
        table_dir, marker = self._own_version()
        stale_dirs = super().retired_folders()
        for entry in list_entry_names(self.spark, table_dir):
            name, _, slot = entry.partition("=")
            if name == SLOT and slot != _EMPTY_SLOT:
                days = self._days_with_files(table_dir, int(slot))
                stale_dirs += [
                    f"{table_dir}/{entry}/{self.day_column}={value}"
                    for value in (str(day or NULL_PARTITION) for day in days)
                    if marker["slots"].get(value) != int(slot)
                ]
            elif entry.startswith(_STAGING_DIR_PREFIXES):
                stale_dirs.append(f"{table_dir}/{entry}")
        return sorted(stale_dirs)

    def _days_with_files(self, table_dir: str, slot: int) -> set[date | None]:
        names = list_entry_names(self.spark, f"{table_dir}/{SLOT}={slot}")
        return {_day(name.rpartition("=")[2]) for name in names if "=" in name}

    def _slot_of_row(self, slots: _Slots, default_slot: int) -> Column:
        days_by_slot = defaultdict(list)
        for day, slot in slots.items():
            days_by_slot[slot].append(day)
        days_by_slot.pop(default_slot, None)
        cases = [
            when(is_in_days(self.day_column, days), slot_id)
            for slot_id, days in days_by_slot.items()
        ]
        return coalesce(*cases, lit(default_slot))

    def _write(
        self,
        df: DataFrame,
        table_dir: str,
        marker: dict,
        slots: _Slots,
        default_slot: int,
        mode: str,
        arrange: Transform | None = None,
    ) -> tuple[int, dict[date | None, int]]:
        """Write each partition to its slot. Return the row count and the slots written, by date."""
        df = df.select(self._schema().names)
        slot = self._slot_of_row(slots, default_slot)
        with self._writer(df, self.partition_columns, slot, arrange) as (
            writer,
            observation,
        ):
            writer.save(
                table_dir, marker["format"], mode, partitionOverwriteMode="dynamic"
            )
        written_days = map(_day, observation.get["partitions"])
        return observation.get["rows"], {
            day: slots.get(day, default_slot) for day in written_days
        }

    def _publish_days(self, table_dir: str, marker: dict, slots: _Slots) -> None:
        serialized_slots = {
            str(day or NULL_PARTITION): slot for day, slot in slots.items()
        }
        self._switch(
            table_dir,
            self._commit(table_dir, marker | {"slots": serialized_slots}),
            marker["slots"],
        )

    def _own_version(self) -> tuple[str, dict]:
        """Return the table directory and marker, syncing the catalog after an interrupted write."""
        layout, marker = self._own_state()
        if marker["version"] != layout.version:
            partition_rows = self.spark.sql(
                f"SHOW PARTITIONS {quoted(self.name)}"
            ).collect()
            unknown_slots = dict.fromkeys(
                name.rpartition("=")[2] for (name,) in partition_rows
            )
            self._switch(layout.folder, marker, unknown_slots)
        return layout.folder, marker

    def _switch(
        self, table_dir: str, marker: dict, catalog_slots: Mapping[str, int | None]
    ) -> None:
        """Repoint partitions from ``catalog_slots`` to the marker's slots, atomically for readers.

        SQL can only relocate one partition at a time, so this calls the session catalog directly.
        """
        spark, quoted_name = self.spark, quoted(self.name)
        partitions_to_drop = catalog_slots.keys() - marker["slots"].keys()
        partitions_to_add = dict.fromkeys(
            marker["slots"].keys() - catalog_slots.keys(), _EMPTY_SLOT
        )
        slot_updates = dict(marker["slots"].items() - catalog_slots.items())
        slot_updates |= dict.fromkeys(partitions_to_drop, _EMPTY_SLOT)
        staging_table = self._stage(table_dir, marker | {"slots": slot_updates})
        self._add_partitions(quoted_name, table_dir, self.day_column, partitions_to_add)

        session_state = spark._jsparkSession.sessionState()
        target_id, staging_id = (
            session_state.sqlParser().parseTableIdentifier(strip_catalog(table))
            for table in (self.name, staging_table)
        )
        staged_partitions = session_state.catalog().listPartitions(
            staging_id, spark._jvm.scala.Option.empty()
        )
        session_state.catalog().alterPartitions(target_id, staged_partitions)

        if partitions_to_drop:
            drop_specs = ", ".join(
                partition(self.day_column, value) for value in partitions_to_drop
            )
            spark.sql(f"ALTER TABLE {quoted_name} DROP {drop_specs}")
        version_property = f"'{VERSION_PROPERTY}' = '{marker['version']}'"
        spark.sql(f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ({version_property})")
        spark.sql(f"DROP TABLE {quoted(staging_table)}")
        spark.catalog.refreshTable(quoted_name)


def _day(partition: str) -> date | None:
    return None if partition == NULL_PARTITION else date.fromisoformat(partition)


def _parse_slots(marker: dict) -> dict[date | None, int]:
    return {_day(partition): slot for partition, slot in marker["slots"].items()}
