"""Catalog tables that preserve their format and partitioning and stay readable during overwrites.

``saveAsTable(mode="overwrite")`` drops a table before computing the new rows, so a failure loses
the data. Parquet and ORC tables here use blue/green directories under the schema location instead.
New rows are written to the inactive directory, and the catalog is updated only after the write
succeeds. The swap moves no data, which matters on object stores. Tables in other formats or
catalogs use their catalog's native overwrite.

A marker file in each directory stores the table metadata. This lets a new process re-register the
tables when the catalog does not persist across sessions.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import dropwhile, takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import StructType

from shopstrata.session import materialize, settings_applied
from shopstrata.sizing import MEGABYTE, get_task_size_settings
from shopstrata.sources.files import (
    list_entry_names,
    path_exists,
    read_markers,
    write_marker,
)

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Partitions are stored in numbered slot directories, so a new version can coexist with the old one.
SLOT = "_slot"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSION_PROPERTY = "shopstrata.version"

_SESSION_CATALOG = "spark_catalog"
_FILE_FORMATS = ("parquet", "orc")
_FOLDER_SUFFIXES = ("blue", "green")
# Commits alternate between two marker files, so a partial write leaves the previous one intact.
_MARKERS = ("_table.json", "_table.other.json")

_OVERWRITE_ALL_PARTITIONS = {"spark.sql.sources.partitionOverwriteMode": "static"}
_PARTITIONED_WRITE_SETTINGS = {
    # Without these, each partition would be written by a single task regardless of its size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # File open overhead dominates for small daily partitions, so use all cores even on tiny writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
# Cap the input size of each write task so that it can sort its rows without spilling.
_WRITER_FILE_BYTES = 16 * MEGABYTE
_WRITER_SHUFFLE_BYTES = 32 * MEGABYTE


@dataclass(frozen=True)
class TableMetadata:
    """A table's storage metadata, as reported by the catalog."""

    format: str
    partition_columns: tuple[str, ...] = ()
    folder: str = ""
    version: int = 0


class MissingTableError(LookupError):
    """Raised when a job's input table does not exist."""


def as_arranged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is, to skip rebalancing when each task holds few table partitions."""
    return rows


def limit_write_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the task size settings for partitioned writes."""
    size_settings = get_task_size_settings(
        spark, _WRITER_FILE_BYTES, _WRITER_SHUFFLE_BYTES
    )
    return settings_applied(spark, _PARTITIONED_WRITE_SETTINGS | size_settings)


def quoted(name: str) -> str:
    """Backtick-quote each part of a qualified identifier for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_catalog(name: str) -> str:
    """Return the quoted ``schema.table`` identifier without its catalog."""
    return quoted(".".join(name.split(".")[-2:]))


def partition(column: str, value: str) -> str:
    """Build a SQL ``PARTITION`` clause from the value in a partition directory name."""
    literal = "null" if value == NULL_PARTITION else _sql_string_literal(value)
    return f"PARTITION ({quoted(column)} = {literal})"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
        for field in schema
    )


def require_catalog(spark: SparkSession, catalog: str) -> None:
    """Raise a ValueError if the catalog is not configured in the session."""
    if catalog != _SESSION_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        raise ValueError(f"There is no catalog named {catalog}")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, by default in the Spark warehouse directory."""
    location_clause = f" LOCATION {_sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{location_clause}")


def register_stored_tables(spark: SparkSession, schema: str) -> None:
    """Register and refresh every blue/green table found in a schema's directory."""
    for entry in list_entry_names(
        spark, spark.catalog.getDatabase(quoted(schema)).locationUri
    ):
        short_name, _, suffix = entry.rpartition(".")
        name = f"{schema}.{short_name}"
        if suffix in _FOLDER_SUFFIXES and Table(spark, name).exists():
            spark.catalog.refreshTable(quoted(name))


class Table:
    """A table named ``schema.table`` or ``catalog.schema.table``. Assumes a single writer.

    Args:
        sort_by: Columns to sort by within each file of a partitioned table, so that filters on
            them can skip pages.
    """

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, name: str, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.name = name
        self.sort_by = sort_by
        self.schema_name, _, self.short_name = name.rpartition(".")
        if not self.schema_name:
            raise ValueError(f"The table name {name!r} needs a schema")

    def exists(self) -> bool:
        """Return whether the table exists, registering it if it is found only in storage."""
        if self.spark.catalog.tableExists(quoted(self.name)):
            return True
        if not (self._in_session_catalog() and self._schema_exists()):
            return False
        markers = {
            directory: marker for directory, marker in self._markers().items() if marker
        }
        if markers:
            latest_dir = max(
                markers, key=lambda directory: markers[directory]["version"]
            )
            self._register(latest_dir, markers[latest_dir])
        return bool(markers)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self._require()
        self.spark.catalog.refreshTable(quoted(self.name))
        return self.spark.table(quoted(self.name))

    def layout(self) -> TableMetadata:
        """Return the storage metadata, using the session's default format for a missing table."""
        if not self.exists():
            return TableMetadata(
                self.spark.conf.get("spark.sql.sources.default").lower()
            )
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {quoted(self.name)}"
        ).collect()

        def parse_section(header: str) -> dict[str, str]:
            remaining_rows = dropwhile(
                lambda row: row.col_name != header, describe_rows
            )
            section_rows = takewhile(lambda row: row.col_name, remaining_rows)
            return {
                name: value
                for name, value, _ in section_rows
                if not name.startswith("# ")
            }

        details = parse_section("# Detailed Table Information")
        version_match = re.search(
            rf"{VERSION_PROPERTY}=(\d+)", details.get("Table Properties", "")
        )
        return TableMetadata(
            details.get("Provider", "").lower(),
            tuple(parse_section("# Partition Information")),
            details.get("Location", "").removesuffix(f"/{SLOT}=0"),
            int(version_match[1]) if version_match else 0,
        )

    def replace(self, rows: DataFrame, arrange: Transform | None = None) -> int:
        """Create the table or overwrite its data and schema. Return the number of rows written.

        An existing table keeps its format and any partition columns still present in ``rows``.
        ``rows`` may be derived from the table itself. If computing it fails, nothing changes.

        Args:
            arrange: Repartitions the rows of a partitioned table to control its file layout.
        """
        metadata = self.layout()
        retained_columns = [
            column for column in metadata.partition_columns if column in rows.columns
        ]
        partitioned_by = list(self.partition_columns or retained_columns)
        if dropped_columns := set(metadata.partition_columns) - set(partitioned_by):
            log.warning(
                "%s is no longer partitioned by %s",
                self.name,
                ", ".join(sorted(dropped_columns)),
            )
        if metadata.format in _FILE_FORMATS and self._in_session_catalog():
            row_count = self._replace_folder(rows, metadata, partitioned_by, arrange)
        else:
            row_count = self._replace_through_catalog(
                rows, metadata.format, partitioned_by
            )
        log.info("Replaced %s with %d rows", self.name, row_count)
        return row_count

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            blue_dir, _ = self._folders()
            marker = _build_marker(schema, "parquet", self.partition_columns)
            self._publish(blue_dir, marker | {"slots": {}})

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if needed. Return the number of rows appended."""
        if not self.exists():
            return self.replace(rows)
        is_file_based = (
            self._in_session_catalog() and self.layout().format in _FILE_FORMATS
        )
        if is_file_based and self.is_stream_sink():
            raise ValueError(
                f"Readers of {self.name} see only the rows that its stream writes"
            )
        with self._writer(rows.select(self._schema().names)) as (writer, observation):
            writer.insertInto(quoted(self.name))
        row_count = observation.get["rows"]
        log.info("Appended %d rows to %s", row_count, self.name)
        return row_count

    def link(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table without copying or changing them."""
        self._register(path, _build_marker(schema, "parquet", []) | {"version": 0})

    def own_folder(self) -> str:
        """Return the table location after validating that it can be modified in place."""
        return self._own_state()[0].folder

    def retired_folders(self) -> list[str]:
        """Return the inactive directories, which hold previous or uncommitted table versions."""
        active_name = self.own_folder().rpartition("/")[2]
        inactive_dirs = [
            path for path in self._folders() if path.rpartition("/")[2] != active_name
        ]
        return [path for path in inactive_dirs if path_exists(self.spark, path)]

    def is_stream_sink(self) -> bool:
        """Return whether this is a streaming file sink, whose readers see only files in its log."""
        return path_exists(self.spark, f"{self.own_folder()}/_spark_metadata")

    def _own_state(self) -> tuple[TableMetadata, dict]:
        """Return the catalog metadata and latest marker of a table written by this class."""
        self._require()
        metadata = self.layout()
        marker = self._newest_marker(metadata.folder)
        if marker.get("partitioned_by") != list(self.partition_columns):
            columns = ", ".join(self.partition_columns) or "no column"
            raise ValueError(
                f"{self.name} was not written as a table partitioned by {columns}"
            )
        return metadata, marker

    @contextmanager
    def _writer(
        self,
        rows: DataFrame,
        partitioned_by: Sequence[str] = (),
        slot: Column | None = None,
        arrange: Transform | None = None,
    ) -> Iterator[tuple[DataFrameWriter, Observation]]:
        """Yield a writer and an observation of ``rows`` and ``partitions``, avoiding a re-read.

        A small partition gets one file, and a large one is split across multiple tasks and files.
        """
        observation = Observation()
        row_count = count("*").alias("rows")
        if not partitioned_by:
            yield rows.observe(observation, row_count).write, observation
            return
        partitioned_df = (
            arrange(rows) if arrange else rows.hint("rebalance", *partitioned_by)
        )
        partitioned_by = [SLOT, *partitioned_by]
        partitioned_df = partitioned_df.withColumn(SLOT, slot).sortWithinPartitions(
            *partitioned_by, *self.sort_by
        )
        value = coalesce(col(partitioned_by[-1]).cast("string"), lit(NULL_PARTITION))
        observed_df = partitioned_df.observe(
            observation, row_count, collect_set(value).alias("partitions")
        )
        spark = rows.sparkSession
        # Partitions are rewritten often and stored in two versions, so favor higher compression.
        codec = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = observed_df.write.option("parquet.compression", codec).partitionBy(
            *partitioned_by
        )
        with limit_write_task_size(spark):
            yield writer, observation

    def _replace_folder(
        self,
        rows: DataFrame,
        metadata: TableMetadata,
        partitioned_by: list[str],
        arrange: Transform | None,
    ) -> int:
        blue_dir, green_dir = self._folders()
        target_dir = (
            green_dir
            if metadata.folder.endswith(f".{_FOLDER_SUFFIXES[0]}")
            else blue_dir
        )
        with self._writer(rows, partitioned_by, lit(0), arrange) as (
            writer,
            observation,
        ):
            writer.save(
                target_dir,
                metadata.format,
                "overwrite",
                partitionOverwriteMode="static",
            )
        marker = _build_marker(rows.schema, metadata.format, partitioned_by)
        if [dict(rows.dtypes)[column] for column in partitioned_by] == ["date"]:
            marker["slots"] = dict.fromkeys(observation.get["partitions"], 0)
        self._publish(target_dir, marker)
        return observation.get["rows"]

    def _replace_through_catalog(
        self, rows: DataFrame, table_format: str, partitioned_by: list[str]
    ) -> int:
        name = quoted(self.name)
        if self._in_session_catalog():
            # The session catalog truncates the table before writing, so materialize the rows first.
            rows = materialize(rows)
        if self.exists() and sorted(self.read().dtypes) == sorted(rows.dtypes):
            with settings_applied(self.spark, _OVERWRITE_ALL_PARTITIONS):
                rows.select(self._schema().names).write.insertInto(name, overwrite=True)
        else:
            rows.write.saveAsTable(
                name, table_format, "overwrite", partitioned_by or None
            )
        return self.read().count()

    def _in_session_catalog(self) -> bool:
        catalog = (
            self.schema_name.rpartition(".")[0] or self.spark.catalog.currentCatalog()
        )
        return catalog.lower() == _SESSION_CATALOG

    def _schema_exists(self) -> bool:
        return self.spark.catalog.databaseExists(quoted(self.schema_name))

    def _schema(self) -> StructType:
        return self.spark.table(quoted(self.name)).schema

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"The table {self.name} does not exist")

    def _folders(self) -> list[str]:
        root = self.spark.catalog.getDatabase(quoted(self.schema_name)).locationUri
        return [
            f"{root}/{self.short_name.lower()}.{suffix}" for suffix in _FOLDER_SUFFIXES
        ]

    def _markers(self) -> dict[str, dict]:
        return {
            directory: self._newest_marker(directory) for directory in self._folders()
        }

    def _newest_marker(self, directory: str) -> dict:
        markers = read_markers(self.spark, directory, _MARKERS)
        return max(markers, key=lambda marker: marker.get("version", 0))

    def _publish(self, directory: str, marker: dict) -> None:
        self._register(directory, self._commit(directory, marker))

    def _commit(self, directory: str, marker: dict) -> dict:
        """Commit a marker as the next table version, preserving the marker file it derives from."""
        version = 1 + max(
            existing.get("version", 0) for existing in self._markers().values()
        )
        name = _MARKERS[marker.get("name") == _MARKERS[0]]
        marker = marker | {"version": version, "name": name}
        write_marker(self.spark, f"{directory}/{name}", marker)
        return marker

    def _register(self, directory: str, marker: dict) -> None:
        """Point the catalog at a directory. Tables are external, so only metadata changes.

        A partitioned table is staged first, so readers never see it partially registered.
        """
        spark, name = self.spark, quoted(self.name)
        if not marker["partitioned_by"]:
            if not spark.catalog.tableExists(name):
                self._create_entry(name, directory, marker)
                return
            metadata = self.layout()
            current_definition = (
                metadata.format,
                metadata.partition_columns,
                _schema_to_ddl(self._schema()),
            )
            if current_definition == (marker["format"], (), marker["columns"]):
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(directory)}"
                )
                return
        staging_table = self._stage(directory, marker)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"ALTER TABLE {quoted(staging_table)} RENAME TO {strip_catalog(self.name)}"
        )

    def _stage(self, directory: str, marker: dict) -> str:
        """Register a staging table from a marker and return its name."""
        staging_table = f"{self.name}__next"
        self.spark.sql(f"DROP TABLE IF EXISTS {quoted(staging_table)}")
        self._create_entry(quoted(staging_table), directory, marker)
        return staging_table

    def _create_entry(self, quoted_name: str, directory: str, marker: dict) -> None:
        partitioned_by = marker["partitioned_by"]
        storage_clause = f"LOCATION {_sql_string_literal(directory)}"
        if partitioned_by:
            partitioning = ", ".join(map(quoted, partitioned_by))
            storage_clause = f"PARTITIONED BY ({partitioning}) LOCATION {_sql_string_literal(f'{directory}/{SLOT}=0')}"
        self.spark.sql(
            f"CREATE TABLE {quoted_name} ({marker['columns']}) USING {marker.get('format', 'parquet')} "
            f"{storage_clause} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{marker['version']}')"
        )
        if partitioned_by and "slots" not in marker:
            self.spark.catalog.recoverPartitions(quoted_name)
        elif partitioned_by:
            self._add_partitions(
                quoted_name, directory, *partitioned_by, marker["slots"]
            )

    def _add_partitions(
        self, quoted_name: str, directory: str, column: str, slots: dict
    ) -> None:
        paths = {
            value: f"{directory}/{SLOT}={slot}/{column}={value}"
            for value, slot in slots.items()
        }
        partition_specs = [
            f"{partition(column, value)} LOCATION {_sql_string_literal(path)}"
            for value, path in paths.items()
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {quoted_name} ADD {' '.join(partition_specs)}")


def _build_marker(
    schema: StructType, table_format: str, partitioned_by: Sequence[str]
) -> dict:
    columns = _schema_to_ddl(schema)
    return {
        "columns": columns,
        "format": table_format,
        "partitioned_by": list(partitioned_by),
    }
