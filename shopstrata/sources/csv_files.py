"""Landing CSV I/O. Files have a header, comma delimiters, doubled quotes and literal backslashes.

Incoming files have one record per line and second-precision timestamps. Lossless exports may need
multiline records and fractional seconds. A sidecar marker file signals this to the readers, whether
the input path is a directory, a single file or a glob pattern.
"""

import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    raise_error,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shopstrata.functions.parsing import is_string_column, parse_as
from shopstrata.sources.files import (
    list_entry_names,
    list_files,
    path_exists,
    read_marker,
    write_marker,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_EXPORT_MARKER = "_export.json"
_EXPORTED_FILE_PATTERN = r"/part-[^/]+\.csv$"
# Multiline CSV files are not splittable on read, so cap their size.
_ROWS_PER_MULTILINE_FILE = 500_000


class _ReadMode(NamedTuple):
    """Reader configuration for a CSV file."""

    is_export: bool
    is_multiline: bool

    def configure(self, reader: DataFrameReader | DataStreamReader):
        multiline_options = (
            {"multiLine": True, "lineSep": "\n"} if self.is_multiline else {}
        )
        return reader.options(
            **_CSV_OPTIONS, **multiline_options, recursiveFileLookup=True
        )


def source_file_name() -> Column:
    """Return each row's source file name, using the ``file_name=...`` partition value if any."""
    path = col("_metadata.file_path")
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    # Partition values are percent-encoded twice: for the directory name, then for the URI.
    file_name = when(path.contains("/file_name="), _percent_decode(partition_value))
    return _percent_decode(file_name.otherwise(col("_metadata.file_name"))).alias(
        "file_name"
    )


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file, directory or glob as string columns, with a leading ``file_name`` column.

    Fields are matched by position. Headers and blank lines are skipped, extra fields are ignored,
    and missing or empty fields become null.
    """
    file_groups = _group_files_by_read_mode(spark, path).items()
    return reduce(
        DataFrame.union,
        (_read_as_strings(spark.read, *group, schema) for group in file_groups),
    )


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like ``read_text`` and parse to the schema types, nulling only the malformed fields."""
    typed_dfs = [
        parse_columns(
            _read_as_strings(spark.read, mode, paths, schema),
            schema,
            fractions=mode.is_export,
        )
        for mode, paths in _group_files_by_read_mode(spark, path).items()
    ]
    return reduce(DataFrame.union, typed_dfs)


def stream_typed(
    spark: SparkSession, reader: DataStreamReader, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream files from a landing directory, parsing them like ``read_typed``."""
    marker = read_marker(spark, f"{landing_dir}/{_EXPORT_MARKER}")
    mode = _ReadMode(bool(marker), bool(marker.get("multiline_files")))
    return parse_columns(
        _read_as_strings(reader, mode, landing_dir, schema),
        schema,
        fractions=mode.is_export,
    )


def parse_columns(raw_df: DataFrame, schema: StructType, fractions: bool) -> DataFrame:
    """Parse string columns to their schema types. ``fractions`` allows microsecond timestamps."""
    return raw_df.withColumns(
        {
            field.name: parse_as(col(field.name), field.dataType, fractions)
            for field in schema
        }
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory with column names from the header and types inferred from all rows.

    Schema inference costs a second pass over the files. Timestamps are read as ``timestamp_ntz``,
    with no time zone conversion.
    """
    paths_by_mode = _group_files_by_read_mode(spark, path)
    inference_reader = max(paths_by_mode, key=lambda mode: mode.is_multiline).configure(
        spark.read
    )
    inferred_schema = (
        inference_reader.options(inferSchema=True, preferDate=False).csv(path).schema
    )
    timestamp_columns = [
        field.name for field in inferred_schema if field.dataType == TimestampType()
    ]
    schema = StructType()
    for field in inferred_schema:
        schema.add(
            field.name,
            StringType() if field.name in timestamp_columns else field.dataType,
        )
    df = reduce(
        DataFrame.union,
        (
            mode.configure(spark.read).csv(paths, schema)
            for mode, paths in paths_by_mode.items()
        ),
    )
    return df.withColumns(
        {
            name: df[df.columns.index(name)].try_cast("timestamp_ntz")
            for name in timestamp_columns
        }
    )


def export(df: DataFrame, path: str) -> None:
    """Overwrite a directory with ``df`` as CSV. Values round-trip, but empty strings become null.

    Multiline records are written to separate files so that the other files stay splittable.
    Spark cannot read a NUL that follows a quote, so such values fail the export.

    Raises:
        FileExistsError: If the directory holds anything but part files from a previous export.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        unexpected_file = (
            list_files(spark, path)
            .filter(~col("path").rlike(_EXPORTED_FILE_PATTERN))
            .first()
        )
        if unexpected_file:
            raise FileExistsError(
                f"Exporting to {path} would replace {unexpected_file.path}"
            )

    row_text = concat_ws(
        ",", *[name for name in df.columns if is_string_column(df, name)]
    )
    nul_error = raise_error("A NUL after a quote would not be read back")
    has_line_break = when(row_text.contains('"\0'), nul_error).otherwise(
        row_text.contains("\n") | row_text.contains("\r")
    )
    # Casting emits fractional seconds only when present; the writer default truncates microseconds.
    df = df.withColumns(
        {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )
    observation, multiline_files = Observation(), []
    single_line_df = df.observe(
        observation, count_if(has_line_break).alias("breaks")
    ).filter(~has_line_break)
    single_line_df.write.options(**_CSV_OPTIONS).csv(path, "overwrite", lineSep="\n")
    if observation.get["breaks"]:
        single_line_files = set(list_entry_names(spark, path))
        writer = (
            df.filter(has_line_break).hint("rebalance").write.options(**_CSV_OPTIONS)
        )
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_MULTILINE_FILE)
        writer.csv(path, "append", lineSep="\n")
        multiline_files = sorted(set(list_entry_names(spark, path)) - single_line_files)
    write_marker(
        spark, f"{path}/{_EXPORT_MARKER}", {"multiline_files": multiline_files}
    )


def _read_as_strings(
    reader: DataFrameReader | DataStreamReader,
    mode: _ReadMode,
    paths: str | list[str],
    schema: StructType,
) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return (
        mode.configure(reader)
        .csv(paths, string_schema)
        .select(source_file_name(), *schema.names)
    )


def _group_files_by_read_mode(
    spark: SparkSession, path: str
) -> dict[_ReadMode, list[str]]:
    """Group the files matching ``path`` by read mode. A single mode maps to ``path`` itself."""
    markers, paths_by_mode = {}, defaultdict(list)
    for file_path in map(unquote, list_files(spark, path).inputFiles()):
        parent_dir, _, file_name = file_path.rpartition("/")
        if re.search(_EXPORTED_FILE_PATTERN, file_path) and parent_dir not in markers:
            markers[parent_dir] = read_marker(spark, f"{parent_dir}/{_EXPORT_MARKER}")
        marker = (
            markers[parent_dir] if re.search(_EXPORTED_FILE_PATTERN, file_path) else {}
        )
        mode = _ReadMode(bool(marker), file_name in marker.get("multiline_files", ()))
        paths_by_mode[mode].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path))
    return (
        paths_by_mode
        if len(paths_by_mode) > 1
        else {next(iter(paths_by_mode), _ReadMode(False, False)): [path]}
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
