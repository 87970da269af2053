"""File listing and JSON marker utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """List a small directory's immediate children by name, or return ``[]`` if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of data files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.select("path", "length")


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a JSON marker file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON marker file, returning ``{}`` if it is missing or partially written."""
    return _read_json(*_get_filesystem_and_path(spark, path))


def read_markers(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> list[dict]:
    """Read several JSON marker files from one directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return [_read_json(fs, hadoop_path.suffix(f"/{name}")) for name in file_names]


def _read_json(fs: JavaObject, hadoop_path: JavaObject) -> dict:
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
