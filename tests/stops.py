"""Fault injection helpers that simulate process failures at specific points in a job."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from shopstrata.sources import tables
from shopstrata.sources.daily_tables import DailyTable


class Stopped(Exception):
    """Raised by a test to simulate a process crash."""


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def stop_after(owner: object, method: str, calls: int = 1):
    """Simulate a crash as soon as ``method`` has completed ``calls`` times."""
    original_method = getattr(owner, method)
    results = []

    def call_then_crash(*args, **kwargs):
        results.append(original_method(*args, **kwargs))
        if len(results) == calls:
            raise Stopped
        return results[-1]

    with mock.patch.object(owner, method, call_then_crash):
        yield


def stop_during_overwrite():
    """Simulate a crash after new daily partitions are written but before they are published."""
    original_write = DailyTable._write

    def write_then_crash(*args):
        result = original_write(*args)
        if any(arg == "overwrite" for arg in args):
            raise Stopped
        return result

    return mock.patch.object(DailyTable, "_write", write_then_crash)


def stop_before_the_catalog_knows():
    """Simulate a crash between writing a table's new version marker and updating the catalog."""
    return stop_after(tables, "write_marker")


def crash_at_statement(sql_fragment: str):
    """Simulate a crash just before the first SQL statement containing ``sql_fragment`` runs."""
    original_sql = SparkSession.sql

    def execute_or_crash(spark, statement):
        if sql_fragment in statement:
            raise Stopped
        return original_sql(spark, statement)

    return mock.patch.object(SparkSession, "sql", execute_or_crash)


def stop_within_the_catalog():
    """Simulate a crash after the catalog exposes new partitions but before it records the version."""
    return crash_at_statement(" SET TBLPROPERTIES ")


PUBLISH_CRASH_POINTS = [
    stop_during_overwrite,
    stop_before_the_catalog_knows,
    stop_within_the_catalog,
]
