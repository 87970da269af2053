"""Validation of the stored layers against user-defined metric expectations."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from shopstrata.plans.gold import compute_gold_totals
from shopstrata.sources.layers import Layers, sibling_table_name
from shopstrata.sources.tables import Table

log = logging.getLogger(__name__)

# Maximum number of failed checks to log. The stored report always contains all of them.
_MAX_LOGGED_FAILURES = 100


def compute_layer_metrics(spark: SparkSession, layers: Layers) -> DataFrame:
    """Compute the ``actual`` value of each of the eight metrics, scanning each table once."""

    def count_rows(table: str, metric: str) -> DataFrame:
        return Table(spark, table).read().agg(count("*").alias(metric))

    def unpivot_metrics(metrics: DataFrame) -> DataFrame:
        doubles = metrics.select([col(name).cast("double") for name in metrics.columns])
        return doubles.unpivot([], metrics.columns, "metric", "actual")

    table_metrics = [
        count_rows(layers.events, "bronze_events"),
        count_rows(layers.products, "bronze_products"),
        count_rows(layers.silver, "silver_rows"),
        compute_gold_totals(Table(spark, layers.gold).read()),
    ]
    return reduce(DataFrame.unionByName, map(unpivot_metrics, table_metrics))


def evaluate_checks(checks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per check, with the actual value of its metric and whether it ``passed``.

    ``==`` tests for equality; any other comparison is treated as ``>=``. A check fails if its
    metric is unknown or either value is null.
    """
    actual = col("actual")
    expected = col("expected")
    passed = when(col("comparison") == "==", actual == expected).otherwise(
        actual >= expected
    )
    # Safe to broadcast: there is one row per metric, regardless of layer size.
    return checks.join(broadcast(metrics), "metric", "left").select(
        "check_id",
        "check_label",
        "actual",
        "comparison",
        "expected",
        coalesce(passed, lit(False)).alias("passed"),
    )


def summarize_checks(report: DataFrame) -> DataFrame:
    """Return one row with the passed, failed and total check counts and an ``all_passed`` flag."""
    failed_count = count_if(~report["passed"])
    return report.agg(
        count_if(report["passed"]).alias("passed"),
        failed_count.alias("failed"),
        count("*").alias("total"),
        (failed_count == 0).alias("all_passed"),
    )


def verify(spark: SparkSession, layers: Layers, checks: DataFrame) -> DataFrame:
    """Evaluate all checks, write ``check_report`` alongside gold, and return the summary."""
    table = Table(spark, sibling_table_name(layers.gold, "check_report"))
    table.replace(evaluate_checks(checks, compute_layer_metrics(spark, layers)))
    report = table.read()
    failures = report.filter(~col("passed"))
    logged_failures = failures.orderBy("check_id").take(_MAX_LOGGED_FAILURES)
    for check in logged_failures:
        log.warning(
            "Check %(check_id)s (%(check_label)s) failed: "
            "found %(actual)s, expected %(comparison)s %(expected)s",
            check.asDict(),
        )
    if len(logged_failures) == _MAX_LOGGED_FAILURES:
        log.warning(
            "%d more failed checks are in %s",
            failures.count() - len(logged_failures),
            table.name,
        )
    return summarize_checks(report)
