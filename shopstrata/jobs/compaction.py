"""Merging the small files that frequent and late appends leave in a table stored by day."""

import logging
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod

from shopstrata.operators.skew import salt_hash
from shopstrata.sources.daily_tables import DailyTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compute_target_file_count(
    files: int, size: int, target: int = TARGET_FILE_BYTES
) -> int:
    """How many files a day of ``size`` bytes should have; ``files`` if it is fine as it is.

    A day below the target belongs in one file. A larger one is left alone while its files average
    between a quarter of the target and twice the target.
    """
    if size >= target and target / 4 <= size / files <= 2 * target:
        return files
    return max(1, round(size / target))


def compact(
    table: DailyTable, target: int = TARGET_FILE_BYTES
) -> dict[date | None, int]:
    """Rewrite the days whose files are too small or too large; returns their new file counts.

    No row is added, dropped or changed, even if the job stops halfway and is run again.
    """
    plan = {
        day: wanted
        for day, files, size in table.files_per_day().collect()
        if (wanted := compute_target_file_count(files, size, target)) != files
    }
    arrange = partial(_repartition_by_plan, day_column=table.day_column, plan=plan)
    table.rewrite_days(plan, lambda rows: rows, arrange=arrange)
    log.info(
        "Compacted %d days of %s into %d files",
        len(plan),
        table.name,
        sum(plan.values()),
    )
    return plan


def _repartition_by_plan(
    rows: DataFrame, day_column: str, plan: dict[date | None, int]
) -> DataFrame:
    """Give each day a run of tasks, and deal its rows out among them."""
    first_tasks = accumulate(plan.values(), initial=0)
    runs = rows.sparkSession.createDataFrame(
        list(zip(plan, first_tasks, plan.values())),
        "_day date, _first_task int, _tasks int",
    )
    task = col("_first_task") + pmod(salt_hash(rows.columns), col("_tasks"))
    # One row per calendar day, so the broadcast does not grow with the table.
    return (
        rows.join(broadcast(runs), col(day_column).eqNullSafe(col("_day")))
        .withColumn("_task", task.cast("int"))
        .repartitionById(sum(plan.values()), "_task")
        .select(rows.columns)
    )
