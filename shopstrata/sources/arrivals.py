"""Splitting the event arrival log into batches for replay."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.clock import time_bucket


def split_by_arrival_time(arrivals_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split arrivals into consecutive, equal-length intervals of ``arrived_at``.

    Every row is in exactly one batch.
    """
    arrival_second = time_bucket("arrived_at", timedelta(seconds=1))
    min_second, max_second = arrivals_df.agg(
        F.min(arrival_second), F.max(arrival_second)
    ).first()
    if min_second is None:
        return [arrivals_df]
    interval = (max_second - min_second) // num_batches + 1
    batch_starts = [min_second + index * interval for index in range(num_batches)]
    return [
        arrivals_df.filter(arrival_second.between(start, start + interval - 1))
        for start in batch_starts
    ]
