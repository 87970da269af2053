"""Date and time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Built-ins such as ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps around daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, trunc

# Precedes all real timestamps, so offsets are non-negative and truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def day_of(time_column: str) -> Column:
    """Return the date of a timestamp without time zone conversion."""
    return col(time_column).cast("date")


def week_of(time_column: str) -> Column:
    """Return the Monday that starts a timestamp's week."""
    return trunc(day_of(time_column), "week")


def month_of(time_column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(time_column), "month")


def hour_of(time_column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time_column).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_column)
    )


def date_literal(day: date) -> Column:
    """Build a date literal from a string, because ``lit`` fails on dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of ``day``."""
    return date_literal(day).cast("timestamp_ntz")


def time_bucket(time_column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp.

    ``width`` is truncated to whole seconds. Indexes are non-decreasing over time.
    """
    seconds = int(width.total_seconds())
    if seconds < 1:
        raise ValueError(f"A time slice must last at least a second, not {width}")
    return expr(f"CAST(`{time_column}` - {_ORIGIN} AS BIGINT) DIV {seconds}")


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The last day {end} lies before the first day {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
