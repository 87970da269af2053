"""Row-level predicates and derived values for events."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

SEARCH, VIEW, CART, PURCHASE = EVENT_TYPES = ("search", "view", "cart", "purchase")

# Events with a null in any of these columns are excluded from silver.
REQUIRED_COLUMNS = ("event_id", "event_time")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns), lit(True))


def is_valid(*extra_columns: str) -> Column:
    """Check whether the event id, event time and all ``extra_columns`` are non-null."""
    return all_not_null((*REQUIRED_COLUMNS, *extra_columns))


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type is in ``event_types`` (case- and whitespace-sensitive)."""
    return col("event_type").cast("string").isin(*event_types)


def is_purchase() -> Column:
    """Check whether the event type is exactly ``purchase``."""
    return is_event_type(PURCHASE)


def is_sale() -> Column:
    """Check whether a bronze event qualifies for gold: a purchase with a non-null id and time."""
    return is_valid() & is_purchase()
