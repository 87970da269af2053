"""Exact money arithmetic.

Amounts are stored as doubles but converted before summing, so totals are exact and independent of
partitioning and row order. Reports sum cents as 64-bit integers. Gold must accept any number in a
landing file, so it sums high-precision decimals and rounds once, at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, when

CENT_DIGITS = 2

_WIDE_DECIMAL = "decimal(28, 9)"
_BEYOND_DECIMAL = 1e19
MONEY_PARTIAL_COLUMNS = ("exact_sum", "huge_sum", "amounts")


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return rint(_column(amount) * 10**CENT_DIGITS).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount, represented as the nearest double."""
    return _column(cents) / 10**CENT_DIGITS


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum an integer column over the rows matching ``where``, or return 0 if none match."""
    filtered_value = _column(value) if where is None else when(where, _column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def total_cents(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts in cents over the rows matching ``where``, or return 0 if none match."""
    return sum_or_zero(to_cents(amount), where)


def total_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts exactly over the rows matching ``where``, or return 0 if none match."""
    return from_cents(total_cents(amount, where))


def money_partial_aggs(amount: Column | str) -> list[Column]:
    """Return partial aggregates (``MONEY_PARTIAL_COLUMNS``) that can be summed across groups.

    Amounts are kept to nine decimal places. Those with twenty or more integer digits, where a
    double no longer has cent precision, are summed as doubles.
    """
    amount = _column(amount)
    return [
        F.sum(amount.try_cast(_WIDE_DECIMAL)).alias("exact_sum"),
        F.sum(when(F.abs(amount) >= _BEYOND_DECIMAL, amount.cast("double"))).alias(
            "huge_sum"
        ),
        count(amount).alias("amounts"),
    ]


def finalize_money(divisor: Column) -> Column:
    """Combine the partial sums, divide by ``divisor`` and round to cents, half away from zero.

    Returns null if there are no amounts or ``divisor`` is not positive.
    """
    exact_sum = col("exact_sum")
    # Truncating to a tenth of a cent keeps the division exact and avoids double rounding.
    quotient = (exact_sum - exact_sum % (divisor * lit(Decimal("0.001")))) / divisor
    overflow_quotient = (
        col("huge_sum") + coalesce(exact_sum.cast("double"), lit(0.0))
    ) / divisor
    return when(
        divisor > 0,
        coalesce(overflow_quotient, F.round(quotient, CENT_DIGITS).cast("double")),
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(_column(denominator) > 0, _column(numerator) / _column(denominator))
