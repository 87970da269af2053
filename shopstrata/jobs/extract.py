"""Deterministic user-level sampling for testing migrations and job changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from shopstrata.operators.merge import compare_row_counts
from shopstrata.schemas import EVENT_COLUMNS
from shopstrata.sources.tables import Table

DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 1

_HASH_BITS = 53


def is_sampled(fraction: float, seed: int) -> Column:
    """Check whether a row's user is in the sample, using a hash of only the user id and seed.

    For a fixed seed, a larger fraction includes every user sampled by a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    user_id = col("user_id")
    user_hash = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), user_id), 64 - _HASH_BITS
    )
    return user_id.isNotNull() & (user_hash < int(fraction * 2**_HASH_BITS))


def extract_users(
    events_df: DataFrame,
    table: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> int:
    """Overwrite ``table`` with all events for the sampled users and return the row count."""
    sampled_df = events_df.filter(is_sampled(fraction, seed)).select(*EVENT_COLUMNS)
    return Table(events_df.sparkSession, table).replace(sampled_df)


def compute_extract_coverage(
    events_df: DataFrame,
    extract_df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each user's source row count, sampled flag and extract row count."""
    counts_df = compare_row_counts(
        events_df.select("user_id").dropna(), extract_df.select("user_id")
    )
    return counts_df.select(
        "user_id",
        col("source_copies").alias("source_rows"),
        is_sampled(fraction, seed).alias("sampled"),
        col("target_copies").alias("extract_rows"),
    )
