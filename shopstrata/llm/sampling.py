"""Deterministic, size-limited sampling for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 52


def lot(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows, sampled and ordered by row hash regardless of partitioning."""
    fraction = 2 * limit / max(df.count(), 1)
    sample_key = lot(*df.columns)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit).toArrow()
