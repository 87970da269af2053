"""Shared column expressions and Arrow helpers for processing texts in Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate bytes of text processed at once in Python, regardless of the Arrow batch size.
_SLICE_BYTES = 1 << 20


def as_text(column: Column | str) -> Column:
    """Return the text with invalid UTF-8 sequences replaced, treating null as empty."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_bytes(column: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null."""
    return F.struct(col(id_column).alias("id"), xxhash64(text_column).alias("version"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices covering about a megabyte of texts each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def map_texts(
    texts: Column, result_type: str, func_factory: Callable[[], Callable]
) -> Column:
    """Apply a Python function to each full text using an Arrow UDF.

    Args:
        result_type: The return type as a DDL string. Structs are returned as tuples.
        func_factory: Called once per task to create the function to apply.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                yield pa.array(
                    [func(text) for text in batch[batch_slice].to_pylist()], arrow_type
                )

    return arrow_udf(map_batches, spark_type)(texts)


def pack_texts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of each text's start and the last one's end."""
    texts = list(texts)
    offsets = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), offsets
