"""Strict parsing of CSV text.

Spark's casts are lenient: they trim whitespace, read ``NaN`` as a number and accept many timestamp
formats. These parsers return null unless a value matches the expected format exactly.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.[0-9]{1,6})?"

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'("{_QUOTED_TEXT_PATTERN}"|[^,]*+),'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_decimal_literal(text: Column) -> Column:
    """Check whether text is a plain decimal number with an optional exponent."""
    return _is_full_match(text, _DECIMAL_PATTERN)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer literal, or return null if invalid."""
    return when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse a finite decimal with no currency symbol or commas, or return null if invalid."""
    number = text.try_cast("double")
    return when(
        is_decimal_literal(text) & (F.abs(number) <= sys.float_info.max), number
    )


def parse_time(text: Column, fractions: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, or return null if invalid.

    If ``fractions`` is set, fractional seconds are accepted up to microsecond precision.
    """
    pattern = (
        _TIMESTAMP_PATTERN + _FRACTIONAL_SECONDS_PATTERN
        if fractions
        else _TIMESTAMP_PATTERN
    )
    return when(_is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: DataType, fractions: bool = False) -> Column:
    """Parse text as one of the data types used in the declared schemas."""
    match data_type:
        case LongType():
            return parse_id(text)
        case DoubleType():
            return parse_money(text)
        case TimestampNTZType():
            return parse_time(text, fractions)
        case StringType():
            return text
    raise TypeError(f"There is no strict parser for {data_type.simpleString()}")


def is_string_column(df: DataFrame, name: str) -> bool:
    """Check whether the named column has string type."""
    return isinstance(df.schema[name].dataType, StringType)


def typed_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``; return any other column unchanged."""
    return parse_as(col(name), data_type) if is_string_column(df, name) else col(name)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = _is_full_match(field, f'"{_QUOTED_TEXT_PATTERN}"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting them but preserving whitespace.

    Unlike ``from_csv``, this needs no schema, so it preserves the line's actual field count.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return nullif(get(fields, position - 1), lit(""))


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(split_fields(line), lambda name: lower(trim(name)))
