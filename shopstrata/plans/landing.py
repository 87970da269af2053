"""Event files examined line by line, where a file's header or a line's number matters.

The input has one row per line: ``file_name``, ``line_no`` from 1, and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    size,
    transform,
    trim,
    when,
)

from shopstrata.functions.parsing import field_at, parse_header, parse_as, split_fields
from shopstrata.operators.skew import lookup_join
from shopstrata.schemas import EVENT_COLUMNS, EVENTS
from shopstrata.session import materialize


def is_header() -> Column:
    """Whether a line is its file's first."""
    return col("line_no") == 1


def is_data() -> Column:
    """Whether a line comes after the header and holds more than spaces."""
    return (col("line_no") > 1) & (trim("line_text") != "")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields``."""
    # Through a generator the line is split once, not again in every filter that uses a field.
    return lines.withColumn("fields", explode(array(split_fields(col("line_text")))))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file, saying how its ``header`` compares with the event columns.

    ``positions`` gives each event column's place in the file, counted from 1, or 0 if it has none.
    The result is stored, so that joining it to the lines is planned by its true size.
    """
    expected = lit(list(EVENT_COLUMNS))
    names = col("names")
    positions = transform(
        expected, lambda name: array_position(names, name).cast("int")
    )
    return materialize(
        lines.filter(is_header())
        .withColumn("names", parse_header(col("line_text")))
        .select(
            "file_name",
            col("line_text").alias("header"),
            (names == expected).alias("header_ok"),
            positions.alias("positions"),
            array_except(names, expected).alias("unknown_columns"),
            array_except(expected, names).alias("missing_columns"),
        )
    )


def with_layout(lines: DataFrame, layouts: DataFrame, *columns: str) -> DataFrame:
    """Add columns of ``file_layouts`` to each line."""
    wanted = layouts.select("file_name", *columns)
    return lookup_join(lines, wanted, ["file_name"], "inner", spread_by=["line_no"])


def parse_events_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Typed events whose fields are found by the names in their own file's header."""
    fields = col("fields")
    positions = col("positions")
    return with_fields(
        with_layout(lines.filter(is_data()), layouts, "positions")
    ).select(
        "file_name",
        "line_no",
        *[
            parse_as(field_at(fields, positions[index]), column.dataType).alias(
                column.name
            )
            for index, column in enumerate(EVENTS)
        ],
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed event and, if it is to be rejected, the first ``reason``.

    The reasons are ``bad_header``, ``field_count`` and ``bad_value``; for the last, ``bad_column``
    names the leftmost malformed field. Empty fields are accepted.
    """
    texts = {
        name: field_at(col("fields"), position)
        for position, name in enumerate(EVENT_COLUMNS, 1)
    }
    data_lines = with_layout(lines.filter(is_data()), file_layouts(lines), "header_ok")
    parsed = with_fields(data_lines).withColumns(
        {
            column.name: parse_as(texts[column.name], column.dataType)
            for column in EVENTS
        }
    )

    has_all_fields = size("fields") == len(EVENT_COLUMNS)
    first_malformed = coalesce(
        *[
            when(col(name).isNull() & text.isNotNull(), name)
            for name, text in texts.items()
        ]
    )
    bad_column = when(col("header_ok") & has_all_fields, first_malformed)
    reason = (
        when(~col("header_ok"), "bad_header")
        .when(~has_all_fields, "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return (
        parsed.withColumn("bad_column", bad_column)
        .withColumn("reason", reason)
        .select(*lines.columns, "reason", "bad_column", *EVENT_COLUMNS)
    )
