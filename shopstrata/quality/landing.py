"""Audits of event files before ingestion. The input has one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    size,
    when,
    xxhash64,
)

from shopstrata.functions.parsing import (
    is_decimal_literal,
    parse_id,
    parse_time,
    split_fields,
)
from shopstrata.operators.skew import lookup_join
from shopstrata.plans.landing import (
    file_layouts,
    is_data,
    is_header,
    with_fields,
    with_layout,
)
from shopstrata.quality.profile import get_type_family
from shopstrata.schemas import EVENTS
from shopstrata.session import materialize


def _content_digest() -> Column:
    """Return an aggregate of a file's line count and an order-sensitive 128-bit content hash.

    Each line is hashed with its line number and the hashes are combined with XOR, so no task needs
    to process a whole file.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in (1, 2)]
    return array(count("*"), *hashes)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, anomalous line counts and the file it duplicates, if any.

    Among files with the same lines in the same order, the first by name is treated as the original.
    """
    field_count = size("fields")
    equals_header = col("line_text") == col("header")
    file_stats = materialize(
        with_fields(with_layout(lines, file_layouts(lines), "header", "header_ok"))
        .groupBy("file_name", "header_ok")
        .agg(
            count_if(is_data()).alias("data_lines"),
            count_if(~is_header() & ~is_data()).alias("blank_lines"),
            count_if(is_data() & (field_count < len(EVENTS))).alias("short_lines"),
            count_if(is_data() & (field_count > len(EVENTS))).alias("long_lines"),
            count_if(is_data() & equals_header).alias("repeated_headers"),
            _content_digest().alias("digest"),
        )
    )
    originals = file_stats.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    return (
        lookup_join(file_stats, originals, ["digest"], "inner")
        .withColumn("copy_of", nullif("copy_of", "file_name"))
        .drop("digest")
    )


def type_drift(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file and flag schema drift.

    A column has drifted if the event schema has no column at its position, or its values belong to
    a different type family than the schema declares there.
    """
    field = col("field")
    is_value = ~is_header() & (field != "")

    def all_values_match(predicate: Column) -> Column:
        return bool_and(~is_value | predicate)

    value_count = count_if(is_value)
    inferred_type = (
        when(value_count == 0, "empty")
        .when(all_values_match(parse_id(field).isNotNull()), "integer")
        .when(all_values_match(is_decimal_literal(field)), "double")
        .when(all_values_match(parse_time(field).isNotNull()), "timestamp")
        .otherwise("string")
    )
    column_key = ["file_name", "index"]
    exploded_fields = posexplode(split_fields(col("line_text"))).alias("index", "field")
    fields = lines.filter(is_header() | is_data()).select(
        "file_name", "line_no", exploded_fields
    )
    column_names = fields.filter(is_header()).select(
        *column_key, field.alias("column_name")
    )
    column_types = fields.groupBy(column_key).agg(
        value_count.alias("value_count"), inferred_type.alias("inferred_kind")
    )

    expected_type = get(
        lit([get_type_family(column.dataType) for column in EVENTS]), "index"
    )
    return column_names.join(column_types, column_key).select(
        "file_name",
        (col("index") + 1).alias("column_position"),
        "column_name",
        "value_count",
        "inferred_kind",
        (
            expected_type.isNull() | ~col("inferred_kind").isin("empty", expected_type)
        ).alias("drifted"),
    )
