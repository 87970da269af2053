"""Declared schemas of the shop's datasets. Every column is nullable and no key is enforced."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


EVENTS = StructType(
    _build_fields(
        event_id=LongType(),
        user_id=LongType(),
        event_type=StringType(),
        product_id=LongType(),
        amount=DoubleType(),
        event_time=TimestampNTZType(),
    )
)

PRODUCTS = StructType(
    _build_fields(
        product_id=LongType(),
        name=StringType(),
        category=StringType(),
        price=DoubleType(),
    )
)

# An event with the sequence number and arrival timestamp assigned by the receiver.
ARRIVALS = StructType(
    _build_fields(arrival_id=LongType(), arrived_at=TimestampNTZType()) + EVENTS.fields
)

# A product CDC record: the full row after an upsert, or only the product ID for a delete.
PRODUCT_CHANGES = StructType(
    _build_fields(
        change_id=LongType(), changed_at=TimestampNTZType(), change_type=StringType()
    )
    + PRODUCTS.fields
)

# Text files stored as one row per line. Line numbers are 1-based, and line 1 is the header.
FILE_LINES = StructType(
    _build_fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

DATA_CHECKS = StructType(
    _build_fields(
        check_id=LongType(),
        check_label=StringType(),
        metric=StringType(),
        comparison=StringType(),
        expected=DoubleType(),
    )
)

# A manual account review. The verdict is ``human``, ``bot`` or ``unsure``.
ACCOUNT_REVIEWS = StructType(
    _build_fields(
        user_id=LongType(),
        reviewed_at=TimestampNTZType(),
        verdict=StringType(),
        bot_kind=StringType(),
    )
)

EVENT_COLUMNS = tuple(EVENTS.names)
PRODUCT_COLUMNS = tuple(PRODUCTS.names)
PRODUCT_DETAILS = ("name", "category", "price")
GOLD_COLUMNS = (
    "sale_date",
    "category",
    "total_revenue",
    "total_orders",
    "unique_buyers",
    "avg_order_value",
)
