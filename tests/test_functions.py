"""Tests for parsing and date/time expressions. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from shopstrata.functions import clock, parsing
from tests.rows import at, make_df


def _apply_to_values(spark, column_fn, cases, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(input_df.select("value", column_fn(col("value"))).collect())


def test_parse_id_accepts_only_64_bit_integer_literals(spark):
    valid = {"7": 7, "-0": 0, "+12": 12, "007": 7, "9223372036854775807": 2**63 - 1}
    invalid = dict.fromkeys(
        ["9223372036854775808", "4410.0", " 5", "5\n", "1e3", "5L", "", "٣"]
    )
    assert _apply_to_values(spark, parsing.parse_id, valid | invalid) == valid | invalid


def test_parse_money_accepts_only_finite_decimal_literals(spark):
    valid = {"1.5": 1.5, "-.5": -0.5, "5.": 5.0, "1.0E7": 1e7, "12": 12.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "$1", "12,50", " 1", "1.5d", "0x1p3", "."]
    )
    assert (
        _apply_to_values(spark, parsing.parse_money, valid | invalid) == valid | invalid
    )


def test_parse_time_accepts_one_timezone_naive_format(spark):
    valid = {text: at(text) for text in ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]}
    invalid = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "2024-01-01 00:00:00.5",
        ]
    )
    assert (
        _apply_to_values(spark, parsing.parse_time, valid | invalid) == valid | invalid
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(quoting)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ] + [['",' * 20_000, "end"]]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    records_by_line = {to_csv_line(record): record for record in records}
    assert (
        _apply_to_values(spark, parsing.split_fields, records_by_line)
        == records_by_line
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        "2024-03-10 01:59:59.999999",
        "2024-03-10 02:00",
        "2024-03-10 02:59",
        "2024-03-10 03:00",
    ]
    actual = (
        make_df(spark, "time timestamp_ntz", [(ts,) for ts in timestamps])
        .select(
            clock.hour_of("time"),
            clock.time_bucket("time", timedelta(hours=1)),
            clock.week_of("time"),
        )
        .collect()
    )
    hours, buckets, weeks = zip(*actual)
    assert [hour.hour for hour in hours] == [1, 2, 2, 3]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]
    assert set(weeks) == {date(2024, 3, 4)}


def test_date_range_rejects_end_before_start():
    assert len(clock.date_range(date(2024, 2, 28), date(2024, 3, 1))) == 3
    with pytest.raises(ValueError, match="before the first day"):
        clock.date_range(date(2024, 3, 2), date(2024, 3, 1))
