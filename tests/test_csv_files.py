import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from shopstrata import schemas
from shopstrata.jobs import ingest
from shopstrata.session import settings_applied
from shopstrata.sources import csv_files
from shopstrata.sources.datasets import load
from shopstrata.sources.file_lines import read_lines, write_files
from shopstrata.sources.layers import sibling_table_name
from shopstrata.sources.tables import Table
from tests import rows
from tests.awkward_shop import EVENT_HEADER
from tests.rows import at, to_multiset, make_df, enumerate_file_lines


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_export_round_trips_arbitrary_text(spark, tmp_path, line_breaks):
    rng = random.Random(1)
    alphabet = 'a ,"\\\t#é\u2028\U0001f381' + line_breaks
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(600)]
    products_df = rows.products(
        spark,
        (None,) * 4,
        *[(2**63 - 1, text, text[::-1], 123456789.01) for text in texts],
    )
    csv_files.export(products_df, str(tmp_path))
    assert to_multiset(ingest.read_products(spark, str(tmp_path))) == to_multiset(
        products_df
    )


def test_nightly_load_of_export_preserves_microsecond_precision(
    spark, layers, tmp_path
):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.000001",
        "1969-12-31 23:59:59.5",
    ]
    events_df = rows.events(spark, *[(1, 2, "view", 3, 0.0, ts) for ts in timestamps])
    csv_files.export(events_df, str(tmp_path))
    ingest.load_events(spark, str(tmp_path), layers.events)
    assert to_multiset(spark.table(layers.events)) == to_multiset(events_df)


def test_export_is_readable_as_directory_glob_or_individual_files(spark, tmp_path):
    export_dir = tmp_path / "two words"
    event_types = ["view", "two\nlines", "cart"]
    events_df = rows.events(
        spark,
        *[
            (1, 2, event_type, 3, 0.0, "2024-03-10 02:30:00.5")
            for event_type in event_types
        ],
    )
    csv_files.export(events_df.coalesce(1), str(export_dir))
    for path in (export_dir, export_dir / "*.csv", tmp_path):
        assert to_multiset(ingest.read_events(spark, str(path))) == to_multiset(
            events_df
        )
    assert to_multiset(csv_files.read_inferred(spark, str(export_dir))) == to_multiset(
        events_df
    )
    file_rows = [
        to_multiset(ingest.read_events(spark, str(file)))
        for file in export_dir.glob("*.csv")
    ]
    assert file_rows[0] + file_rows[1] == to_multiset(events_df) and sorted(
        map(len, file_rows)
    ) == [1, 2]


def test_export_fails_on_text_that_cannot_round_trip(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="NUL after a quote"):
        csv_files.export(rows.products(spark, (1, 'a"\0b', "Toys", 1.0)), str(tmp_path))


def test_export_overwrites_previous_export(spark, tmp_path):
    csv_files.export(
        rows.products(spark, (1, "old", "", 1.0), (2, "old", "", 1.0)), str(tmp_path)
    )
    csv_files.export(rows.products(spark, (3, "new", "", 1.0)), str(tmp_path))
    result_df = ingest.read_products(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset([(3, "new", None, 1.0)])


def test_export_refuses_to_overwrite_external_files(spark, tmp_path):
    external_file = tmp_path / "tonight.csv"
    external_file.write_text(EVENT_HEADER)
    with pytest.raises(FileExistsError, match="tonight.csv"):
        csv_files.export(rows.events(spark), str(tmp_path))
    assert external_file.exists()


def test_loads_single_file_with_windows_line_endings(spark, layers, tmp_path):
    path = tmp_path / "day 1+2.csv"
    path.write_bytes(
        f"{EVENT_HEADER}\r\n1,x,view,3,0.5,2024-03-10 02:30:00\r\n\r\n".encode()
    )
    assert ingest.load_events(spark, str(path), layers.events) == 1
    assert to_multiset(spark.table(layers.events)) == to_multiset(
        [(1, None, "view", 3, 0.5, at("2024-03-10 02:30"))]
    )
    ingest.load_events_as_text(spark, str(path), layers.events)
    assert spark.table(layers.events).first()[:3] == ("day 1+2.csv", "1", "x")


def test_large_file_is_written_in_parts_and_read_as_one(spark, tmp_path):
    lines = enumerate_file_lines(
        {"big.csv": [EVENT_HEADER, *map(str, range(25))], "tiny.csv": ["a"]}
    )
    write_files(
        make_df(spark, schemas.FILE_LINES, lines), str(tmp_path), lines_per_piece=10
    )
    assert len(list(tmp_path.glob("file_name=big.csv/*/part-*"))) == 3
    result_df = csv_files.read_typed(spark, str(tmp_path), schemas.EVENTS)
    assert to_multiset(result_df.select("file_name", "event_id")) == to_multiset(
        [("big.csv", n) for n in range(25)]
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "a b.csv": [f"line {line_no}" * (line_no % 5) for line_no in range(1, 3000)],
        "c.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
            enumerate_file_lines(files)
        )


def test_validated_load_routes_every_record_to_bronze_or_quarantine(
    spark, layers, odd_shop
):
    lines_df = load(spark, odd_shop, "event_csv_lines")
    quarantine_table = sibling_table_name(layers.events, "quarantine")
    counts = ingest.load_validated_events(lines_df, layers.events, quarantine_table)
    assert (
        sum(counts.values())
        == lines_df.filter("line_no > 1 AND trim(line_text) <> ''").count()
    )

    by_header_table = sibling_table_name(layers.events, "by_header")
    ingest.load_events_by_header(
        lines_df, by_header_table, sibling_table_name(layers.events, "layouts")
    )
    valid_df = spark.table(by_header_table).join(
        spark.table(quarantine_table), ["file_name", "line_no"], "anti"
    )
    assert to_multiset(spark.table(layers.events)) == to_multiset(
        valid_df.select(*schemas.EVENT_COLUMNS)
    )


def test_loading_by_header_reports_unknown_and_missing_columns(spark, layers, odd_shop):
    layouts_table = Table(spark, sibling_table_name(layers.events, "layouts"))
    ingest.load_events_by_header(
        load(spark, odd_shop, "event_csv_lines"), layers.events, layouts_table.name
    )
    layout = layouts_table.read().filter(col("file_name") == "swapped.csv").first()
    assert (layout.unknown_columns, layout.missing_columns) == (
        ["note"],
        ["product_id"],
    )
