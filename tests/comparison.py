"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.plain_sql import load_statement
from shopstrata.sources.datasets import DATASETS, dataset_path

# Ratios and interpolated values may differ by floating-point error. All others must match exactly.
INEXACT_COLUMNS = {"score", "p50", "p90", "p99", "realization"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each dataset in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def exact(package: str, name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement from ``package`` and return its result."""
    return run_sql(load_statement(f"shopstrata.{package}", name), data_dir)


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in INEXACT_COLUMNS
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert left == right or (
                name in INEXACT_COLUMNS and _is_close(left, right)
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(left: float | None, right: float | None) -> bool:
    return None not in (left, right) and math.isclose(
        left, right, rel_tol=1e-11, abs_tol=1e-15
    )
