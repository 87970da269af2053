"""Helpers for generating synthetic text and checking corpus queries against reference SQL."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.llm.corpus import DATASETS
from shopstrata.plain_sql import get_query_sql
from shopstrata.sources.datasets import dataset_path
from tests.comparison import assert_same_table


def words(count: int, seed: object, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count: int, seed: object, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(count, seed, alphabet))


def replace_words(text: str, positions: list[int], seed: object) -> str:
    """Replace the words at the given positions with random words."""
    result = text.split()
    for position, word in zip(positions, words(len(positions), seed, "qrstuvwxyz")):
        result[position] = word
    return " ".join(result)


def table(spark, rows: list[tuple], schema: str, **extra_columns: object):
    """Create a DataFrame with at most two partitions, adding ``extra_columns`` as literals."""
    empty_df = spark.createDataFrame([], schema)
    records = [dict(zip(empty_df.columns, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(empty_df.schema))
    literals = {name: lit(value) for name, value in extra_columns.items()}
    return spark.createDataFrame(arrow_table).coalesce(2).withColumns(literals)


def assert_matches_reference_sql(spark, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir), expected)
