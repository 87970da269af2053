"""Tests for the LSH forest, measuring recall against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstrata.llm.neighbours import find_nearest_neighbours
from shopstrata.llm.prefix_forest import LSHForest
from shopstrata.llm.queries import embedding_neighbours
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors, count):
    """Return the recall at ``count`` of ``neighbours_df`` for query IDs divisible by 20."""
    vectors = np.array(vectors, np.float32).astype(float)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1)
        for query_id in range(0, len(vectors), 20)
        for rank in range(count)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    exact_scores = np.array([scores[row.query_id // 20, row.vec_id] for row in rows])
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    return np.mean(
        exact_scores.reshape(-1, count) >= np.sort(scores)[:, [-count]] - 1e-12
    )


def test_recall_on_the_corpus(spark, large_shop):
    vectors = pq.read_table(f"{large_shop}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    assert (
        recall(embedding_neighbours(spark, large_shop), vectors.to_pylist(), 20) >= 0.95
    )


def test_recall_with_clusters_unequal_norms_and_duplicates(spark, as_if_huge):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16)) * rng.uniform(0.3, 3, (30, 1))
    vectors = centroids[rng.integers(30, size=1500)] + rng.normal(0, 0.1, (1500, 16))
    vectors[::3] = 5.0
    df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, LSHForest(6, page_rows=10)
    )
    assert recall(neighbours_df, vectors, 10) >= 0.95
    duplicate_neighbours = sorted(neighbours_df.filter("query_id = 0").collect())
    assert [row.vec_id for row in duplicate_neighbours] == list(range(3, 33, 3))


def test_keeps_descent_candidates_with_low_recall_target(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 5, LSHForest(4, recall=0.05)
    )
    assert recall(neighbours_df, vectors, 5) >= 0.8


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 5)]
    rows = table(spark, rows, VECTORS_SCHEMA, score=0, label=0, id=0)
    neighbours_df = find_nearest_neighbours(
        rows.filter("vec_id NOT IN (2, 3, 4)"), rows, forest=LSHForest(2)
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    query_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(query_df, table(spark, [], VECTORS_SCHEMA)).count() == 0
    )
