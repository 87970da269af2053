"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from shopstrata.analytics import queries, sketches
from tests.comparison import exact


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _get_exact_rows(query_name, data_dir):
    return [
        tuple(row.values())
        for row in exact("analytics", query_name, data_dir).to_pylist()
    ]


def test_buyer_rollup_is_within_five_percent(spark, data_dir):
    expected = _get_exact_rows("exact_buyer_rollup", data_dir)
    actual = {
        row[:3]: row[3:]
        for row in queries.buyer_sketch_rollup(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for *key, orders, buyers in expected:
        assert actual[tuple(key)] == (orders, pytest.approx(buyers, rel=0.05))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(_get_exact_rows("sorted_order_values", data_dir))
    actual = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len(amounts)
    for category, percentile, orders, estimate in actual:
        values = amounts[category]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * orders + 1
        assert orders == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= orders * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    counts = _get_exact_rows("exact_key_counts", data_dir)
    actual = {
        row[:2]: row[2:] for row in queries.heavy_hitter_keys(spark, data_dir).collect()
    }
    for column, value, count, total in counts:
        if (column, value) in actual:
            assert count >= 0.004 * total
            assert actual.pop((column, value)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not actual


def test_heavy_hitters_when_key_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    key = when(bucket < 5, -1).when(bucket < 8, -2).when(bucket >= 100, col("id"))
    df = spark.range(1_000_000, numPartitions=20).select(key.alias("key"))
    (actual,) = sketches.heavy_hitters(df, ["key"]).collect()
    assert actual == ("key", -1, pytest.approx(5000, abs=1000), 1_000_000)


def test_buyer_overlap_is_within_five_percent(spark, data_dir):
    buyers = {
        category: set(users)
        for category, users in _get_exact_rows("category_buyers", data_dir)
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.category_buyer_overlap(spark, data_dir).collect()
    }
    assert set(actual) == set(combinations(sorted(buyers), 2))
    for (a, b), estimates in actual.items():
        union_size = len(buyers[a] | buyers[b])
        intersection_size = len(buyers[a] & buyers[b])
        assert estimates == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_buyer_overlap_when_sets_exceed_sketch_size(spark):
    def make_purchases(category, start_id, end_id):
        return spark.range(start_id, end_id).select(
            lit("purchase").alias("event_type"),
            lit(category).alias("category"),
            col("id").alias("user_id"),
        )

    (pair,) = sketches.buyer_overlap(
        make_purchases("a", 0, 300_000).union(make_purchases("b", 200_000, 500_000))
    ).collect()
    assert pair[2:] == pytest.approx((500_000, 100_000), abs=25_000)
