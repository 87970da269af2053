"""Tests that every query with an exact result matches its reference SQL."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shopstrata.plain_sql import get_query_sql
from tests.comparison import assert_same_table, run_sql
from tests.scale import treated_as_huge

_PACKAGES = ("plans", "jobs", "quality", "analytics", "models", "streaming")


def _discover_queries():
    for package in _PACKAGES:
        module = importlib.import_module(f"shopstrata.{package}.queries")
        for _, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and get_query_sql(function):
                yield function


@pytest.fixture(scope="module", params=["small_shop", "odd_shop", "empty_shop"])
def comparisons(request, spark):
    """Yield a mapping from each selected query to its comparison future for one dataset.

    The ``odd_shop`` dataset also exercises the large-scale code paths. Queries run concurrently,
    which is faster and verifies that they do not interfere with each other.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def assert_matches_sql(query):
        assert_same_table(
            query(spark, data_dir), run_sql(get_query_sql(query), data_dir)
        )

    with treated_as_huge(spark) if request.param == "odd_shop" else nullcontext():
        with ThreadPoolExecutor(max_workers=6) as pool:
            yield {
                query: pool.submit(assert_matches_sql, query)
                for query in selected_queries
            }
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", list(_discover_queries()), ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
