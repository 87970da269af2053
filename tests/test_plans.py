"""Test the physical plan properties that scalability depends on."""

import inspect
import re

import pytest

from shopstrata.analytics import queries as analytics
from shopstrata.plans.gold import daily_sales
from shopstrata.plans.queries import silver_rows
from tests.rows import get_physical_plan

_REPORTS = [
    function
    for _, function in inspect.getmembers(analytics, inspect.isfunction)
    if function.__module__ == analytics.__name__
]


def test_silver_broadcasts_small_catalog_without_shuffle(spark, small_shop):
    plan = get_physical_plan(silver_rows(spark, small_shop))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_silver_uses_salted_join_instead_of_broadcast_for_large_catalog(
    spark, small_shop, as_if_huge
):
    plan = get_physical_plan(silver_rows(spark, small_shop))
    assert "Broadcast" not in plan and re.search(r"hashpartitioning\(\S+ _salt", plan)


def test_gold_pushes_down_purchase_filter_and_prunes_catalog_columns(spark, small_shop):
    plan = get_physical_plan(daily_sales(silver_rows(spark, small_shop)))
    assert "EqualTo(event_type,purchase)" in plan
    assert "ReadSchema: struct<product_id:bigint,category:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_purchase_filter_is_pushed_down_through_salted_join(
    spark, small_shop, as_if_huge
):
    plan = get_physical_plan(daily_sales(silver_rows(spark, small_shop)))
    assert "_salt" in plan and "EqualTo(event_type,purchase)" in plan


@pytest.mark.parametrize("report", _REPORTS, ids=lambda report: report.__name__)
def test_reports_use_no_cross_join_forced_broadcast_or_python_udf(
    spark, odd_shop, as_if_huge, report
):
    plan = get_physical_plan(report(spark, odd_shop))
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", plan)
