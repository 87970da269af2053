"""Test silver and gold business rules against hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shopstrata.plans.gold import daily_sales, compute_gold_totals
from shopstrata.plans.silver import enrich, rejected_events, select_valid_events
from shopstrata.session import settings_applied
from tests import rows
from tests.rows import to_multiset

EXPECTED_GOLD = [
    (date(2024, 1, 1), "Books", 2.01, 2, 1, 1.01),
    (date(2024, 1, 2), None, 30.0, 3, 2, 15.0),
    (date(2024, 1, 3), "Sports", 15.0, 2, 1, 7.5),
    (date(2024, 1, 4), "Books", None, 1, 1, None),
    (date(2024, 1, 5), "Books", 8.0, 2, 1, 4.0),
]


@pytest.fixture
def events(spark):
    return rows.events(
        spark,
        (1, 1, "purchase", 1, 2.01, "2024-01-01 00:00:00"),
        (2, 1, "purchase", 2, 0.0, "2024-01-01 23:59:59"),
        (3, 2, "view", 1, 99.0, "2024-01-01 12:00:00"),
        (4, 2, "Purchase", 1, 50.0, "2024-01-01 12:00:00"),
        (5, 2, None, 1, 60.0, "2024-01-01 12:00:00"),
        (None, 3, "purchase", 1, 70.0, "2024-01-01 12:00:00"),
        (7, 3, "purchase", 1, 8.0, None),
        (8, 4, "purchase", 99, 10.0, "2024-01-02 00:00:00"),
        (9, None, "purchase", None, 20.0, "2024-01-02 01:00:00"),
        (10, 5, "purchase", 4, None, "2024-01-02 02:00:00"),
        (11, 6, "purchase", 3, 7.5, "2024-01-03 09:00:00"),
        (12, 7, "purchase", 1, None, "2024-01-04 09:00:00"),
        (13, 8, "purchase", 2, 4.0, "2024-01-05 09:00:00"),
        (13, 8, "purchase", 2, 4.0, "2024-01-05 09:00:00"),
    )


@pytest.fixture
def products(spark):
    return rows.products(
        spark,
        (1, "Atlas", "Books", 10.0),
        (2, "Novel", "Books", 20.0),
        (3, "Ball", "Sports", 5.0),
        (3, "Ball XL", "Sports", 6.0),
        (4, "Mystery", None, 1.0),
        (None, "Orphan", "Food", 2.0),
    )


def test_silver_drops_only_invalid_events_and_fans_out_on_duplicate_product_ids(
    events, products
):
    silver_df = enrich(events, products)
    assert silver_df.columns[:2] == ["product_id", "event_id"]
    assert to_multiset(silver_df.select("event_id", "name", "revenue")) == to_multiset(
        [
            (1, "Atlas", 2.01),
            (2, "Novel", 0.0),
            (3, "Atlas", 0.0),
            (4, "Atlas", 0.0),
            (5, "Atlas", 0.0),
            (8, None, 10.0),
            (9, None, 20.0),
            (10, "Mystery", None),
            (11, "Ball", 7.5),
            (11, "Ball XL", 7.5),
            (12, "Atlas", None),
            (13, "Novel", 4.0),
            (13, "Novel", 4.0),
        ]
    )


def test_union_of_valid_and_rejected_events_equals_bronze(events):
    rejected_df = rejected_events(events).select(events.columns)
    assert to_multiset(select_valid_events(events)) + to_multiset(
        rejected_df
    ) == to_multiset(events)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/St_Johns"])
@pytest.mark.parametrize("partitions", [1, 5])
def test_gold_is_independent_of_time_zone_and_partitioning(
    spark, events, products, zone, partitions
):
    with settings_applied(spark, {"spark.sql.session.timeZone": zone}):
        assert to_multiset(
            daily_sales(enrich(events.repartition(partitions), products))
        ) == to_multiset(EXPECTED_GOLD)


def test_string_typed_bronze_produces_same_gold(events, products):
    def cast_to_strings(df):
        return df.select([col(name).cast("string") for name in df.columns])

    assert to_multiset(
        daily_sales(enrich(cast_to_strings(events), cast_to_strings(products)))
    ) == to_multiset(EXPECTED_GOLD)


def test_gold_includes_undated_purchases_when_only_event_id_is_required(
    events, products
):
    gold_df = daily_sales(enrich(events, products, required=["event_id"]))
    assert to_multiset(gold_df) == to_multiset(
        [*EXPECTED_GOLD, (None, "Books", 8.0, 1, 1, 8.0)]
    )


def test_null_category_is_included_in_totals_but_not_category_count(events, products):
    assert tuple(
        compute_gold_totals(daily_sales(enrich(events, products))).first()
    ) == (5, 0, 55.01, 10, 2)


def test_totals_of_empty_gold(events, products):
    gold_df = daily_sales(enrich(events.filter("event_type = 'view'"), products))
    assert tuple(compute_gold_totals(gold_df).first()) == (0, 0, None, None, 0)


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([-2.01, 0.0], -2.01, -1.01),
        ([0.1] * 10, 1.0, 0.1),
        ([0.01, 0.0, 0.0], 0.01, 0.0),
        ([0.004, 0.004, 0.007], 0.02, 0.01),
        ([0.125] * 4, 0.5, 0.13),
        ([0.014999999, 0.0, 0.0], 0.01, 0.0),
        ([1e17, 0.25, -1e17], 0.25, 0.08),
        ([1e30, 1.0], 1e30, 5e29),
        ([None], None, None),
    ],
)
def test_revenue_is_exact_and_rounds_half_away_from_zero(
    spark, products, amounts, total, mean
):
    purchases_df = rows.events(
        spark, *[(1, 1, "purchase", 1, amount, "2024-01-01") for amount in amounts]
    )
    gold_row = daily_sales(enrich(purchases_df, products)).first()
    assert (gold_row.total_revenue, gold_row.avg_order_value) == (total, mean)
