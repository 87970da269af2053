"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from shopstrata.analytics import queries as analytics
from shopstrata.jobs import queries as jobs
from tests import awkward_shop
from tests.rows import at, to_multiset


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, *events, **datasets):
        event_rows = [(event_id, *event) for event_id, event in enumerate(events, 1)]
        return to_multiset(
            query(
                spark,
                awkward_shop.write(tmp_path, {"raw_events": event_rows, **datasets}),
            )
        )

    return run_query


def event(user, event_type, time, product=1, amount=1.0):
    return user, event_type, product, amount, f"2024-01-{time}"


def test_funnel_window_is_exactly_one_week_and_allows_equal_timestamps(result):
    actual = result(
        analytics.conversion_funnel,
        *[event(1, step, "01 00:00") for step in ("purchase", "cart", "view")],
        *[event(user, "view", "01 00:00") for user in (2, 3, 4)],
        event(2, "cart", "08 00:00"),
        event(2, "purchase", "08 00:00:00.000001"),
        event(3, "view", "07 00:00"),
        event(3, "cart", "08 00:00:00.000001"),
        event(4, "purchase", "02 00:00"),
        event(4, "cart", "03 00:00"),
        event(5, "cart", "01 00:00", product=2),
    )
    assert actual == to_multiset([(1, 4, 3, 1, 0.25)])


def test_cart_is_abandoned_only_after_24_hours(result):
    actual = result(
        analytics.abandoned_carts,
        *[event(user, "cart", "01 00:00") for user in (1, 2, 2)],
        event(1, "purchase", "02 00:00"),
        event(2, "purchase", "02 00:00:00.000001"),
        event(3, "purchase", "08 23:59"),
        event(3, "cart", "09 00:00"),
        event(4, "cart", "09 00:00:00.000001"),
        event(5, "view", "10 00:00"),
    )
    assert actual == to_multiset(
        [
            (2, 1, at("2024-01-01"), at("2024-01-02 00:00:00.000001")),
            (3, 1, at("2024-01-09"), None),
        ]
    )


def test_purchase_is_attributed_to_last_search_within_24_hours(result):
    actual = result(
        analytics.search_attribution,
        event(1, "search", "01 00:00"),
        event(1, "search", "01 00:00", product=None),
        event(1, "purchase", "01 00:00"),
        event(1, "purchase", "02 00:00"),
        event(1, "purchase", "02 00:00:00.000001"),
        event(None, "search", "01 00:00"),
        event(None, "purchase", "01 00:00"),
    )
    assert {row[0]: row[-2:] for row in actual} == {
        3: (2, at("2024-01-01")),
        4: (2, at("2024-01-01")),
        5: (None, None),
        7: (None, None),
    }


def test_rolling_sales_counts_distinct_buyers_within_each_window(result):
    purchases = [
        (1, "01", 1.0),
        (1, "07", 2.0),
        (2, "08", 4.0),
        (None, "28", None),
        (2, "29", 8.0),
    ]
    events = [
        event(user, "purchase", day, amount=amount) for user, day, amount in purchases
    ]
    assert result(analytics.rolling_sales, *events) == to_multiset(
        [
            (date(2024, 1, 1), None, 1.0, 1, 1, 1.0, 1, 1),
            (date(2024, 1, 7), None, 3.0, 2, 1, 3.0, 2, 1),
            (date(2024, 1, 8), None, 6.0, 2, 2, 7.0, 3, 2),
            (date(2024, 1, 28), None, 0.0, 1, 0, 7.0, 4, 2),
            (date(2024, 1, 29), None, 8.0, 2, 1, 14.0, 4, 2),
        ]
    )


def test_rfm_scores_depend_on_count_of_strictly_lower_ranked_buyers(result):
    purchases = [
        (1, "01", 5.0),
        (2, "01", None),
        (3, "05", 2.0),
        (3, "05", 3.0),
        (4, "10", 9.0),
    ]
    events = [
        event(user, "purchase", day, amount=amount) for user, day, amount in purchases
    ]
    assert result(analytics.buyer_rfm_scores, *events) == to_multiset(
        [
            (1, 9, 1, 5.0, 1, 1, 2),
            (2, 9, 1, 0.0, 1, 1, 1),
            (3, 5, 2, 5.0, 3, 4, 2),
            (4, 0, 1, 9.0, 4, 1, 4),
        ]
    )


CATALOG = {
    "products": [(1, "Kite", "Toys", 5.0), (1, None, "Toys", 1.0)],
    "product_changes": [
        (1, "2024-01-02", "upsert", 1, "Kite", "Toys", 5.0),
        (3, "2024-01-03", "upsert", 1, "Kite", "Garden", 5.0),
        (2, "2024-01-03", "delete", 1, None, None, None),
        (4, "2024-01-04", "delete", 1, None, None, None),
        (5, "2024-01-05", "upsert", 1, "Kite", "Garden", 5.0),
    ],
}


def test_product_history_ignores_no_op_changes(result):
    assert result(jobs.product_history, **CATALOG) == to_multiset(
        [
            (1, 1, "Kite", "Toys", 5.0, None, at("2024-01-03")),
            (1, 2, "Kite", "Garden", 5.0, at("2024-01-03"), at("2024-01-04")),
            (1, 3, "Kite", "Garden", 5.0, at("2024-01-05"), None),
        ]
    )


def test_catalog_change_applies_to_events_at_or_after_its_timestamp(result):
    times = ["01 23:59:59.999999", "02 00:00", "03 00:00", "04 00:00", "05 00:00"]
    views = [event(1, "view", time) for time in times]
    actual = result(jobs.silver_point_in_time, *views, **CATALOG)
    assert to_multiset(
        [(row[1], *row[7:9]) for row in actual.elements()]
    ) == to_multiset(
        [
            (1, "Toys", 5.0),
            (1, "Toys", 1.0),
            (2, "Toys", 5.0),
            (3, "Garden", 5.0),
            (4, None, None),
            (5, "Garden", 5.0),
        ]
    )
