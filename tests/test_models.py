"""Test models for holdout accuracy, data leakage, and handling of edge-case and empty data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shopstrata.functions.clock import start_of_day
from shopstrata.jobs import extract
from shopstrata.jobs.queries import user_sample_extract
from shopstrata.models import bots, categories, conversion, forecast, queries, segments
from shopstrata.models.recommendations import recommend
from shopstrata.plans.queries import silver_rows
from shopstrata.plans.silver import enrich
from shopstrata.sources.datasets import load, load_bronze
from tests import rows
from tests.comparison import assert_same_table, exact
from tests.rows import at, to_multiset


@pytest.mark.parametrize(
    "query",
    [
        queries.category_revenue_forecast,
        queries.cart_conversion_model,
        queries.product_recommendations,
        queries.buyer_segments,
        queries.product_category_prediction,
        queries.bot_user_detection,
        queries.scripted_accounts,
        queries.daily_activity_without_bots,
        user_sample_extract,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


@pytest.mark.parametrize(
    ("shop", "most_error"),
    [("large_shop", 0.9), ("medium_shop", 1.15), ("odd_shop", math.inf)],
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, shop, most_error
):
    data_dir = request.getfixturevalue(shop)
    forecast_df = queries.category_revenue_forecast(spark, data_dir)
    assert_same_table(
        forecast_df.drop("predicted_revenue"),
        exact("models", "held_out_revenue", data_dir),
    )
    forecast_pdf = forecast_df.toPandas()
    assert (
        np.isfinite(forecast_pdf.predicted_revenue).all()
        and (forecast_pdf.predicted_revenue >= 0).all()
    )
    forecast_error, baseline_error = (
        (forecast_pdf[column] - forecast_pdf.actual_revenue).abs().sum()
        for column in ("predicted_revenue", "baseline_revenue")
    )
    assert forecast_error <= most_error * baseline_error


def test_forecast_does_not_leak_future_data(spark, small_shop):
    silver_df = silver_rows(spark, small_shop)
    first_day = queries.FORECAST_FROM
    predictions = [
        {
            row[:2]: row.predicted_revenue
            for row in forecast.forecast_revenue(input_df, first_day).collect()
        }
        for input_df in (
            silver_df,
            silver_df.where(col("event_time") < start_of_day(first_day)),
        )
    ]
    assert predictions[0] == pytest.approx(predictions[1])


def test_forecast_uses_old_history_and_sparse_categories(spark):
    first_day = queries.FORECAST_FROM
    products_df = rows.products(
        spark, *[(i, "", category, 1.0) for i, category in enumerate("DSO")]
    )

    def predict_revenue(sales):
        purchases = [
            (1, 1, "purchase", product_id, 9.0, str(first_day - timedelta(days_ago)))
            for product_id, days_ago in sales
        ]
        silver_df = enrich(rows.events(spark, *purchases), products_df)
        forecast_df = forecast.forecast_revenue(silver_df, first_day, days=1)
        return dict(forecast_df.select("category", "predicted_revenue").collect())

    recent_sales = [(0, days_ago) for days_ago in range(1, 60)] + [(1, 5), (1, 40)]
    recent_forecast = predict_revenue(recent_sales)
    full_forecast = predict_revenue([*recent_sales, (2, 200)])
    assert (
        recent_forecast["D"] == pytest.approx(9.0, rel=0.1)
        and 0 < recent_forecast["S"] < 1
    )
    assert full_forecast["O"] > 0 and full_forecast["D"] != recent_forecast["D"]


def test_recommends_neighbors_of_product_with_many_weak_associations(spark):
    def make_view_event(user, product, minute=0):
        return 1, user, "view", product, 0.0, f"2024-01-01 10:0{minute}"

    related_views = [
        make_view_event(user, product, i)
        for user in range(1, 41)
        for i, product in enumerate((0, user))
    ]
    unrelated_views = [
        make_view_event(user, 100 + user % 20) for user in range(100, 140)
    ]
    events_df = rows.events(
        spark, *related_views, *unrelated_views, *[make_view_event(0, 0)] * 50
    )
    recommendations = recommend(events_df).where("user_id = 0").collect()
    assert sorted(row.product_id for row in recommendations) == list(range(10))


@pytest.mark.parametrize(
    ("shop", "is_realistic"), [("medium_shop", True), ("odd_shop", False)]
)
def test_cart_scores_separate_converted_from_abandoned_carts(
    spark, request, shop, is_realistic
):
    data_dir = request.getfixturevalue(shop)
    scored_df = queries.cart_conversion_model(spark, data_dir)
    assert_same_table(
        scored_df.drop("score"), exact("models", "held_out_carts", data_dir)
    )
    carts_pdf = scored_df.toPandas()
    assert carts_pdf.score.between(0, 1).all()
    if is_realistic:
        n_converted = carts_pdf.converted.sum()
        n_abandoned = (~carts_pdf.converted).sum()
        rank_sum = carts_pdf.score.rank()[carts_pdf.converted].sum()
        assert (rank_sum - n_converted * (n_converted + 1) / 2) / (
            n_converted * n_abandoned
        ) >= 0.66
        assert carts_pdf.score.mean() == pytest.approx(
            carts_pdf.converted.mean(), abs=0.05
        )


def test_cart_scores_do_not_leak_concurrent_or_future_events(
    spark, odd_shop, as_if_huge
):
    events_df, products_df = load_bronze(spark, odd_shop)
    cutoff = lit("2024-03-24 02:00:00").cast("timestamp_ntz")
    event_time = col("event_time")
    point_in_time_df = events_df.where(
        (event_time < cutoff) | ((event_time == cutoff) & (col("event_type") == "cart"))
    )

    def compute_scores(input_df):
        scored_df = conversion.score_carts(
            input_df, products_df, queries.HELD_OUT_FROM, queries.LAST_SCORED_DAY
        )
        return {
            row[:3]: row.score
            for row in scored_df.where(col("cart_time") <= cutoff).collect()
        }

    full_data_scores = compute_scores(events_df)
    assert full_data_scores and compute_scores(point_in_time_df) == pytest.approx(
        full_data_scores, abs=1e-6
    )


@pytest.mark.parametrize(
    ("shop", "least_gain"), [("medium_shop", 1.3), ("odd_shop", 0)]
)
def test_recommendations_beat_popularity_baseline(spark, request, shop, least_gain):
    data_dir = request.getfixturevalue(shop)
    popularity = Counter()
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    interactions = exact("models", "product_interactions", data_dir).to_pydict()
    for user, product, purchased, in_training in zip(*interactions.values()):
        if in_training:
            popularity[product] += 1
            train_purchases[user] |= {product} if purchased else set()
        elif purchased:
            holdout_purchases.add((user, product))

    recommendations = defaultdict(list)
    for user, *recommendation in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[user].append(recommendation)

    by_popularity = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    hits = baseline_hits = 0
    assert set(recommendations) <= set(train_purchases)
    for user in train_purchases:
        candidates = [
            product for product in by_popularity if product not in train_purchases[user]
        ]
        ranks, products, scores = (
            zip(*recommendations[user]) if candidates else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        hits += sum((user, product) in holdout_purchases for product in products)
        baseline_hits += sum(
            (user, product) in holdout_purchases for product in candidates[:10]
        )
    assert hits >= least_gain * baseline_hits


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop"])
def test_segments_have_low_within_cluster_variance(spark, request, shop):
    buyers_pdf = queries.buyer_segments(spark, request.getfixturevalue(shop)).toPandas()
    features = np.log1p(buyers_pdf[["recency_days", "orders", "spend"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment]
    assert assigned_sq_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()
    assert (sq_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95


@pytest.mark.parametrize("spends", [[0.1], [0.1, 0.1, 0.1], [0.1, 0.1, 9.0]])
def test_buyers_with_identical_features_share_a_segment(spark, spends):
    purchases = [
        (i, i, "purchase", 1, spend, "2024-01-01") for i, spend in enumerate(spends)
    ]
    buyers = segments.segment_buyers(rows.events(spark, *purchases)).collect()
    assert len(buyers) == len(spends)
    assert len({buyer.segment for buyer in buyers}) == len(set(spends))
    assert len({(buyer.spend, buyer.segment) for buyer in buyers}) == len(set(spends))


def test_segments_include_every_buyer_in_edge_case_data(spark, odd_shop):
    assert_same_table(
        queries.buyer_segments(spark, odd_shop).drop("segment"),
        exact("models", "buyer_profiles", odd_shop),
    )


@pytest.mark.parametrize(
    ("shop", "least_accuracy"), [("medium_shop", 0.7), ("odd_shop", 0)]
)
def test_categories_are_predicted_from_names(spark, request, shop, least_accuracy):
    data_dir = request.getfixturevalue(shop)
    predictions_df = queries.product_category_prediction(spark, data_dir)
    assert_same_table(
        predictions_df.select("product_id", "name", "category"),
        exact("models", "named_products", data_dir),
    )
    predictions = predictions_df.collect()
    labelled = [row for row in predictions if row.category]
    assert {row.predicted_category for row in predictions} <= {
        row.category for row in labelled
    }
    assert all(0 < row.confidence <= 1 for row in predictions)
    is_correct = [row.predicted_category == row.category for row in labelled]
    assert np.mean(is_correct) >= least_accuracy


def test_category_prediction_has_no_label_leakage(spark):
    unlabelled = [(product, "STRASSEN KETTLE", None, 1.0) for product in range(2, 30)]
    labelled = [(1, "Straßen Kettle", "Kitchen", 1.0), (1, "Kettle", "Kitchen", 1.0)]
    predictions_df = categories.predict_categories(
        rows.products(spark, *labelled, *unlabelled)
    )
    labelled_df = predictions_df.where("product_id = 1").select(
        "predicted_category", "confidence"
    )
    assert to_multiset(labelled_df) == to_multiset([(None, None)] * 2)
    assert predictions_df.where("predicted_category = 'Kitchen'").count() > 10


def test_detects_each_bot_type_without_flagging_humans(spark):
    start, event_rows = at("2024-01-01 00:00"), []

    def add_event(user, seconds, event_type="view"):
        event_rows.append(
            (
                len(event_rows),
                user,
                event_type,
                1,
                0.0,
                start + timedelta(seconds=seconds),
            )
        )

    for human_user in range(100, 140):
        for step, event_type in enumerate(["view", "view", "cart", "purchase"]):
            add_event(human_user, step * 60, event_type)
    for step in range(600):
        daily_session_offset = math.isqrt(step) * 86400 + step
        add_event(1, daily_session_offset)
        add_event(2, step, "cart")
        add_event(5, daily_session_offset, "cart" if step % 3 else "view")
    for hour in range(23):
        add_event(3, hour * 3600, "cart")
    for day in range(50):
        add_event(4, day * 86400, "cart")
    events_df = rows.events(
        spark, *event_rows, *[event_rows[0]] * 700, (-1, None, "view", 1, 0.0, start)
    )

    detections_df = bots.detect_bots(events_df)
    assert dict(
        detections_df.where("is_bot").select("user_id", "reasons").collect()
    ) == {
        1: "browses_without_buying",
        2: "too_fast",
        3: "never_sleeps",
        4: "metronome",
    }
    remaining_users = {
        user
        for (user,) in bots.exclude_bots(events_df, detections_df)
        .select("user_id")
        .collect()
    }
    assert remaining_users == {None, 5, *range(100, 140)}


def test_only_crawler_is_excluded_from_realistic_data(spark, medium_shop):
    flagged_df = (
        queries.bot_user_detection(spark, medium_shop).where("is_bot").select("user_id")
    )
    assert_same_table(flagged_df, exact("models", "busiest_user", medium_shop))
    expected = exact("models", "activity_without_busiest_user", medium_shop)
    actual_df = queries.daily_activity_without_bots(spark, medium_shop)
    assert_same_table(actual_df.select(expected.column_names), expected)


def test_extract_contains_all_rows_for_about_ten_percent_of_users(spark, large_shop):
    users = user_sample_extract(spark, large_shop)
    assert_same_table(
        users.select("user_id", "source_rows"),
        exact("jobs", "rows_per_user", large_shop),
    )
    users = users.toPandas()
    assert (users.extract_rows == users.source_rows * users.sampled).all()
    assert abs(users.sampled.sum() - len(users) / 10) <= 1.2 * math.sqrt(len(users)) + 1


def test_user_sample_depends_on_seed_and_grows_with_fraction(spark, small_shop):
    events_df = load(spark, small_shop, "raw_events")

    def sample_users(fraction, seed):
        return set(
            events_df.where(extract.is_sampled(fraction, seed))
            .select("user_id")
            .collect()
        )

    assert (
        set()
        == sample_users(0, 1)
        < sample_users(0.2, 1)
        < sample_users(0.5, 1)
        != sample_users(0.5, 2)
    )
    assert sample_users(1, 1) == set(events_df.select("user_id").dropna().collect())
