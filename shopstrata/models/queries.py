"""Entry points that train and apply each model on the datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopstrata.analytics.sales import daily_activity
from shopstrata.functions.clock import start_of_day
from shopstrata.models import (
    bots,
    categories,
    conversion,
    forecast,
    recommendations,
    segments,
)
from shopstrata.models.scripts import detect_scripts, get_latest_verdicts
from shopstrata.plans.queries import filter_purchases
from shopstrata.plans.silver import enrich
from shopstrata.sources.datasets import load, load_all_events, load_bronze

# Holdout periods used to evaluate each model against actual outcomes.
FORECAST_FROM = date(2024, 3, 25)
HELD_OUT_FROM = date(2024, 3, 11)
LAST_SCORED_DAY = date(2024, 4, 6)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of daily revenue per category, alongside actuals."""
    return forecast.forecast_revenue(filter_purchases(spark, data_dir), FORECAST_FROM)


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out carts with their probability of converting within a day."""
    return conversion.score_carts(
        *load_bronze(spark, data_dir), HELD_OUT_FROM, LAST_SCORED_DAY
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user, training on events before the holdout period."""
    events = load(spark, data_dir, "raw_events")
    return recommendations.recommend(
        events.filter(col("event_time") < start_of_day(HELD_OUT_FROM))
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments."""
    return segments.segment_buyers(load(spark, data_dir, "raw_events"))


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return categories.predict_categories(load(spark, data_dir, "products"))


def bot_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user activity metrics and flag crawlers and scripted accounts."""
    return bots.detect_bots(load(spark, data_dir, "raw_events"))


def scripted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag web and app accounts with scripted event timing, alongside manual review verdicts.

    Accounts with an odd ID are marked ``held_out`` and their reviews are excluded from training.
    """
    reviews = load(spark, data_dir, "account_reviews")
    is_held_out = col("user_id") % 2 != 0
    predictions = detect_scripts(
        load_all_events(spark, data_dir), reviews.filter(~is_held_out)
    )
    return predictions.withColumn("held_out", is_held_out).join(
        get_latest_verdicts(reviews), "user_id", "left"
    )


def daily_activity_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, active users and buyers per day and category, excluding detected bots."""
    events, products = load_bronze(spark, data_dir)
    return daily_activity(
        enrich(bots.exclude_bots(events, bots.detect_bots(events)), products)
    )
