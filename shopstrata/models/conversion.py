"""Predict at add-to-cart time whether a product will be purchased within a day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    least,
    lit,
    log,
    log1p,
    when,
)

from shopstrata.analytics.journeys import CART_LIFETIME
from shopstrata.functions.clock import day_of, start_of_day
from shopstrata.functions.events import CART, PURCHASE, VIEW, is_event_type, is_valid
from shopstrata.operators.skew import lookup_join
from shopstrata.operators.timeline import Timeline, transform_timelines
from shopstrata.session import materialize

_USER_PRODUCT_KEYS = ["user_id", "product_id"]

# Smoothing pseudocount added to each user's purchased and abandoned cart counts.
_PRIOR_CARTS = 2


def build_labelled_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct cart with its ``converted`` label and features.

    The features are the product's list price and the user's history strictly before the cart event:
    views and purchases of the product, and outcomes of earlier carts.
    """
    carts = materialize(_carts_with_product_history(events))
    prices = products.groupBy("product_id").agg(avg("price").alias("price"))
    return lookup_join(_with_user_history(carts), prices, ["product_id"], profile=carts)


def score_carts(
    events: DataFrame, products: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict the conversion probability (``score``) of each cart in the date range.

    The logistic regression is trained only on carts whose conversion window closed before
    ``first_day``. If there are none, every cart scores 0.5.
    """
    carts = materialize(build_labelled_carts(events, products))
    train_df = carts.filter(
        col("cart_time") + lit(CART_LIFETIME) < start_of_day(first_day)
    )
    score = 1 / (1 + exp(-_fit_log_odds(train_df)))
    return carts.filter(day_of("cart_time").between(first_day, last_day)).select(
        *_USER_PRODUCT_KEYS, "cart_time", "converted", score.alias("score")
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression, so scoring can use codegen."""
    if train_df.isEmpty():
        return lit(0.0)
    features = _features()
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("converted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial").fit(examples)
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def _features() -> list[Column]:
    has_price = coalesce(col("price") > 0, lit(False))
    odds = (col("carts_bought") + _PRIOR_CARTS) / (
        col("carts_abandoned") + _PRIOR_CARTS
    )
    return [
        log(odds),
        when(has_price, log("price")).otherwise(0.0),
        has_price.cast("double"),
        log1p("earlier_views"),
        (col("earlier_views") > 1).cast("double"),
        log1p("earlier_purchases"),
    ]


def _carts_with_product_history(events: DataFrame) -> DataFrame:
    event_types = (VIEW, CART, PURCHASE)
    events = events.filter(is_valid(*_USER_PRODUCT_KEYS) & is_event_type(*event_types))
    event_time = col("event_time")
    event_flags = events.groupBy(*_USER_PRODUCT_KEYS, event_time).agg(
        *[
            bool_or(is_event_type(event_type)).alias(event_type)
            for event_type in event_types
        ]
    )
    is_view, is_cart, is_purchase = map(col, event_types)
    purchase_time = when(is_purchase, event_time)

    def add_history_and_next_purchase(timeline: Timeline, df: DataFrame) -> DataFrame:
        history = timeline.count_before(
            df, earlier_views=is_view, earlier_purchases=is_purchase
        )
        return timeline.following(
            history.filter(is_cart | is_purchase), next_purchase=purchase_time
        )

    purchased_at = coalesce(purchase_time, "next_purchase")
    deadline = event_time + lit(CART_LIFETIME)
    return (
        transform_timelines(
            event_flags,
            _USER_PRODUCT_KEYS,
            ["event_time"],
            add_history_and_next_purchase,
            profile=events,
        )
        .filter(is_cart)
        .select(
            *_USER_PRODUCT_KEYS,
            event_time.alias("cart_time"),
            coalesce(purchased_at <= deadline, lit(False)).alias("converted"),
            least(purchased_at, deadline).alias("settled_at"),
            "earlier_views",
            "earlier_purchases",
        )
    )


def _with_user_history(carts: DataFrame) -> DataFrame:
    """Add each user's purchased and abandoned cart counts, using only outcomes already known."""
    cart_events = carts.withColumns({"at": col("cart_time"), "is_outcome": lit(False)})
    outcomes = carts.select(
        "user_id",
        "converted",
        col("settled_at").alias("at"),
        lit(True).alias("is_outcome"),
    )
    is_outcome = col("is_outcome")
    converted = col("converted")

    def count_outcomes(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.count_before(
            df,
            carts_bought=is_outcome & converted,
            carts_abandoned=is_outcome & ~converted,
        )

    combined = cart_events.unionByName(outcomes, allowMissingColumns=True)
    return (
        transform_timelines(
            combined, ["user_id"], ["at", "is_outcome"], count_outcomes, profile=carts
        )
        .filter(~is_outcome)
        .drop("at", "is_outcome", "settled_at")
    )
