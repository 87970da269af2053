"""Commands that run a report or a model on the stored layers."""

from datetime import date

from shopstrata import schemas
from shopstrata.analytics import (
    browsing,
    buyers,
    journeys,
    order_values,
    products,
    sales,
    sketches,
)
from shopstrata.cli.command import INTO_ARG, CommandGroup, Run, argument
from shopstrata.jobs.build import read_bronze
from shopstrata.models import (
    bots,
    categories,
    conversion,
    recommendations,
    scripts,
    segments,
)
from shopstrata.models.forecast import forecast_revenue
from shopstrata.plans import visits
from shopstrata.quality import audits
from shopstrata.quality.profile import profile_columns

commands = CommandGroup()

# Maps each report name to its function, followed by its input layers.
REPORTS = {
    "monthly-rollup": (sales.monthly_rollup, "silver"),
    "trailing-sales": (sales.trailing_sales, "silver"),
    "weekly-growth": (sales.weekly_growth, "silver"),
    "revenue-anomalies": (sales.revenue_anomalies, "silver"),
    "daily-activity": (sales.daily_activity, "silver"),
    "order-percentiles": (order_values.exact_percentiles, "silver"),
    "paid-against-list": (order_values.paid_against_list, "silver"),
    "best-sellers": (products.best_sellers, "silver"),
    "revenue-classes": (products.revenue_classes, "events", "products"),
    "bought-together": (products.bought_together, "events"),
    "new-and-returning": (buyers.new_and_returning, "events"),
    "cohort-retention": (buyers.cohort_retention, "events"),
    "rfm-scores": (buyers.rfm_scores, "events"),
    "sessions": (visits.sessions, "events"),
    "funnel": (journeys.funnel, "events"),
    "abandoned-carts": (journeys.abandoned_carts, "events"),
    "search-credit": (journeys.credit_searches, "events"),
    "affinity-groups": (browsing.affinity_groups, "events"),
    "browse-rank": (browsing.browse_rank, "events"),
    "buyer-sketches": (sketches.daily_buyer_sketches, "silver"),
    "order-quantiles": (sketches.order_value_quantiles, "silver"),
    "heavy-hitters": (sketches.heavy_hitters, "events"),
    "buyer-overlap": (sketches.buyer_overlap, "silver"),
    "repeated-events": (audits.repeated_events, "events"),
    "product-matches": (audits.product_matches, "events", "products"),
    "recommendations": (recommendations.recommend, "events"),
    "buyer-segments": (segments.segment_buyers, "events"),
    "predicted-categories": (categories.predict_categories, "products"),
    "bots": (bots.detect_bots, "events"),
}


@commands.add(argument("name", "which report", choices=list(REPORTS)), INTO_ARG)
def report(run: Run, name: str, into: str | None) -> None:
    """Run a report or model on the stored layers."""
    report_fn, *layers = REPORTS[name]
    run.output(
        report_fn(*[run.table(getattr(run.layers, layer)) for layer in layers]), into
    )


@commands.add(
    argument("table", "table that the report buyer-sketches was stored in"), INTO_ARG
)
def roll_up_buyers(run: Run, table: str, into: str | None) -> None:
    """Estimate monthly and all-time distinct buyer counts from stored daily sketches."""
    run.output(sketches.roll_up_buyers(run.table(table)), into)


@commands.add(argument("table", "any stored table"), INTO_ARG)
def profile(run: Run, table: str, into: str | None) -> None:
    """Profile each column: null count, distinct count and most frequent value."""
    run.output(profile_columns(run.table(table)), into)


@commands.add(
    argument(
        "first_day", "first day to predict, as YYYY-MM-DD", type=date.fromisoformat
    ),
    argument("--days", "how many days to predict", type=int, default=14),
    INTO_ARG,
)
def forecast(run: Run, first_day: date, days: int, into: str | None) -> None:
    """Forecast each category's daily revenue."""
    run.output(forecast_revenue(run.table(run.layers.silver), first_day, days), into)


@commands.add(
    argument(
        "first_day", "first day to score; earlier ones train", type=date.fromisoformat
    ),
    argument("last_day", "last day to score", type=date.fromisoformat),
    INTO_ARG,
)
def score_carts(run: Run, first_day: date, last_day: date, into: str | None) -> None:
    """Predict which carts convert to a purchase within a day."""
    events_df, products_df = read_bronze(run.spark, run.layers)
    run.output(
        conversion.score_carts(events_df, products_df, first_day, last_day), into
    )


@commands.add(
    argument("reviews", "staff verdicts on accounts, as Parquet or a .csv file"),
    INTO_ARG,
)
def detect_scripts(run: Run, reviews: str, into: str | None) -> None:
    """Train on reviewed accounts to detect scripts from event timing, and classify all accounts."""
    reviews_df = run.files(reviews, schemas.ACCOUNT_REVIEWS)
    run.output(scripts.detect_scripts(run.table(run.layers.events), reviews_df), into)
