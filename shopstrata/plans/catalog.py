"""Current and historical product catalog, built from the initial load and the change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lead, min_by, struct, when

from shopstrata.operators.merge import compare_row_counts, latest_per_key
from shopstrata.operators.skew import lookup_join
from shopstrata.operators.timeline import Timeline, transform_timelines, asof_join
from shopstrata.plans.silver import (
    select_product_details,
    move_product_id_first,
    select_valid_events,
    with_revenue,
)
from shopstrata.schemas import PRODUCT_DETAILS
from shopstrata.session import materialize

# A range join compares each event with every version of its product, which is too expensive
# above this limit.
MAX_EDITS_FOR_RANGE_JOIN = 64

_PRODUCT_KEY = ["product_id"]


def _is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each product, including deletes."""
    return latest_per_key(changes, _PRODUCT_KEY, ["changed_at", "change_id"])


def find_changed_product_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the product ids whose rows differ between two catalogs."""
    counts = compare_row_counts(
        select_product_details(source), select_product_details(target)
    )
    return (
        counts.filter(col("source_copies") != col("target_copies"))
        .select(_PRODUCT_KEY)
        .distinct()
    )


def build_current_catalog(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each product's latest change, replacing or deleting all of its catalog rows."""
    latest = get_latest_changes(changes)
    unchanged = lookup_join(
        products, changes.select(_PRODUCT_KEY).distinct(), _PRODUCT_KEY, "left_anti"
    )
    return select_product_details(unchanged).unionByName(
        select_product_details(latest.filter(~_is_delete()))
    )


def _get_product_edits(changes: DataFrame) -> DataFrame:
    """Return each product's ``details`` effective from ``valid_from``; null for deletes.

    Among changes with the same timestamp, the highest ``change_id`` takes precedence.
    """
    return latest_per_key(changes, ["product_id", "changed_at"], ["change_id"]).select(
        "product_id",
        col("changed_at").alias("valid_from"),
        when(~_is_delete(), struct(*PRODUCT_DETAILS)).alias("details"),
    )


def build_product_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per continuous period a product was listed unchanged.

    ``valid_from`` is null for the initial load's version. ``valid_to`` is exclusive, and null for
    the current version. Duplicate ids in the initial load resolve to the row that sorts first,
    with nulls last.
    """
    nulls_last = [
        expr for name in PRODUCT_DETAILS for expr in (isnull(name), col(name))
    ]
    initial_load = (
        products.dropna(subset=_PRODUCT_KEY)
        .groupBy("product_id")
        .agg(min_by(struct(*PRODUCT_DETAILS), struct(*nulls_last)).alias("details"))
    )
    states = _get_product_edits(changes).unionByName(
        initial_load, allowMissingColumns=True
    )
    is_listed = col("details").isNotNull()

    def build_validity_intervals(timeline: Timeline, df: DataFrame) -> DataFrame:
        # Wrap details in a struct so a delete (null details) still counts as the previous state.
        transitions = (
            timeline.previous(df, before=struct("details"))
            .filter(~col("details").eqNullSafe(col("before.details")))
            .drop("before")
        )
        listed = timeline.following(transitions, valid_to=col("valid_from")).filter(
            is_listed
        )
        return timeline.count_before(listed, earlier_versions=is_listed)

    profile = changes.dropna(subset=_PRODUCT_KEY)
    return transform_timelines(
        states, _PRODUCT_KEY, ["valid_from"], build_validity_intervals, profile
    ).select(
        "product_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "details.*",
        "valid_from",
        "valid_to",
    )


def enrich_as_of(
    events: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build silver rows with product details as of each event's timestamp.

    Before a product's first change, its initial load rows apply, and duplicates cause join fan-out.

    Most products have few versions, so their events need a single join, as in regular silver.
    Events of frequently edited products use a sort-based as-of join instead, so the cost never
    grows as O(events * edits).
    """
    events = select_valid_events(events)
    edits = materialize(_get_product_edits(changes))
    initial_load = products.select(
        "product_id", struct(*PRODUCT_DETAILS).alias("details")
    )
    hot_edit_counts = (
        edits.groupBy("product_id")
        .count()
        .filter(col("count") > MAX_EDITS_FOR_RANGE_JOIN)
    )
    if hot_edit_counts.isEmpty():
        enriched = _enrich_by_range_join(events, initial_load, edits)
    else:
        hot_products = materialize(hot_edit_counts.select(_PRODUCT_KEY))
        hot_events, other_events = _split(events, hot_products)
        hot_edits, other_edits = _split(edits, hot_products)
        enriched = _enrich_by_range_join(
            other_events, initial_load, other_edits
        ).unionByName(
            _enrich_by_asof_join(materialize(hot_events), initial_load, hot_edits)
        )
    return with_revenue(
        move_product_id_first(enriched.select(*events.columns, "details.*"))
    )


def _split(df: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the given products and rows that do not."""
    return (
        lookup_join(df, products, _PRODUCT_KEY, "left_semi"),
        lookup_join(df, products, _PRODUCT_KEY, "left_anti"),
    )


def _enrich_by_range_join(
    events: DataFrame, initial_load: DataFrame, edits: DataFrame
) -> DataFrame:
    next_edit_time = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    first_edits = edits.groupBy("product_id").agg(F.min("valid_from").alias("valid_to"))
    intervals = materialize(
        edits.withColumn("valid_to", next_edit_time).unionByName(
            lookup_join(initial_load, first_edits, _PRODUCT_KEY),
            allowMissingColumns=True,
        )
    )
    at_or_after_start = col("valid_from").isNull() | (
        col("valid_from") <= col("event_time")
    )
    before_end = col("valid_to").isNull() | (col("event_time") < col("valid_to"))
    return lookup_join(
        events,
        intervals,
        _PRODUCT_KEY,
        condition=at_or_after_start & before_end,
        spread_by=["event_id"],
    ).drop("valid_from", "valid_to")


def _enrich_by_asof_join(
    events: DataFrame, initial_load: DataFrame, edits: DataFrame
) -> DataFrame:
    versions = edits.select(
        "product_id",
        col("valid_from").alias("event_time"),
        struct("details").alias("edit"),
    )
    joined = asof_join(events, versions, _PRODUCT_KEY, "event_time")
    return (
        lookup_join(
            joined,
            initial_load,
            _PRODUCT_KEY,
            condition=col("edit").isNull(),
            profile=events,
        )
        .withColumn("details", coalesce("edit.details", "details"))
        .drop("edit")
    )
