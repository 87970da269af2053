"""Incremental updates to date-partitioned bronze, silver and gold tables.

Each job finds the partitions affected by a change and rebuilds only those from the upstream layer.
This keeps distinct buyer counts exact and makes each job idempotent, so it is safe to retry.
"""

import json
import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    lit,
)

from shopstrata.functions.clock import date_range
from shopstrata.functions.events import is_sale, is_valid
from shopstrata.jobs.build import SORT_COLUMNS, as_daily_bronze
from shopstrata.operators.skew import can_broadcast, lookup_join, filter_bloom_matches
from shopstrata.plans.catalog import (
    build_current_catalog,
    find_changed_product_ids,
    get_latest_changes,
)
from shopstrata.plans.corrections import (
    MERGE_COLUMNS,
    merge_events,
    select_arrivals_to_upsert,
)
from shopstrata.plans.gold import daily_sales
from shopstrata.plans.silver import EVENT_DATE, enrich
from shopstrata.schemas import EVENT_COLUMNS, PRODUCT_CHANGES
from shopstrata.session import cached, materialize
from shopstrata.sources.daily_tables import DailyTable, Days, collect_distinct_days
from shopstrata.sources.file_order import cluster_for_write
from shopstrata.sources.layers import Layers, sibling_table_name
from shopstrata.sources.ledger import RunLog
from shopstrata.sources.tables import Table, as_arranged

log = logging.getLogger(__name__)

_STATUS_STARTED = "started"


def upsert_products(products: Table, changes: DataFrame) -> int:
    """Apply a change log of upserts and deletes to the product catalog; returns its new row count.

    Changes may arrive in any number of batches and out of order, since each product's latest change
    is persisted in the table ``<products>_last_changes``.
    """
    return products.replace(_build_updated_catalog(products, changes))


def _build_updated_catalog(products: Table, changes: DataFrame) -> DataFrame:
    catalog = products.read()
    changes = changes.select(PRODUCT_CHANGES.names)
    state_table = Table(products.spark, f"{products.name}_last_changes")
    all_changes = (
        changes.unionByName(state_table.read()) if state_table.exists() else changes
    )
    state_table.replace(get_latest_changes(all_changes))
    incoming_ids = changes.select("product_id").distinct()
    return build_current_catalog(
        catalog, state_table.read().join(incoming_ids, "product_id", "left_semi")
    )


class DailyLayers:
    """Bronze events, silver and gold as tables partitioned by day.

    A bronze row also carries the ``batch_id`` that appended it, and its ``origin``: ``kept`` until
    a merge writes it, then ``updated`` or ``inserted`` with its ``arrived_at`` and ``arrival_id``.
    """

    def __init__(self, spark: SparkSession, layers: Layers):
        self.events = DailyTable(spark, layers.events, EVENT_DATE, SORT_COLUMNS)
        self.products = Table(spark, layers.products)
        self.silver = DailyTable(spark, layers.silver, EVENT_DATE, SORT_COLUMNS)
        self.gold = DailyTable(spark, layers.gold, "sale_date")
        self.applied_batches = RunLog(
            spark, sibling_table_name(layers.events, "applied_batches")
        )
        self.unmerged_arrivals = Table(
            spark, sibling_table_name(layers.events, "unmerged_arrivals")
        )
        self.unpublished_days = Table(
            spark, sibling_table_name(layers.events, "unpublished_days")
        )

    def store_events(self, events: DataFrame) -> int:
        """Overwrite the bronze events table; returns the row count."""
        return self.events.replace(_to_bronze_rows(events), _partition_by_day)

    def initialize(self, events: DataFrame, products: DataFrame) -> dict[str, int]:
        """Build all layers from the full history; returns each table's row count.

        Previously applied batches are assumed to be in that history and stay marked as applied.
        """
        row_counts = {
            self.events.name: self.store_events(events),
            self.products.name: self.products.replace(products),
        }
        silver_rows = self._silver_by_day(self.events.read())
        return row_counts | {
            self.silver.name: self.silver.replace(silver_rows, as_arranged),
            self.gold.name: self.gold.replace(daily_sales(self.silver.read())),
        }

    def append_to_bronze(self, events: DataFrame, batch_id: str) -> int:
        """Append a batch to bronze only; a later backfill propagates it to silver and gold."""
        bronze_rows = _to_bronze_rows(events)
        is_retry = self._start(batch_id, self.applied_batches.finished_steps(batch_id))
        days_to_check = (
            collect_distinct_days(bronze_rows, EVENT_DATE) if is_retry else ()
        )
        return self.events.append_once(
            bronze_rows, days_to_check, batch_id, _partition_by_day
        )

    def apply_batch(self, events: DataFrame, batch_id: str) -> bool:
        """Append a batch to bronze and silver, and rebuild the gold partitions where it has sales.

        Late events are always accepted, and resent events are not deduplicated. The batch must
        contain the same rows on every attempt.

        Returns:
            False, without changing anything, if a batch with this id was already applied.
        """
        finished_steps = self.applied_batches.finished_steps(batch_id)
        if self.events.short_name in finished_steps:
            log.info("Batch %s was applied before", batch_id)
            return False
        is_retry = self._start(batch_id, finished_steps)
        with cached(_to_bronze_rows(events)) as bronze_rows:
            days, sale_days = get_affected_days(bronze_rows)
            days_to_check = days if is_retry else ()
            appended_count = self.events.append_once(
                bronze_rows, days_to_check, batch_id
            )
            # The batch is unordered, so it only ends up clustered by day if the join shuffles it.
            layout_fn = None if can_broadcast(self.products.read()) else as_arranged
            self.silver.append_once(
                self._silver_by_day(bronze_rows), days_to_check, batch_id, layout_fn
            )
        self._rebuild_gold(sale_days)
        self.applied_batches.record(batch_id, self.events.short_name, appended_count)
        return True

    def backfill(self, first_day: date, last_day: date) -> int:
        """Rebuild silver and gold from bronze for a date range; returns the gold rows written."""
        self.events.catch_up()
        return self._publish(date_range(first_day, last_day))

    def apply_catalog_changes(self, changes: DataFrame) -> int:
        """Update the product catalog and restate history; returns the gold rows written.

        No-op updates are ignored. Silver is rebuilt for the days on which a changed product has an
        event, and gold for the days on which one has a sale.
        """
        catalog = materialize(_build_updated_catalog(self.products, changes))
        changed_ids = materialize(
            find_changed_product_ids(self.products.read(), catalog)
        )
        self.events.catch_up()
        events = filter_bloom_matches(
            self.events.read().filter(is_valid()), changed_ids, "product_id"
        )
        days, sale_days = get_affected_days(
            lookup_join(
                events, changed_ids, ["product_id"], "left_semi", spread_by=["event_id"]
            )
        )
        # Rebuild from bronze: in silver, resent events look like join fan-out from the old catalog.
        self._rebuild_silver(days, catalog)
        gold_row_count = self._rebuild_gold(sale_days)
        # Write the catalog last, because a retry needs the old one to detect changed products.
        self.products.replace(catalog)
        return gold_row_count

    def merge_arrivals(self, arrivals: DataFrame, publish: bool = False) -> Days:
        """Upsert each event id's latest arrival as its only bronze row; returns the days rewritten.

        A correction may move an event to another day, so both its old and new partitions are
        rewritten. An arrival that is no newer than the one already merged is ignored. Arrivals with
        a null event id cannot be merged and are quarantined in ``unmerged_arrivals``.

        Args:
            publish: Whether to rebuild those partitions in silver and gold as well.
        """
        self.events.catch_up()
        self._set_aside(arrivals.filter(col("event_id").isNull()))
        upserts = materialize(select_arrivals_to_upsert(self.events.read(), arrivals))
        previous_days = coalesce("stored_days", array())
        days = collect_distinct_days(
            upserts, explode(array_append(previous_days, col(EVENT_DATE)))
        )
        # Persist the days first: once bronze changes, a retry cannot derive the events' old days.
        pending_days = self._note_unpublished(days) if publish else ()
        updates = upserts.filter(col("origin") == "updated")
        self.events.rewrite_keys(
            days, updates, "event_id", lambda existing: merge_events(existing, upserts)
        )
        if pending_days:
            self._publish(pending_days)
            self.unpublished_days.replace(self.unpublished_days.read().limit(0))
        return days

    def _start(self, batch_id: str, finished_steps: Collection[str]) -> bool:
        """Mark a batch as started; returns whether this attempt is a retry."""
        if not finished_steps:
            self.applied_batches.record(batch_id, _STATUS_STARTED, 0)
        return bool(finished_steps)

    def _note_unpublished(self, days: Days) -> Days:
        """Record days that need a silver and gold rebuild; returns all pending days."""
        days_array = from_json(
            lit(json.dumps([day and str(day) for day in days])), "array<date>"
        )
        one_row = self.events.spark.range(1, numPartitions=1)
        self.unpublished_days.append(
            one_row.select(explode(days_array).alias(EVENT_DATE))
        )
        return collect_distinct_days(self.unpublished_days.read(), EVENT_DATE)

    def _publish(self, days: Days) -> int:
        self._rebuild_silver(days)
        return self._rebuild_gold(days)

    def _set_aside(self, arrivals: DataFrame) -> None:
        if self.unmerged_arrivals.exists():
            arrivals = arrivals.join(
                self.unmerged_arrivals.read(), "arrival_id", "left_anti"
            )
        self.unmerged_arrivals.append(arrivals)

    def _silver_by_day(
        self, bronze_rows: DataFrame, catalog: DataFrame | None = None
    ) -> DataFrame:
        """Enrich bronze rows, preserving their clustering by day so the write needs no shuffle."""
        catalog = self.products.read() if catalog is None else catalog
        # A broadcast join preserves the events' partitioning.
        return enrich(
            bronze_rows.drop(*MERGE_COLUMNS), catalog, by_day=not can_broadcast(catalog)
        )

    def _rebuild_silver(self, days: Days, catalog: DataFrame | None = None) -> None:
        silver_rows = self._silver_by_day(self.events.read_days(days), catalog)
        self.silver.overwrite_days(days, silver_rows, as_arranged)

    def _rebuild_gold(self, days: Days) -> int:
        return self.gold.overwrite_days(days, daily_sales(self.silver.read_days(days)))


def _to_bronze_rows(events: DataFrame) -> DataFrame:
    return as_daily_bronze(events.select(*EVENT_COLUMNS))


def _partition_by_day(bronze_rows: DataFrame) -> DataFrame:
    return cluster_for_write(bronze_rows, EVENT_DATE)


def get_affected_days(bronze_rows: DataFrame) -> tuple[Days, Days]:
    """Return the distinct event dates and the subset with at least one sale."""
    sales_by_day = dict(
        bronze_rows.groupBy(EVENT_DATE).agg(count_if(is_sale())).collect()
    )
    return set(sales_by_day), {day for day, count in sales_by_day.items() if count}
