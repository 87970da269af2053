"""Run each streaming job against a directory of datasets.

Input is delivered in batches. After each batch, the job resumes from its checkpoint and processes
all available data, so every run also exercises restarts. Each query returns the persisted table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shopstrata.plans.silver import EVENT_DATE
from shopstrata.plans.visits import SESSION_COLUMNS
from shopstrata.schemas import EVENT_COLUMNS, GOLD_COLUMNS
from shopstrata.sources.daily_tables import BATCH_ID
from shopstrata.sources.datasets import load
from shopstrata.sources.file_lines import write_files
from shopstrata.sources.layers import Workspace, sibling_table_name
from shopstrata.sources.tables import Table
from shopstrata.streaming import journeys, layers, monitors
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.sinks import StreamRunner


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    static_inputs: list[str],
    outputs: list[str],
) -> list[DataFrame]:
    """Replay event arrivals through a job that also reads ``static_inputs``; return its outputs."""
    workspace = Workspace.create(spark)
    inbox = Inbox(spark, workspace.path("inbox"))
    runner = StreamRunner(workspace.path("checkpoints"))
    static_dfs = [load(spark, data_dir, dataset) for dataset in static_inputs]
    table_names = [
        sibling_table_name(workspace.layers.gold, output) for output in outputs
    ]

    def process_available() -> None:
        job(runner, inbox, *static_dfs, *table_names)
        runner.wait()

    inbox.replay(load(spark, data_dir, "event_arrivals"), process_available)
    return [Table(spark, table_name).read() for table_name in table_names]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in two batches and return the bronze events."""
    workspace = Workspace.create(spark)
    landing_dir = workspace.path("landing")
    runner = StreamRunner(workspace.path("checkpoints"))
    lines_df = load(spark, data_dir, "event_csv_lines")
    is_first_batch = xxhash64("file_name") < 0
    for batch_filter in (is_first_batch, ~is_first_batch):
        write_files(lines_df.filter(batch_filter), landing_dir)
        layers.ingest_files(runner, spark, landing_dir, workspace.layers.events)
        runner.wait()
    return Table(spark, workspace.layers.events).read()


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table built by appending enriched events as they arrive."""
    (silver_df,) = _replay(
        spark, data_dir, layers.enrich_events, ["products"], ["events_enriched"]
    )
    return silver_df.drop(BATCH_ID, EVENT_DATE)


def stream_gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by category, updated incrementally as events arrive."""
    (gold_df,) = _replay(
        spark, data_dir, layers.maintain_gold, ["products"], ["daily_sales"]
    )
    return gold_df.select(*GOLD_COLUMNS)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming events, deduplicated against earlier events."""
    (events_df,) = _replay(
        spark, data_dir, layers.drop_resends, ["raw_events"], ["new_events"]
    )
    return events_df.select(*EVENT_COLUMNS)


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, split by arrival before or after the day's 02:00 cutoff."""
    outputs = ["closed_sales", "late_purchases"]
    closed_df, late_df = _replay(
        spark, data_dir, monitors.close_days, ["products"], outputs
    )
    return monitors.build_closing_report(closed_df, late_df)


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category over one-hour windows that slide every 15 minutes."""
    job = monitors.track_sliding_sales
    (windows_df,) = _replay(spark, data_dir, job, ["products"], ["sliding_sales"])
    return windows_df.drop("window_date")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality counts by arrival hour, flagging hours with too many invalid events."""
    (hourly_df,) = _replay(
        spark, data_dir, monitors.monitor_quality, ["products"], ["hourly_quality"]
    )
    return hourly_df.drop("arrival_date")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, extended and merged as late events fill their gaps."""
    (sessions_df,) = _replay(
        spark, data_dir, journeys.maintain_sessions, [], ["sessions"]
    )
    return sessions_df.select(*SESSION_COLUMNS)


def stream_cart_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases matched to the cart events that led to them."""
    (matches_df,) = _replay(
        spark, data_dir, journeys.match_carts_to_purchases, [], ["cart_purchases"]
    )
    return matches_df.drop(BATCH_ID, "purchase_date")
