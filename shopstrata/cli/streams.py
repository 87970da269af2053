"""The command that runs a streaming job."""

from shopstrata.cli.command import CommandGroup, Run, argument
from shopstrata.streaming import journeys, layers, monitors
from shopstrata.streaming.inbox import Inbox
from shopstrata.streaming.sinks import StreamRunner

commands = CommandGroup()

_JOBS_WITH_CATALOG = {
    "silver": layers.enrich_events,
    "gold": layers.maintain_gold,
    "sliding-sales": monitors.track_sliding_sales,
    "quality": monitors.monitor_quality,
}
JOBS = (
    "ingest",
    *_JOBS_WITH_CATALOG,
    "daily-close",
    "drop-resends",
    "sessions",
    "cart-matches",
)


@commands.add(
    argument("job", "which job", choices=JOBS),
    argument(
        "source",
        "folder of CSV files for ingest, and of Parquet arrivals for the others",
    ),
    argument("table", "table to keep current; daily-close also writes TABLE_late"),
    argument("checkpoints", "lasting shared folder; give the same one to restart"),
    argument(
        "--interval", "keep running, looking for files this often, such as '5 minutes'"
    ),
)
def stream(
    run: Run, job: str, source: str, table: str, checkpoints: str, interval: str | None
) -> None:
    """Process the files that have arrived in a folder since the last run."""
    runner = StreamRunner(checkpoints, interval)
    inbox = Inbox(run.spark, source)
    match job:
        case "ingest":
            layers.ingest_files(runner, run.spark, source, table)
        case "daily-close":
            products_df = run.table(run.layers.products)
            monitors.close_days(runner, inbox, products_df, table, f"{table}_late")
        case "drop-resends":
            layers.drop_resends(runner, inbox, run.table(run.layers.events), table)
        case "sessions":
            journeys.maintain_sessions(runner, inbox, table)
        case "cart-matches":
            journeys.match_carts_to_purchases(runner, inbox, table)
        case _:
            _JOBS_WITH_CATALOG[job](
                runner, inbox, run.table(run.layers.products), table
            )
    runner.wait()
