"""The command line: one command per job, for any scheduler to start."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from shopstrata.cli import checks, layers, maintenance, reports, streams
from shopstrata.cli.command import FAILED, SUCCEEDED, Run
from shopstrata.session import build_session
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import MissingTableError

log = logging.getLogger(__name__)

_COMMAND_GROUPS = (layers, maintenance, checks, reports, streams)
_LAYER_TABLES = ("events", "products", "silver", "gold")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)

    table_overrides = {layer: options.pop(f"{layer}_table") for layer in _LAYER_TABLES}
    default_layers = Layers.with_prefix(options.pop("prefix"), options.pop("location"))
    resolved_layers = replace(
        default_layers,
        **{layer: name for layer, name in table_overrides.items() if name},
    )
    run = Run(spark or build_session(), resolved_layers)
    resolved_layers.create_schemas(run.spark)
    try:
        return options.pop("handler")(run, **options) or SUCCEEDED
    except MissingTableError as error:
        log.error("%s", error)
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopstrata", description=__doc__)
    parser.add_argument(
        "--location", help="folder of new schemas (default: Spark's warehouse)"
    )
    parser.add_argument("--prefix", default="", help="put before every schema name")
    for layer, default_table in zip(_LAYER_TABLES, Layers().tables):
        parser.add_argument(
            f"--{layer}-table", metavar="NAME", help=f"instead of {default_table}"
        )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in _COMMAND_GROUPS:
        group.commands.add_to(subparsers)
    return parser
