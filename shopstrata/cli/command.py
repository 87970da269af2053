"""Shared CLI infrastructure: command registration and the execution context."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstrata.sources.csv_files import read_text, parse_columns
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import Table

SUCCEEDED, FAILED = 0, 1

_MAX_DISPLAY_ROWS = 50

Argument = Callable[[argparse.ArgumentParser], object]


def argument(name: str, description: str, **kwargs) -> Argument:
    """Declare a command argument. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


INTO_ARG = argument(
    "--into", "store the whole result in this table instead of showing its first rows"
)


class CommandGroup:
    """A registry of commands. Each handler takes a ``Run`` and its CLI arguments as keywords."""

    def __init__(self):
        self._declared: list[tuple[Callable, tuple[Argument, ...]]] = []

    def add(self, *arguments: Argument) -> Callable[[Callable], Callable]:
        """Return a decorator that registers a function as a command of the same name."""

        def register(handler: Callable) -> Callable:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each command in this group."""
        for handler, arguments in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(handler=handler)
            for add_argument in arguments:
                add_argument(parser)


@dataclass(frozen=True)
class Run:
    """Execution context for a command: the Spark session and layer table names."""

    spark: SparkSession
    layers: Layers

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return Table(self.spark, name).read()

    def files(self, path: str, schema: StructType) -> DataFrame:
        """Read input files as CSV if the path ends in ``.csv``, otherwise as Parquet."""
        if path.lower().endswith(".csv"):
            raw_df = read_text(self.spark, path, schema).drop("file_name")
            return parse_columns(raw_df, schema, fractions=True)
        return self.spark.read.schema(schema).parquet(path)

    def output(self, df: DataFrame, into: str | None = None) -> None:
        """Overwrite table ``into`` with the result, or show its first rows if no table is given."""
        if into:
            Table(self.spark, into).replace(df)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=60)
