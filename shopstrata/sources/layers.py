"""Table names for the medallion layers, and temporary workspaces for isolated runs."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shopstrata.session import new_scratch_path
from shopstrata.sources.tables import create_schema


@dataclass(frozen=True)
class Layers:
    """The qualified names of the four layer tables.

    Attributes:
        location: Base directory for new schemas. Defaults to the Spark warehouse directory.
    """

    events: str = "bronze.raw_events"
    products: str = "bronze.products"
    silver: str = "silver.events_enriched"
    gold: str = "gold.daily_sales_by_category"
    location: str | None = None

    @classmethod
    def with_prefix(cls, prefix: str, location: str | None = None) -> "Layers":
        """Prepend a schema prefix (``staging_``) or catalog (``shop.``) to the default names."""
        return cls(*(prefix + name for name in cls().tables), location)

    def in_catalog(self, catalog: str) -> "Layers":
        """Return the same schema and table names qualified with the given catalog."""
        names = (".".join([catalog, *name.split(".")[-2:]]) for name in self.tables)
        return Layers(*names, self.location)

    @property
    def tables(self) -> tuple[str, ...]:
        """All four table names, from bronze to gold."""
        return (self.events, self.products, self.silver, self.gold)

    @property
    def schemas(self) -> list[str]:
        """The distinct schemas that contain the tables, sorted by name."""
        return sorted({table.rpartition(".")[0] for table in self.tables})

    def create_schemas(self, spark: SparkSession) -> None:
        """Create any missing schemas."""
        for schema in self.schemas:
            dir_name = schema.rpartition(".")[2]
            create_schema(
                spark, schema, self.location and f"{self.location}/{dir_name}"
            )


def sibling_table_name(table: str, short_name: str) -> str:
    """Return the qualified name of another table in the same schema as ``table``."""
    return f"{table.rpartition('.')[0]}.{short_name}"


@dataclass(frozen=True)
class Workspace:
    """A scratch directory on shared storage, with unique schemas that isolate a single run."""

    root: str
    layers: Layers

    @classmethod
    def reserve(cls, spark: SparkSession) -> "Workspace":
        """Generate a unique root path and table names without creating anything."""
        root = new_scratch_path(spark)
        return cls(
            root, Layers.with_prefix(f"run_{uuid.uuid4().hex[:12]}_", f"{root}/tables")
        )

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace with empty schemas."""
        workspace = cls.reserve(spark)
        workspace.layers.create_schemas(spark)
        return workspace

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"
