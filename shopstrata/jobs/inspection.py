"""Ad hoc queries and summary reports over the layer tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shopstrata.functions.events import is_purchase
from shopstrata.functions.money import total_money
from shopstrata.sources.layers import Layers
from shopstrata.sources.tables import Table, quoted, register_stored_tables

GOLD_SUMMARY_SQL = """
    SELECT count(*) AS gold_rows,
           CAST(sum(CAST(total_revenue AS DECIMAL(28, 2))) AS DOUBLE) AS total_revenue,
           sum(total_orders) AS total_orders,
           count(DISTINCT category) AS categories
    FROM {gold}
"""


def run_sql(spark: SparkSession, layers: Layers, query: str) -> DataFrame:
    """Run a SQL query against the tables in the layers' schemas. Fails if a table is missing."""
    for schema in layers.schemas:
        register_stored_tables(spark, schema)
    return spark.sql(query)


def summarize_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Return the gold table's row count, grand totals and distinct category count."""
    return run_sql(spark, layers, GOLD_SUMMARY_SQL.format(gold=quoted(layers.gold)))


def row_counts(spark: SparkSession, layers: Layers) -> DataFrame:
    """Return the ``row_count`` of each layer table, keyed by unqualified ``table_name``."""
    tables = [Table(spark, name) for name in layers.tables]
    counts = [
        table.read().select(
            lit(table.short_name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def describe_layers(spark: SparkSession, layers: Layers) -> DataFrame:
    """Return the format, partitioning, row count and revenue of bronze events, silver and gold."""
    purchase_revenue = total_money("amount", is_purchase())

    def describe_layer(layer: str, table_name: str, revenue: Column) -> DataFrame:
        table = Table(spark, table_name)
        layout = table.layout()
        partitioning = lit(", ".join(layout.partition_columns) or None).cast("string")
        return table.read().select(
            lit(layer).alias("layer"),
            lit(layout.format).alias("table_format"),
            partitioning.alias("partition_column"),
            count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    return (
        describe_layer("bronze", layers.events, purchase_revenue)
        .union(describe_layer("silver", layers.silver, purchase_revenue))
        .union(describe_layer("gold", layers.gold, total_money("total_revenue")))
    )
