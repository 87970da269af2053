"""Exact counts of item pairs that co-occur in at least two baskets.

Enumerating all pairs would let one huge basket dominate the job, even though its pairs only matter
if they also occur elsewhere. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this:
baskets are ordered by size and each item is excluded from its largest one. A pair that shares two
baskets still co-occurs in the smaller one. The only co-occurrence that can be missed is in the
earlier of the two items' excluded baskets, and one lookup per pair recovers it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopstrata.operators.skew import lookup_join
from shopstrata.session import materialize, get_shuffle_partitions

TILE_SIZE = 128


def find_frequent_pairs(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all item pairs that co-occur in two or more baskets.

    Args:
        basket_items: One row per basket and item, without nulls or duplicates. It is read more
            than once.
        tile_size: Approximate number of items per tile when splitting a basket to generate pairs.

    Returns:
        One row per pair with ``item_a < item_b``, the co-occurrence count ``pair_baskets``, and
        each item's basket count as ``baskets_a`` and ``baskets_b``.
    """
    basket_sizes = basket_items.groupBy(*basket_keys).agg(count("*").alias("size"))
    memberships = materialize(
        lookup_join(basket_items, basket_sizes, basket_keys, "inner").select(
            col(item_column).alias("item"), struct("size", *basket_keys).alias("basket")
        )
    )
    item_stats = memberships.groupBy("item").agg(
        count("*").alias("baskets"), F.max("basket").alias("held_back")
    )
    prefixes = lookup_join(
        memberships.filter(col("basket.size") > 1),
        item_stats.filter(col("baskets") > 1),
        ["item"],
        "inner",
        condition=col("basket") != col("held_back"),
    )

    a_is_excluded_first = col("a.held_back") <= col("b.held_back")
    candidates = (
        _generate_cooccurrences(prefixes, tile_size)
        .groupBy(
            col("a.item").alias("item_a"),
            col("b.item").alias("item_b"),
            col("a.baskets").alias("baskets_a"),
            col("b.baskets").alias("baskets_b"),
            least("a.held_back", "b.held_back").alias("basket"),
            when(a_is_excluded_first, col("b.item"))
            .otherwise(col("a.item"))
            .alias("item"),
        )
        .agg(count("*").alias("met"))
    )
    return (
        candidates.join(
            memberships.withColumn("missed", lit(1)), ["basket", "item"], "left"
        )
        .withColumn("pair_baskets", col("met") + coalesce("missed", lit(0)))
        .filter(col("pair_baskets") > 1)
        .select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")
    )


def _generate_cooccurrences(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Generate one ``(a, b)`` row for each co-occurrence of two items in a basket.

    Large baskets are hashed into tiles, and each pair of tiles forms a group. This limits a group
    to about two tiles of items and distributes a basket's groups across the cluster.
    """
    num_tiles = ceil(col("basket.size") / tile_size)
    replicated = prefixes.select(
        "basket",
        struct("item", "baskets", "held_back").alias("entry"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
    ).withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )

    # A fixed partition count stops AQE from coalescing small inputs that produce large outputs.
    tile_pairs = (
        replicated.repartition(
            get_shuffle_partitions(prefixes.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(col("tile") == col("low"), col("entry"))).alias("lows"),
            collect_list(when(col("tile") == col("high"), col("entry"))).alias("highs"),
        )
    )
    return (
        tile_pairs.withColumn("one", explode("lows"))
        .withColumn("other", explode("highs"))
        .filter((col("low") < col("high")) | (col("one.item") < col("other.item")))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )
