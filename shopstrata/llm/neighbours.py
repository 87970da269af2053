"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa et al., 2005).

Each tree is an array of all vectors, sorted by a long hash label and partitioned into pages by
label prefix. Queries are routed to the pages in two passes:

1. Top-down: each query descends to its longest matching prefix in every tree. The neighbours found
   there give a lower bound (``floor``) on the scores of the true neighbours.
2. Bottom-up: each query ascends to the same depth in all trees. This is the greatest depth at which
   a vector meeting the lower bound shares the prefix in at least one tree with the target recall.

The search cost therefore adapts to each query. A query with close neighbours scans a few rows per
tree, while one whose neighbours are barely closer than other vectors scans a large fraction.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    try_divide,
    xxhash64,
)

from shopstrata.llm.prefix_forest import LABEL_BITS, LSHForest, search_page
from shopstrata.llm.steps import CheckpointFn, save_result, saved_steps
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.operators.skew import lookup_join

_PAGE_KEYS = ["size", "tree", "page"]


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    forest: LSHForest = LSHForest(),
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's top ``count`` candidates by inner product, or all if there are fewer.

    Rows are dropped if the id is null, or the vector is null, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. Only vectors of the
    same dimension are compared. Other columns are ignored, and an empty input produces an empty
    result.

    Args:
        queries: Rows with an integer id and a vector, in the same columns as ``candidates``.
        skip_own_id: Whether to exclude the candidate with the same id as the query.

    Returns:
        A DataFrame with ``query_id``, a 1-based ``rank`` (ties broken by smallest id), the
        candidate id, and ``score``, the inner product in double precision.
    """
    with saved_steps(candidates.sparkSession) as checkpoint:
        candidates = checkpoint(
            _filter_valid_vectors(candidates, id_column, vector_column)
        )
        row_count, max_norm = candidates.agg(F.count("*"), F.max("norm")).first()
        page_bits = math.ceil(math.log2(max(row_count / forest.page_rows, 1)))
        index = _explode_by_tree(
            checkpoint(_with_lsh_labels(candidates, forest, max_norm))
        ).withColumn("page", shiftright("label", LABEL_BITS - page_bits))
        index_salt_counts = checkpoint(
            _count_salt_buckets(index, "lanes", 2 * forest.page_rows)
        )
        queries = checkpoint(
            _with_lsh_labels(
                _filter_valid_vectors(queries, id_column, vector_column), forest, None
            )
        )

        def search(query_df: DataFrame) -> DataFrame:
            probes = _build_probes(query_df, page_bits)
            return _search_pages(
                probes, index, index_salt_counts, forest, count, skip_own_id, checkpoint
            )

        def select_top_matches(matches: DataFrame) -> DataFrame:
            order = [desc("score"), "id"]
            return top_n_per_group(
                matches.distinct(), ["query_id"], order, count, "rank"
            )

        initial_bounds = {"depth": lit(None).cast("int"), "floor": lit(-math.inf)}
        first_pass_matches = checkpoint(
            select_top_matches(search(queries.withColumns(initial_bounds)))
        )
        min_scores = first_pass_matches.filter(col("rank") == count).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
        second_pass_queries = checkpoint(
            queries.join(min_scores, "id", "left")
            .fillna({"floor": -math.inf})
            .withColumn("depth", _common_prefix_depth(forest, max_norm))
        )
        neighbours = select_top_matches(
            search(second_pass_queries).unionByName(first_pass_matches.drop("rank"))
        )
        return save_result(
            neighbours.select("query_id", "rank", col("id").alias(id_column), "score")
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id``, ``vector`` and ``norm`` of valid rows, deduplicated by id.

    The norm filter also rejects null and NaN components: a null component makes the norm null, and
    Spark orders NaN above infinity.
    """
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .filter(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _with_lsh_labels(
    df: DataFrame, forest: LSHForest, max_norm: float | None
) -> DataFrame:
    def compute_labels(vectors: pa.Array) -> pa.Array:
        return forest.labels(vectors, max_norm)

    return df.withColumn("labels", arrow_udf(compute_labels, "array<long>")("vector"))


def _explode_by_tree(labelled_df: DataFrame) -> DataFrame:
    tree_and_label = posexplode("labels").alias("tree", "label")
    with_size_df = labelled_df.withColumn("size", size("vector"))
    return with_size_df.select("*", tree_and_label).drop("labels", "norm")


def _common_prefix_depth(forest: LSHForest, max_norm: float | None) -> Column:
    """Return the longest prefix length that meets the target recall at the score lower bound."""
    cosine = try_divide("floor", col("norm") * lit(max_norm))
    collision_prob = (
        1 - acos(greatest(least(cosine, lit(1 - 1e-9)), lit(-1.0))) / math.pi
    )
    depth = floor(forest.log_chance_per_tree / log(collision_prob))
    return least(coalesce(depth, lit(0)), lit(LABEL_BITS)).cast("int")


def _build_probes(queries: DataFrame, page_bits: int) -> DataFrame:
    """Build one probe per query and page that matches its prefix.

    At depth 0 a single tree covers every vector, so only the first tree is probed.
    """
    page_count = F.pow(2, greatest(page_bits - col("depth"), lit(0))).cast("long")
    query_page = shiftright("label", LABEL_BITS - page_bits)
    first_page = query_page - query_page % page_count
    return (
        _explode_by_tree(queries)
        .filter(~col("depth").eqNullSafe(0) | (col("tree") == 0))
        .withColumn("page", explode(sequence(first_page, first_page + page_count - 1)))
    )


def _count_salt_buckets(
    df: DataFrame, output_column: str, rows_per_bucket: int
) -> DataFrame:
    return df.groupBy(*_PAGE_KEYS).agg(
        ceil(F.count("*") / rows_per_bucket).alias(output_column)
    )


def _search_pages(
    probes: DataFrame,
    index: DataFrame,
    index_salt_counts: DataFrame,
    forest: LSHForest,
    count: int,
    skip_own_id: bool,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Cogroup probes with index pages and search each group.

    To handle skew, an oversized side is salted and the other is replicated across its salt buckets.
    """
    salt_counts = checkpoint(
        index_salt_counts.join(
            _count_salt_buckets(probes, "probe_lanes", 2 * forest.page_rows), _PAGE_KEYS
        )
    )

    def group_by_salted_key(df: DataFrame, salt_column: str, replica_column: str):
        return (
            lookup_join(df, salt_counts, _PAGE_KEYS, "inner", spread_by=["id"])
            .withColumn(salt_column, pmod(xxhash64("id"), salt_column))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
            .groupBy(*_PAGE_KEYS, "lanes", "probe_lanes")
        )

    def search_group(group_probes: pa.Table, page: pa.Table) -> pa.Table:
        return search_page(group_probes, page, count, skip_own_id)

    return (
        group_by_salted_key(probes, "probe_lanes", "lanes")
        .cogroup(group_by_salted_key(index, "lanes", "probe_lanes"))
        .applyInArrow(search_group, "query_id long, id long, score double")
    )
