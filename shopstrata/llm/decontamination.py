"""Detect benchmark contamination in documents using only built-in Spark functions.

A short item barely affects a long document's MinHash, so documents are sketched per window of
shingles. The probability that a window's MinHash belongs to an item equals the fraction of the
window that the item covers. Items are partitioned by size, and each partition is searched with the
widest window its items are guaranteed to cover, so large items need few probes and small ones are
not missed. Candidate documents are then verified by exact shingle containment.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shopstrata.llm.columns import row_key, unique_column_name
from shopstrata.llm.steps import CheckpointFn, save_result, saved_steps
from shopstrata.operators.skew import lookup_join

# Broadcast the index if it has at most this many hashes (tens of megabytes).
BROADCAST_HASHES = 1_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find documents containing at least ``threshold`` of a benchmark item's distinct shingles.

    Texts are tokenized into lowercase runs of letters and digits, so spacing and punctuation do
    not mask a match. A contiguous occurrence of an item, verbatim or with words changed, is always
    found. An item whose shingles are scattered across the document is found with high probability.
    Pairs below the threshold are never reported.

    Null texts and texts shorter than one shingle never match. Rows are deduplicated, ids may be
    null or non-unique, other columns are ignored, and empty input produces an empty result.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text``.

    Returns:
        One row per matching document and item: the document id, ``item_id``, ``shared_shingles``,
        ``item_shingles`` and their ratio, ``containment``.
    """
    matches = _find_matches(
        documents, benchmark, shingle_words, threshold, id_column, text_column
    )
    return matches.select(
        col("key.id").alias(id_column),
        col("item.id").alias("item_id"),
        "shared_shingles",
        "item_shingles",
        (col("shared_shingles") / col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving all columns."""
    matches = _find_matches(
        documents, benchmark, shingle_words, threshold, id_column, text_column
    )
    join_key = unique_column_name(documents, "key")
    contaminated = matches.select(col("key").alias(join_key))
    keyed = documents.withColumn(join_key, row_key(id_column, text_column))
    return keyed.join(contaminated, join_key, "left_anti").drop(join_key)


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and up to 1"
        )
    texts = documents.select(
        row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )
    with saved_steps(documents.sparkSession) as checkpoint:
        index = checkpoint(_build_shingle_index(benchmark, shingle_words, threshold))
        candidates = checkpoint(
            _find_candidates(texts, index, shingle_words, checkpoint)
        )
        shingles = texts.join(candidates, "key", "left_semi").select(
            "key", inline(_shingles("text", shingle_words, _shingle_with_hash))
        )
        return save_result(_verify_candidates(shingles, index, checkpoint))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it inside a loop."""
    return transform(array(value), body)[0]


def _shingle_with_hash(*words: Column) -> Column:
    return struct(
        xxhash64(*words).alias("hash"), concat_ws(" ", *words).alias("shingle")
    )


def _window_starts(items: Column, width: int, step: int) -> Column:
    """Return the zero-based start index of each full window over an array."""
    last_start = F.size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start, lit(step))).otherwise(
        array()
    )


def _shingles(
    text: str, shingle_words: int, make_shingle: Callable[..., Column]
) -> Column:
    """Return a text's shingles in order, calling ``make_shingle`` on the words of each."""
    return _let(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0),
        lambda words: transform(
            _window_starts(words, shingle_words, 1),
            lambda start: make_shingle(
                *[words[start + offset] for offset in range(shingle_words)]
            ),
        ),
    )


def _build_shingle_index(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Index each item's distinct shingles with its minimum overlap (``needs``) and ``window`` size.

    Each changed word loses nearly ``shingle_words`` shingles, which bounds the number of gaps in a
    match and guarantees a contiguous run of known length. Any window size up to half that length
    has a full window inside the run.
    """
    numerator, denominator = (
        Fraction(str(threshold)).limit_denominator().as_integer_ratio()
    )
    size = F.size("shingles").cast("long")
    min_overlap = ceil(size * numerator / denominator)
    max_gaps = (
        floor((size - min_overlap) / (shingle_words - 1))
        if shingle_words > 1
        else min_overlap
    )
    min_run_length = ceil(min_overlap / (max_gaps + 1))
    window_size = F.pow(2, floor(log2((min_run_length + 1) / 2))).cast("int")
    return (
        benchmark.select(row_key("item_id", "text").alias("item"), "text")
        .distinct()
        .select(
            "item",
            array_distinct(_shingles("text", shingle_words, _shingle_with_hash)).alias(
                "shingles"
            ),
        )
        .select(
            "item",
            size.alias("item_shingles"),
            min_overlap.alias("needs"),
            window_size.alias("window"),
            inline("shingles"),
        )
    )


def _filter_by_index(
    probes: DataFrame, index: DataFrame, keys: list[str], checkpoint: CheckpointFn
) -> DataFrame:
    """Keep the probes found in the index, broadcasting a small index to avoid shuffling them."""
    index_keys = index.select(*keys).distinct()
    if index.count() <= BROADCAST_HASHES:
        return probes.join(broadcast(index_keys), keys, "left_semi")
    return lookup_join(checkpoint(probes), index_keys, keys, "left_semi")


def _find_candidates(
    texts: DataFrame, index: DataFrame, shingle_words: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the keys of documents where a window's MinHash matches an item of that window size."""
    # Window sizes are powers of two, so at most 31 rows are collected.
    window_sizes = sorted(
        row.window for row in index.select("window").distinct().collect()
    )
    if not window_sizes:
        return texts.select("key").limit(0)

    def compute_min_hashes(hashes: Column, size: int) -> Column:
        min_hashes = transform(
            _window_starts(hashes, size, size),
            lambda start: array_min(F.slice(hashes, start + 1, size)),
        )
        return struct(lit(size).alias("window"), min_hashes.alias("hash"))

    sketches = _let(
        _shingles("text", shingle_words, xxhash64),
        lambda hashes: array(
            *[compute_min_hashes(hashes, size) for size in window_sizes]
        ),
    )
    probes = texts.select("key", inline(sketches)).withColumn("hash", explode("hash"))
    return (
        _filter_by_index(probes, index, ["window", "hash"], checkpoint)
        .select("key")
        .distinct()
    )


def _verify_candidates(
    shingles: DataFrame, index: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Count shared shingles by exact text and keep the document-item pairs with enough overlap.

    Uses prefix filtering: a match must contain one of the item's rarest shingles, so only those
    generate pairs. This stops a common phrase from pairing a document with every benchmark item.
    """
    doc_shingles = checkpoint(
        _filter_by_index(shingles, index, ["hash"], checkpoint).drop("hash").distinct()
    )
    frequencies = index.groupBy("shingle").count()
    rarest_first = Window.partitionBy("item").orderBy("count", "shingle")
    prefixes = (
        lookup_join(index, frequencies, ["shingle"], "inner")
        .withColumn("rarer", row_number().over(rarest_first) - 1)
        .filter(col("rarer") <= col("item_shingles") - col("needs"))
        .select("shingle", "item")
    )
    pairs = checkpoint(
        lookup_join(doc_shingles, prefixes, ["shingle"], "inner")
        .drop("shingle")
        .distinct()
    )
    return (
        lookup_join(pairs, index, ["item"], "inner")
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_shingles", "needs")
        .agg(count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= col("needs"))
    )
