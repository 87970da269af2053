"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Matches are reported as clusters rather than pairs, so a group of near duplicates needs a linear
rather than quadratic number of comparisons. No match between two clusters is missed:

1. Count the blocks of all sketches. A text with more unique blocks than its allowance (the number
   of blocks in which a match may differ) has no match, which prunes most of a corpus. Exact
   duplicates count as one text.
2. Apply prefix filtering: each remaining text uses its ``allowance + 1`` rarest blocks as blocking
   keys. Matching texts share a blocking key and are grouped in that key's neighbourhood.
3. Split each neighbourhood into buckets and compare adjacent ones. A pair of buckets is a tile.
4. Where a block's texts still span several clusters, compare them tile by tile. Only comparisons
   within the neighbourhood's largest precluster are skipped. A precluster holds either texts of one
   cluster, or the texts that have too many unique shingles to match each other.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from shopstrata.llm.columns import (
    to_utf8_bytes,
    map_texts,
    iter_batch_slices,
    unique_column_name,
)
from shopstrata.llm.components import merge_classes
from shopstrata.llm.parity_sketch import Sketcher
from shopstrata.llm.steps import CheckpointFn, save_result, saved_steps
from shopstrata.operators.skew import lookup_join

_NEIGHBOURHOOD_KEYS = ["band", "neighbourhood"]
# A text occupies one bucket slot, plus one more per this many bytes.
_BYTES_PER_SLOT = 16 << 10
_MAX_ALL_PAIRS_BUCKETS = 3
# The last step compares buckets pairwise, so fewer, larger buckets shuffle less text.
_LARGE_BUCKET_FACTOR = 8
# Sentinel precluster id. Component ids are never negative, so it cannot collide with one.
_ISOLATED = -1


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lane_texts: int = 64,
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar shingle sets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle forms a single shingle. A null or blank text has no shingles and never matches.
    ``threshold`` is inclusive. Shingles are compared by 64-bit hash. Ids may be null or non-unique,
    other columns are ignored, and empty input produces an empty result.

    Args:
        lane_texts: Approximate number of texts per comparison bucket. Does not affect the result.

    Returns:
        One row per input row: its id, ``n_shingles``, the smallest non-null id in its cluster as
        ``component_id``, and the cluster's row count as ``component_size``.
    """
    sketcher = Sketcher(shingle_words, Fraction(str(threshold)).limit_denominator())
    return _assign_clusters(
        documents, id_column, text_column, sketcher, lane_texts
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lane_texts: int = 64,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Exact duplicates collapse to one row. Rows without words are deduplicated only on id and text.
    """
    sketcher = Sketcher(shingle_words, Fraction(str(threshold)).limit_denominator())
    join_key = unique_column_name(documents, "key")
    duplicate_keys = (
        _assign_clusters(documents, id_column, text_column, sketcher, lane_texts)
        .filter(struct("id", "digest") != col("first"))
        .select(struct("id", "digest").alias(join_key))
    )
    key_expr = struct(col(id_column).alias("id"), _digest(to_utf8_bytes(text_column)))
    deduplicated = documents.withColumn(join_key, key_expr).dropDuplicates([join_key])
    return deduplicated.join(duplicate_keys, join_key, "left_anti").drop(join_key)


def _digest(text: Column | str) -> Column:
    return substring(sha2(text, 256), 1, 32).alias("digest")


def _assign_clusters(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    sketcher: Sketcher,
    lane_texts: int,
) -> DataFrame:
    """Return each row's ``id`` and ``digest``, with its cluster representative's as ``first``."""
    texts = documents.select(
        col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    metadata_expr = map_texts(
        col("text"),
        "n_shingles long, sketches array<struct<sketch: long, band: long, allowance: long>>",
        lambda: partial(_compute_sketch_metadata, sketcher),
    )
    with saved_steps(documents.sparkSession) as checkpoint:
        metadata = checkpoint(
            texts.select("id", _digest("text"), metadata_expr.alias("outline")).select(
                "id", "digest", "outline.*"
            )
        )
        candidates = _find_candidates(texts, metadata, sketcher, checkpoint)
        components = _find_components(candidates, sketcher, lane_texts, checkpoint)

        matched = candidates.join(components, "node").select("digest", "component")
        cluster_key = struct(
            "component",
            when(col("component").isNull(), col("digest")).alias("text"),
            when(col("n_shingles") == 0, col("id")).alias("blank"),
        )
        members = checkpoint(
            lookup_join(metadata.drop("sketches"), matched, ["digest"]).select(
                "id", "digest", "n_shingles", cluster_key.alias("class")
            )
        )
        nulls_last = struct(col("id").isNull(), "id", "digest")
        representatives = members.groupBy("class").agg(
            min_by(struct("id", "digest"), nulls_last).alias("first"),
            count("*").alias("component_size"),
        )
        return save_result(
            lookup_join(members, representatives, ["class"], "inner").drop("class")
        )


def _sketch_id(text: bytes, band: int) -> int:
    return xxh3_64_intdigest(text, seed=band) - (1 << 63)


def _compute_sketch_metadata(
    sketcher: Sketcher, text: bytes
) -> tuple[int, list[tuple[int, int, int]]]:
    size = len(sketcher.shingles(text))
    bands = sketcher.bands(size)
    return size, [
        (_sketch_id(text, band), band, sketcher.allowance(size, band)) for band in bands
    ]


def _compute_sketches(sketcher: Sketcher, text: bytes) -> list[tuple[int, np.ndarray]]:
    shingles = sketcher.shingles(text)
    bands = sketcher.bands(len(shingles))
    return [
        (_sketch_id(text, band), sketcher.block_keys(shingles, band)) for band in bands
    ]


def _find_candidates(
    texts: DataFrame, metadata: DataFrame, sketcher: Sketcher, checkpoint: CheckpointFn
) -> DataFrame:
    """Return distinct texts that may have a match, with a ``node`` id and candidate ``bands``."""
    sketches = map_texts(
        col("text"),
        "array<struct<sketch: long, blocks: array<long>>>",
        lambda: partial(_compute_sketches, sketcher),
    )
    unique_block_counts = (
        texts.select(inline_outer(sketches))
        .select("sketch", explode("blocks").alias("block"))
        .groupBy("block")
        .agg(F.min("sketch").alias("sketch"), F.max("sketch").alias("last_sketch"))
        .filter(col("sketch") == col("last_sketch"))
        .groupBy("sketch")
        .agg(count("*").alias("unshared"))
    )
    candidate_bands = checkpoint(
        metadata.select("digest", inline("sketches"))
        .distinct()
        .join(unique_block_counts, "sketch", "left")
        .filter(coalesce("unshared", lit(0)) <= col("allowance"))
        .groupBy("digest")
        .agg(collect_list("band").alias("bands"))
    )
    return checkpoint(
        texts.select(_digest("text"), "text")
        .dropDuplicates(["digest"])
        .join(candidate_bands, "digest")
        .withColumn("node", monotonically_increasing_id())
    )


def _iter_candidate_blocks(
    sketcher: Sketcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            rows = []
            for candidate in batch[batch_slice].to_pylist():
                shingles = sketcher.shingles(candidate["text"])
                rows += [
                    {
                        "node": candidate["node"],
                        "band": band,
                        "allowance": sketcher.allowance(len(shingles), band),
                        "places": 1 + len(candidate["text"]) // _BYTES_PER_SLOT,
                        "least_shingle": int(shingles[0]) >> 1,
                        "block": sketcher.block_keys(shingles, band),
                    }
                    for band in candidate["bands"]
                ]
            yield pa.RecordBatch.from_pylist(rows)


def _select_blocking_keys(
    suspects: DataFrame, sketcher: Sketcher, checkpoint: CheckpointFn
) -> DataFrame:
    """Select each text's rarest blocks, keeping only those shared with another text.

    Near duplicates share dozens of blocks and should not be compared once per block. A block's
    neighbourhood id is therefore the minimum shingle hash of one of its texts, which near
    duplicates tend to share. Any id would be correct, since all texts in a block get the same one.
    """
    schema = "node long, band long, allowance long, places long, least_shingle long"
    blocks = checkpoint(
        suspects.mapInArrow(
            partial(_iter_candidate_blocks, sketcher), f"{schema}, block array<long>"
        )
    ).withColumn("block", explode("block"))
    block_stats = blocks.groupBy("block").agg(
        count("*").alias("holders"), F.max("least_shingle").alias("neighbourhood")
    )
    rarest_first = Window.partitionBy("node", "band").orderBy("holders", "block")
    return checkpoint(
        lookup_join(blocks.drop("least_shingle"), block_stats, ["block"], "inner")
        .withColumn("rarer_blocks", row_number().over(rarest_first) - 1)
        .filter((col("rarer_blocks") <= col("allowance")) & (col("holders") > 1))
        .select(*_NEIGHBOURHOOD_KEYS, "block", "node", "places")
    )


def _find_components(
    suspects: DataFrame, sketcher: Sketcher, lane_texts: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a match."""
    blocking_keys = _select_blocking_keys(suspects, sketcher, checkpoint)
    members = checkpoint(blocking_keys.drop("block").distinct())
    sizes = checkpoint(
        members.groupBy(*_NEIGHBOURHOOD_KEYS)
        .agg(
            _bucket_count(col("places"), lane_texts).alias("lanes"),
            count("*").alias("texts"),
        )
        .filter(col("texts") > 1)
    )
    components = merge_classes(
        _links(_assign_adjacent_tiles(members, sizes), suspects, sketcher), checkpoint
    )
    large_neighbourhoods = sizes.filter(col("lanes") > _MAX_ALL_PAIRS_BUCKETS)
    if large_neighbourhoods.isEmpty():
        return components

    components = checkpoint(components)
    unresolved = _find_unresolved_texts(
        blocking_keys, large_neighbourhoods, components, checkpoint
    )
    if unresolved.isEmpty():
        return components
    preclusters = checkpoint(_with_preclusters(unresolved, suspects, sketcher))
    tiles = _assign_remaining_tiles(
        preclusters, lane_texts * _LARGE_BUCKET_FACTOR, checkpoint
    )
    merged = merge_classes(_links(tiles, suspects, sketcher), checkpoint).toDF(
        "component", "merged"
    )
    assignments = components.unionByName(
        unresolved.select("node", "component")
    ).distinct()
    return lookup_join(assignments, merged, ["component"], profile=components).select(
        "node", coalesce("merged", "component").alias("component")
    )


def _bucket_count(places: Column, lane_texts: int) -> Column:
    return ceil(coalesce(F.sum(places), lit(0)) / lane_texts)


def _tile_key(bucket: Column, other: Column) -> Column:
    return struct(least(bucket, other).alias("a"), greatest(bucket, other).alias("b"))


def _assign_adjacent_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign each text to the tiles pairing its bucket with the adjacent ones, wrapping around."""
    bucket = pmod(xxhash64("node", "neighbourhood"), "lanes")
    tiles = [_tile_key(bucket, pmod(bucket + offset, "lanes")) for offset in (-1, 1)]
    return lookup_join(members, sizes, _NEIGHBOURHOOD_KEYS, "inner").select(
        *_NEIGHBOURHOOD_KEYS,
        "node",
        col("node").alias("component"),
        explode(array_distinct(array(*tiles))).alias("tile"),
    )


def _find_unresolved_texts(
    blocking_keys: DataFrame,
    large_neighbourhoods: DataFrame,
    components: DataFrame,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return texts in large neighbourhoods that share a blocking key with another component."""
    filtered_keys = lookup_join(
        blocking_keys, large_neighbourhoods, _NEIGHBOURHOOD_KEYS, "left_semi"
    )
    labelled = checkpoint(
        filtered_keys.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    mixed_blocks = (
        labelled.groupBy("block")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return checkpoint(
        lookup_join(labelled, mixed_blocks, ["block"], "left_semi")
        .drop("block")
        .distinct()
    )


def _compute_shingle_set(sketcher: Sketcher, text: bytes) -> tuple[int, np.ndarray]:
    shingles = sketcher.shingles(text)
    return len(shingles), shingles.view(np.int64)


def _with_preclusters(
    members: DataFrame, suspects: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Add each text's precluster (``crowd``), within which no comparison can merge components.

    Two texts differ by at least the shingles unique to each. They cannot match if, for both, twice
    the unique count exceeds the allowed difference, as with pages generated from one template.
    Such isolated texts form one precluster, and each component's remaining texts form another.
    """
    numerator, denominator = sketcher.threshold.as_integer_ratio()
    shingle_set = map_texts(
        col("text"),
        "size long, shingles array<long>",
        lambda: partial(_compute_shingle_set, sketcher),
    )
    n_unique = col("count")
    isolated = (
        suspects.join(members, "node", "left_semi")
        .select("node", shingle_set.alias("set"))
        .select("node", "set.*")
        .select("node", "size", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(col("texts") == 1)
        .groupBy("node", "size")
        .count()
        .filter(
            2 * n_unique * numerator
            > (col("size") - n_unique) * (denominator - numerator)
        )
        .select("node", lit(_ISOLATED).alias("crowd"))
    )
    return members.join(isolated, "node", "left").withColumn(
        "crowd", coalesce("crowd", "component")
    )


def _assign_remaining_tiles(
    members: DataFrame, lane_texts: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Assign tiles that pair texts outside a neighbourhood's largest precluster with all others."""
    largest_preclusters = (
        members.groupBy(*_NEIGHBOURHOOD_KEYS, "crowd")
        .count()
        .groupBy(*_NEIGHBOURHOOD_KEYS)
        .agg(max_by("crowd", struct("count", "crowd")).alias("main"))
    )
    members = checkpoint(
        lookup_join(members, largest_preclusters, _NEIGHBOURHOOD_KEYS, "inner")
    )
    is_outside = col("crowd") != col("main")
    bucket_counts = members.groupBy(*_NEIGHBOURHOOD_KEYS).agg(
        _bucket_count(when(is_outside, col("places")), lane_texts).alias("outer"),
        _bucket_count(when(~is_outside, col("places")), lane_texts).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    bucket = when(is_outside, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_buckets = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return lookup_join(members, bucket_counts, _NEIGHBOURHOOD_KEYS, "inner").withColumn(
        "tile",
        explode(transform(paired_buckets, lambda other: _tile_key(bucket, other))),
    )


def _links(tiles: DataFrame, suspects: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Verify matches in each tile and map the merged components (``node``) to a common ``head``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = sketcher.linked_classes(
            tile["text"].to_pylist(), old_labels, tile["band"][0].as_py()
        )
        is_merged = np.isin(new_labels, new_labels[new_labels != old_labels])
        node, head = np.unique([old_labels[is_merged], new_labels[is_merged]], axis=1)
        return pa.table({"node": node, "head": head})

    return (
        tiles.join(suspects, "node")
        .select(*_NEIGHBOURHOOD_KEYS, "tile", "component", "text")
        .groupBy(*_NEIGHBOURHOOD_KEYS, "tile")
        .applyInArrow(link_tile, "node long, head long")
    )
