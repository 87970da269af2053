"""Exact substring deduplication using a distributed suffix array.

Sorting every suffix would shuffle hundreds of times the corpus size. Instead, each passage gets a
content-defined anchor, so identical passages are anchored at the same relative offset, and only
the suffixes starting at anchors are sorted. The result is exact:

1. Anchors whose leading bytes have a unique hash are filtered out.
2. The remaining suffixes are range-partitioned into equal-sized buckets. A sampled boundary can
   fall between identical suffixes, so a very frequent passage is spread over many buckets.
3. Each bucket is sorted with multikey quicksort, and duplicates are found from the longest common
   prefixes (LCP) of adjacent suffixes.
4. Passages at each bucket's two boundaries are compared with those of the other buckets.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from shopstrata.llm.columns import (
    to_utf8_bytes,
    pack_texts,
    row_key,
    iter_batch_slices,
    unique_column_name,
)
from shopstrata.llm.steps import CheckpointFn, save_result, saved_steps
from shopstrata.llm.suffix_sort import find_anchored_segments, match_bucket
from shopstrata.operators.skew import lookup_join

# Passages per chunk during anchor selection, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 16

_REMOVAL_RESULT_SCHEMA = (
    "removed array<struct<start: int, end: int>>, kept binary, kept_text string"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every byte covered by a passage of ``min_bytes`` that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Passages
    never cross document boundaries. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. Each row is a separate document, so duplicate rows count as repeats;
    IDs may be null or duplicated. Empty input produces an empty result.

    Args:
        bucket_bytes: Approximate bytes of text sorted per task. Does not affect the result.

    Returns:
        All input rows, with these columns added or replaced: ``removed``, the merged spans that
        were removed, as ``start`` and ``end`` byte offsets; ``kept``, the remaining bytes; and
        ``kept_text``, those bytes decoded as UTF-8 with any partial characters dropped.
    """
    if min_bytes < 1:
        raise ValueError("A passage has at least one byte")
    key_column = unique_column_name(documents, "key")
    spans_column = unique_column_name(documents, "spans")
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    texts = keyed.select(
        col(key_column).alias("key"), to_utf8_bytes(text_column).alias("text")
    )
    with saved_steps(documents.sparkSession) as checkpoint:
        repeated_spans = _find_repeated_spans(
            texts, min_bytes, bucket_bytes, checkpoint
        )
        document_spans = save_result(
            repeated_spans.groupBy("key")
            .agg(collect_set(struct("start", "end")))
            .toDF(key_column, spans_column)
        )

    removal_result = arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        when(col(spans_column).isNotNull(), to_utf8_bytes(text_column)), spans_column
    )
    return (
        keyed.join(document_spans, key_column, "left")
        .withColumns(
            {
                "removed": removal_result["removed"],
                "kept": coalesce(removal_result["kept"], to_utf8_bytes(text_column)),
                "kept_text": coalesce(
                    removal_result["kept_text"], text_column, lit("")
                ),
            }
        )
        .drop(key_column, spans_column)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that cover exactly the repeated passages."""
    span_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start int, end int"
    )
    anchors = checkpoint(
        texts.mapInArrow(
            partial(_iter_anchors, length=length),
            f"{span_schema}, lead int, fingerprint long",
        )
    )
    confirmed = anchors.filter(col("fingerprint").isNull())
    candidates = anchors.filter(col("fingerprint").isNotNull())

    duplicate_fingerprints = (
        candidates.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    candidate_spans = (
        lookup_join(candidates, duplicate_fingerprints, ["fingerprint"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("start", "end", "lead")).alias("wanted"))
    )
    segments = checkpoint(
        texts.join(candidate_spans, "key")
        .mapInArrow(_extract_segments, f"{span_schema}, lead int, stretch binary")
        .withColumn("tiebreak", monotonically_increasing_id())
    )

    # On average, a segment is a third longer than a passage.
    num_buckets = 1 + segments.count() * length * 4 // 3 // bucket_bytes
    suffix = substring("stretch", col("lead") + 1, lit(length))
    matches = checkpoint(
        segments.repartitionByRange(num_buckets, suffix, "tiebreak").mapInArrow(
            partial(_iter_bucket_matches, length=length),
            f"{span_schema}, edge_passage binary",
        )
    )
    within_buckets = matches.filter(col("edge_passage").isNull())
    across_buckets = (
        matches.filter(col("edge_passage").isNotNull())
        .withColumn("buckets", count("*").over(Window.partitionBy("edge_passage")))
        .filter(col("buckets") > 1)
    )
    columns = ["key", "start", "end"]
    return (
        confirmed[columns].union(within_buckets[columns]).union(across_buckets[columns])
    )


def _iter_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per anchored segment, plus null-fingerprint rows for confirmed duplicates."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            data, offsets = pack_texts(batch["text"][batch_slice].to_pylist())
            chunks = [
                _find_chunk_anchors(
                    data[pos : pos + _CHUNK_SIZE + length - 1], offsets - pos, length
                )
                for pos in range(0, len(data) - length + 1, _CHUNK_SIZE)
            ]
            if chunks:
                text_idx, start, end, anchor_offset, fingerprint = np.concatenate(
                    chunks
                ).T
                yield pa.record_batch(
                    {
                        "key": batch["key"][batch_slice].take(text_idx),
                        "start": start.astype(np.int32),
                        "end": end.astype(np.int32),
                        "lead": anchor_offset.astype(np.int32),
                        "fingerprint": pa.array(fingerprint, mask=anchor_offset < 0),
                    }
                )


def _find_chunk_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return (text index, start, end, lead, fingerprint) rows for one chunk.

    ``lead`` is the anchor's offset within its segment, or -1 for a confirmed duplicate span. Only
    the first of a set of identical segments is emitted as a candidate. Otherwise, a word repeated
    a thousand times would shuffle a thousand suffixes.
    """
    segments = find_anchored_segments(
        data, offsets[(offsets > 0) & (offsets < len(data))], length
    )
    text_idx = np.searchsorted(offsets, segments.start, side="right") - 1
    start = segments.start - offsets[text_idx]
    end = segments.end - offsets[text_idx]
    rows = np.column_stack(
        [text_idx, start, end, segments.anchor - segments.start, segments.fingerprint]
    )

    _, inverse, counts = np.unique(
        segments.fingerprint, return_inverse=True, return_counts=True
    )
    match_idx = np.flatnonzero(counts[inverse] > 1)
    chunk, first_seen = data.tobytes(), {}
    first_idx = np.arange(len(rows))
    first_idx[match_idx] = [
        first_seen.setdefault(chunk[begin:stop], idx)
        for idx, begin, stop in zip(
            match_idx.tolist(),
            segments.start[match_idx].tolist(),
            segments.end[match_idx].tolist(),
        )
    ]
    spans = defaultdict(list)
    for idx, *span in rows[np.bincount(first_idx)[first_idx] > 1, :3].tolist():
        spans[idx].append(span)
    confirmed = [
        (idx, *merged_span, -1, 0)
        for idx in spans
        for merged_span in _merge_spans(spans[idx])
    ]
    candidates = rows[first_idx == np.arange(len(rows))]
    return np.concatenate([candidates, np.array(confirmed, np.int64).reshape(-1, 5)])


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per candidate segment, including its bytes."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            texts, candidate_spans = (
                batch["text"][batch_slice].to_pylist(),
                batch["wanted"][batch_slice],
            )
            text_idx = np.repeat(np.arange(len(texts)), candidate_spans.value_lengths())
            start, end, anchor_offset = candidate_spans.flatten().flatten()
            locations = zip(text_idx.tolist(), start.to_pylist(), end.to_pylist())
            segments = pa.array(
                [texts[idx][a:b] for idx, a, b in locations], pa.binary()
            )
            key = batch["key"][batch_slice].take(text_idx)
            yield pa.record_batch(
                {
                    "key": key,
                    "start": start,
                    "end": end,
                    "lead": anchor_offset,
                    "stretch": segments,
                }
            )


def _iter_bucket_matches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, then its boundary passages with their bytes."""
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    data, offsets = pack_texts(bucket["stretch"].to_pylist())
    matches = match_bucket(
        data, offsets, offsets[:-1] + bucket["lead"].to_numpy(), length
    )

    def to_document_spans(
        starts: np.ndarray, ends: np.ndarray, passages: list
    ) -> pa.RecordBatch:
        row_idx = np.searchsorted(offsets, starts, side="right") - 1
        shift = bucket["start"].to_numpy()[row_idx] - offsets[row_idx]
        return pa.record_batch(
            {
                "key": bucket["key"].take(row_idx),
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "edge_passage": pa.array(passages, pa.binary()),
            }
        )

    yield to_document_spans(
        matches.span_starts, matches.span_ends, [None] * len(matches.span_starts)
    )
    for starts in np.array_split(
        matches.edge_starts, 1 + len(matches.edge_starts) // _CHUNK_SIZE
    ):
        passages = [data[start : start + length].tobytes() for start in starts]
        yield to_document_spans(starts, starts + length, passages)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed, kept = [], []
    for text, text_spans in zip(texts, spans):
        merged = _merge_spans(
            (span["start"], span["end"]) for span in text_spans.as_py() or ()
        )
        gaps = zip(
            [0, *(end for _, end in merged)], [*(start for start, _ in merged), None]
        )
        text_bytes = text.as_py()
        removed.append(merged)
        kept.append(
            b"".join(text_bytes[start:end] for start, end in gaps) if merged else None
        )
    decoded = (None if text is None else text.decode(errors="ignore") for text in kept)
    return pa.StructArray.from_arrays(
        [
            pa.array(removed, _SPANS_TYPE),
            pa.array(kept, pa.binary()),
            pa.array(decoded, pa.string()),
        ],
        ["removed", "kept", "kept_text"],
    )
