"""Main text extraction using maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word gets a positive score: the probability that words in its context are main content. Each
tag gets a negative score: the log probability that it appears within main content. A single pass
then finds the contiguous token range with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from shopstrata.llm.columns import as_text, map_texts
from shopstrata.llm.markup import (
    BOILERPLATE_KIND,
    BOILERPLATE_WORDS_KIND,
    INLINE_ELEMENTS,
    WORDS_KIND,
    ParsedPage,
    Token,
)

# Token kinds and contexts are hashed into a fixed number of buckets to bound the model size.
_NUM_BUCKETS = 1 << 18

# Prior content probabilities. Each prior has the weight of one labelled token.
_PROSE_ELEMENTS = frozenset(
    "blockquote br h1 h2 h3 h4 h5 h6 p pre".split()
) | INLINE_ELEMENTS - {"a", "img"}
_PRIORS = {WORDS_KIND: 0.9, BOILERPLATE_KIND: 0.2, BOILERPLATE_WORDS_KIND: 0.0001}
_PROSE_GUESS, _OTHER_GUESS = 0.9, 0.2


@dataclass(frozen=True, eq=False)
class MainTextModel:
    """Main text extractor based on per-bucket token counts outside and inside main content."""

    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        content_elements: Sequence[str] = ("article", "main"),
        *,
        html_column: str = "html",
    ) -> "MainTextModel":
        """Fit the model by counting tokens in labelled pages, ignoring unlabelled and null pages.

        A page is labelled if it contains one of ``content_elements``. The first matching name is
        used, and the element of that name with the most words is the main content. Many sites
        already use this markup, and pages can be labelled manually by wrapping their content. With
        no labelled pages, the priors still favour text and prose tags over links and layout tags.
        """
        bucket_counts = (
            pages.select(as_text(html_column).alias("html"))
            .mapInArrow(
                partial(_count_partition_features, content_elements),
                "bucket long, inside long, tokens long",
            )
            .groupBy("bucket", "inside")
            .sum("tokens")
            .toArrow()
        )
        buckets, inside, token_counts = (
            column.to_numpy() for column in bucket_counts.columns
        )
        counts = np.zeros((_NUM_BUCKETS, 2))
        counts[buckets, inside] = token_counts
        return cls(counts)

    def extract(self, html: Column | str) -> Column:
        """Extract the main text from a full HTML page of any length.

        The highest-scoring token range (the first, on ties) is expanded to block boundaries. Ads
        and other marked boilerplate within it are removed. Character references are decoded, and
        whitespace and block boundaries collapse to single spaces. Returns an empty string if the
        page is null or has no main text. The result is independent of other rows and columns.
        """
        broadcast_counts = SparkSession.active().sparkContext.broadcast(self.counts)

        def make_extractor() -> Callable[[str], str]:
            return partial(
                _extract_page_text,
                lru_cache(_NUM_BUCKETS)(
                    partial(_compute_weight, broadcast_counts.value)
                ),
            )

        return map_texts(as_text(html), "string", make_extractor)


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first contiguous range with the highest positive sum (Kadane's algorithm)."""
    best_range, best_total = range(0), 0.0
    start, total = 0, 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_range = range(start, position + 1)
            best_total = total
    return best_range


def _buckets(kind: str, setting: str) -> tuple[int, int]:
    """Return the hash buckets for a token kind alone and combined with its context."""
    return (
        crc32(kind.encode()) % _NUM_BUCKETS,
        crc32(f"{kind} in {setting}".encode()) % _NUM_BUCKETS,
    )


def _compute_weight(counts: np.ndarray, kind: str, setting: str) -> float:
    """Score one tag or word, smoothing rare contexts towards the token kind and then its prior."""
    is_prose = kind.removeprefix("/") in _PROSE_ELEMENTS
    probability = _PRIORS.get(kind, _PROSE_GUESS if is_prose else _OTHER_GUESS)
    for bucket in _buckets(kind, setting):
        outside, inside = counts[bucket].tolist()
        probability = (inside + probability) / (outside + inside + 1)
    return (
        probability
        if kind in (WORDS_KIND, BOILERPLATE_WORDS_KIND)
        else math.log(probability)
    )


def _token_size(token: Token) -> int:
    return 1 if token.words is None else token.words


def _extract_page_text(weight: Callable[[str, str], float], markup: str) -> str:
    tokens = ParsedPage(markup).tokens
    best_range = find_max_subarray(
        _token_size(token) * weight(token.kind, token.setting) for token in tokens
    )
    if not best_range:
        return ""
    start, stop = best_range.start, best_range.stop
    while start > 0 and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    return " ".join("".join(token.text for token in tokens[start:stop]).split())


def _find_content_range(
    page: ParsedPage, content_elements: Sequence[str]
) -> range | None:
    word_offsets = np.cumsum([0, *(token.words or 0 for token in page.tokens)])
    for target_name in content_elements:
        if ranges := [span for name, span in page.elements if name == target_name]:
            return max(
                ranges,
                key=lambda span: word_offsets[span.stop] - word_offsets[span.start],
            )
    return None


def _count_partition_features(
    content_elements: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature counts within a partition before the shuffle."""
    counts = np.zeros((_NUM_BUCKETS, 2), np.int64)
    for batch in batches:
        batch_counts = Counter()
        for markup in batch["html"]:
            page = ParsedPage(markup.as_py(), content_elements)
            if content_range := _find_content_range(page, content_elements):
                for position, token in enumerate(page.tokens):
                    batch_counts[
                        token.kind, token.setting, position in content_range
                    ] += _token_size(token)
        for (kind, setting, inside), token_count in batch_counts.items():
            counts[_buckets(kind, setting), int(inside)] += token_count
    bucket, inside = np.nonzero(counts)
    yield pa.record_batch(
        {"bucket": bucket, "inside": inside, "tokens": counts[bucket, inside]}
    )
