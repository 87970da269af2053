"""Tests for repeated passage removal against a brute-force reference implementation."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.columns import pack_texts
from shopstrata.llm.queries import repeated_passages
from shopstrata.llm.repeats import remove_repeated_passages
from shopstrata.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string"


def brute_force_remove_repeats(texts, length):
    """Yield the number of removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    passage_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if passage_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield sum(is_removed for is_removed, _ in groupby(removal_mask)), remaining


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_passages(
        table(spark, rows, DOCUMENTS_SCHEMA), length, **options
    ).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    assert Counter(
        (r.doc_id, len(r.removed), bytes(r.kept)) for r in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"aaaaaaa"])).map(b"".join),
        min_size=1,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    data, offsets = pack_texts(strings)
    order = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    assert [strings[i] for i in order] == sorted(strings)


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(80, "passage")
    long_text = generate_text(40_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, f"<{passage[:199]}>"),
        (6, f"[{passage[:199]}]"),
        (7, f"<{passage[250:450]}>"),
        (None, f"[{passage[250:450]}]"),
        (None, generate_text(50, "no id")),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "Echo " * 30_000),
        (11, generate_text(60, "twice")),
        (11, generate_text(60, "twice")),
        (11, generate_text(60, "same id")),
        (12, long_text),
        (13, long_text[65_000:66_000] + "é" * 90 + long_text[-300:]),
        (14, generate_text(40, "within") + " and " + generate_text(40, "within")),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length", [1, 14])
def test_detects_repeats_across_bucket_boundaries(spark, as_if_huge, length):
    rng = random.Random(length)
    noise = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(240)]
    rows = [
        (i, f"{noise[i]}{'abbbabaababbaab' * (i % 2)}{noise[-i]}") for i in range(120)
    ]
    assert_matches_brute_force(
        spark, [*rows, (120, "xyzzy")], length, bucket_bytes=40 * length
    )


def test_handles_conflicting_columns_and_drops_partial_utf8_characters(spark):
    rows = [(1, "x0123456789é"), (2, "y0123456789è")]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA, key=1, SPANS=2, start=3, kept=4)
    first_row = remove_repeated_passages(docs_df, 10).orderBy("doc_id").first()
    assert (first_row.key, first_row.SPANS, first_row.start) == (1, 2, 3)
    assert (first_row.removed, first_row.kept, first_row.kept_text) == (
        [(1, 12)],
        b"x\xa9",
        "x",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_corpus_report_matches_brute_force(spark, small_shop):
    documents = (
        pq.read_table(f"{small_shop}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    results = brute_force_remove_repeats(documents["text"], 200)
    sizes = [len(text.encode()) for text in documents["text"]]
    assert sorted(repeated_passages(spark, small_shop).collect()) == [
        (doc_id, size, size - len(remaining), span_count, sha256(remaining).hexdigest())
        for doc_id, size, (span_count, remaining) in zip(
            documents["doc_id"], sizes, results
        )
    ]
