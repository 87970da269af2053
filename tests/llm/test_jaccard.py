"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm import components, jaccard
from shopstrata.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from shopstrata.llm.parity_sketch import Sketcher
from shopstrata.llm.queries import near_duplicate_classes
from shopstrata.llm.steps import save_result
from tests.llm.corpora import (
    assert_matches_reference_sql,
    replace_words,
    generate_text,
    table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"


def brute_force_jaccard(rows, shingle_size, threshold):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, doc_label in zip(rows, sets, labels):
        member_ids = [
            member_id
            for (member_id, _), label in zip(rows, labels)
            if label == doc_label
        ]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def assert_matches_brute_force(spark, rows, **options):
    documents_df = table(
        spark, rows, DOCUMENTS_SCHEMA, digest=0, component_id=0, node=0
    )
    actual = cluster_near_duplicates(documents_df, 4, 0.85, **options).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_jaccard(rows, 4, Fraction(85, 100))
    )
    return actual


@settings(deadline=None, database=None)
@given(st.integers(1, 900), st.integers(0, 80), st.integers(0, 80))
def test_sketches_bound_set_difference_and_similar_sets_share_a_block(
    n_shared, n_left_only, n_right_only
):
    sketcher = Sketcher(1, Fraction(85, 100))
    left, right = (
        sketcher.shingles(" ".join(map(str, numbers)).encode())
        for numbers in (range(-n_left_only, n_shared), range(n_shared + n_right_only))
    )
    band = sketcher.bands(min(len(left), len(right)))[-1]
    difference = n_left_only + n_right_only
    hamming_distance = np.bitwise_count(
        sketcher.sketch(left, band) ^ sketcher.sketch(right, band)
    ).sum()
    key_differs = sketcher.block_keys(left, band) != sketcher.block_keys(right, band)
    assert hamming_distance <= difference and key_differs.sum() <= difference
    if 100 * n_shared >= 85 * (n_shared + difference):
        for size in (len(left), len(right)):
            assert band in sketcher.bands(size)
            assert difference <= sketcher.allowance(size, band) < len(key_differs)


def test_clusters_edge_case_documents_and_pairs_at_threshold(spark):
    base_words = generate_text(103, "base").split()
    long_text = generate_text(30_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\x0bWORDS"),
        (6, "two\xa0words"),
        (7, "École"),
        (8, "école"),
        (9, " ".join(base_words)),
        (10, " ".join(base_words[:88])),
        (11, " ".join(base_words[16:])),
        (None, generate_text(30, "no id")),
        (12, generate_text(30, "no id")),
        (None, generate_text(30, "alone")),
        (13, generate_text(30, "twice")),
        (13, generate_text(30, "twice")),
        (13, generate_text(30, "same id")),
        (14, long_text),
        (15, replace_words(long_text, list(range(0, 30_000, 60)), "long")),
        (16, "echo " * 5000),
        (17, "echo " * 4),
    ]
    component_by_doc = {
        row.doc_id: row.component_id for row in assert_matches_brute_force(spark, rows)
    }
    assert [component_by_doc[i] for i in (2, 5, 8, 10, 11, 15, 17)] == [
        2,
        4,
        8,
        9,
        11,
        14,
        16,
    ]


def test_finds_all_matches_among_many_texts_near_threshold(spark, as_if_huge):
    rng = random.Random(0)
    base_text = generate_text(120, "crowd")
    variants = [
        replace_words(base_text, rng.sample(range(120), 2), seed) for seed in range(90)
    ]
    near_duplicates = [
        replace_words(text, [rng.randrange(120)], "twin") for text in variants[:30]
    ]
    rows = list(enumerate(variants + near_duplicates + [variants[0]] * 60))
    with mock.patch.object(components, "BRIDGES_PER_TASK", 0):
        actual = assert_matches_brute_force(spark, rows, lane_texts=2)
    assert 10 < len({row.component_id for row in actual}) < 90


def test_skips_pairwise_comparison_of_variants_matching_only_their_template(spark):
    template = generate_text(120, "template")
    rows = list(
        enumerate(
            [template, *(f"{template} {generate_text(15, n)}" for n in range(400))]
        )
    )
    original_links, input_counts = jaccard._links, []

    def spy_links(tiles_df, *args):
        input_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    with mock.patch.object(jaccard, "_links", spy_links):
        actual = assert_matches_brute_force(spark, rows, lane_texts=1)
    assert {row.component_id for row in actual} == {0}
    assert len(input_counts) == 2 and max(input_counts) < 8 * len(rows)


def test_merges_long_cluster_chain_into_one_component(spark):
    nodes = random.Random(0).sample(range(500), 500)
    rows = [
        (node, min(pair)) for pair in [*pairwise(nodes), (700, 600)] for node in pair
    ]
    merged_df = components.merge_classes(
        table(spark, rows, "node long, head long"), save_result
    )
    assert dict(merged_df.collect()) == dict.fromkeys(nodes, 0) | {600: 600, 700: 600}


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(200, "kept")
    rows = [
        (3, text),
        (2, replace_words(text, [5], 0)),
        (2, replace_words(text, [5], 0)),
        (None, text),
    ]
    rows += [(2, generate_text(20, "same id")), (4, None), (5, None)]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, DOCUMENTS_SCHEMA, key="k", digest="d")
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "k", "d") for row in [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_corpus_clusters_match_reference_sql(spark, medium_shop):
    assert_matches_reference_sql(spark, near_duplicate_classes, medium_shop)
