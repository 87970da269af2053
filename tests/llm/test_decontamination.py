"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from unittest import mock

from shopstrata.llm import decontamination
from shopstrata.llm.decontamination import drop_contaminated, find_benchmark_items
from shopstrata.llm.queries import benchmark_matches
from tests.llm.corpora import (
    assert_matches_reference_sql,
    replace_words,
    generate_text,
    table,
)

DOCUMENTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_edited_items_of_varying_length_match_brute_force_without_broadcast(
    spark, as_if_huge
):
    rng = random.Random(0)
    prefix = "which of the following is "
    items = [
        (size, prefix * (size % 2) + generate_text(size, size))
        for size in range(5, 120, 3)
    ]
    rows = []
    for i in range(400):
        size, item = rng.choice(items)
        edited_item = replace_words(item, rng.sample(range(size), rng.randrange(4)), i)
        rows.append((i, f"{generate_text(i % 23, i)} {edited_item} {prefix}"))
    with mock.patch.object(decontamination, "BROADCAST_HASHES", 0):
        matches_df = find_benchmark_items(
            table(spark, rows, DOCUMENTS), table(spark, items, ITEMS)
        )

    shingles_by_item = {item_id: shingles(item) for item_id, item in items}
    expected = [
        (doc_id, item_id, len(doc & item), len(item), len(doc & item) / len(item))
        for doc_id, doc in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item in shingles_by_item.items()
        if 5 * len(doc & item) >= 4 * len(item)
    ]
    assert 200 < len(expected) < 400
    assert sorted(matches_df.collect()) == expected


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    item = generate_text(14, "item")
    items = [
        (1, item),
        (1, item),
        (None, generate_text(9, "no id")),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (None, "x"),
        (4, item[:40]),
    ]
    contaminated = [
        (4, item.upper().replace(" ", ",\n")),
        (None, generate_text(9, "no id")),
        (5, f"{generate_text(60_000, 'long')} {item}"),
    ]
    documents_df = table(spark, clean + contaminated, DOCUMENTS, key=0, item_id=0)
    result_df = drop_contaminated(documents_df, table(spark, items, ITEMS, doc_id=0))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        [(*row, 0, 0) for row in clean], key=repr
    )


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, generate_text(20, 0))]
    for documents, items in [(rows, []), ([], rows)]:
        matches_df = find_benchmark_items(
            table(spark, documents, DOCUMENTS), table(spark, items, ITEMS)
        )
        assert matches_df.count() == 0


def test_corpus_contamination_matches_reference_sql(spark, medium_shop):
    assert_matches_reference_sql(spark, benchmark_matches, medium_shop)
