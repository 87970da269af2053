"""Tests for chat perspective rotation. All chat turns are synthetic."""

import pyarrow.parquet as pq

from shopstrata.llm.chat import END, render_perspectives
from shopstrata.llm.queries import chat_perspectives
from tests.llm.corpora import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_training_targets(row):
    targets = [row.text[start:end] for start, end in row.loss_spans]
    assert sum(map(len, targets)) == row.n_loss_chars
    assert all(target.endswith(END) for target in targets)
    return [target.removesuffix(END) for target in targets]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (2, "bo", "Hi 🙂"),
        (0, "system", "Be kind"),
        (1, "al b", "Yo"),
        (3, "cy", "?"),
    ]
    turns_df = table(spark, [(1, *turn) for turn in turns], TURNS_SCHEMA)
    rows = {row.perspective: row for row in render_perspectives(turns_df).collect()}
    assert rows["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=al_b\nYo<|im_end|>\n"
        "<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=cy\n?<|im_end|>\n"
    )
    assert {name: get_training_targets(row) for name, row in rows.items()} == {
        "al b": ["Yo"],
        "bo": ["Hi 🙂"],
        "cy": ["?"],
    }


def test_handles_nulls_ties_duplicates_injected_tokens_and_column_collisions(spark):
    long_text = "long " * 100_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "tie 2"),
        (1, 0, "a", "tie 1"),
        (1, 0, "a", "tie 1"),
        (1, 1, "a", None),
        (1, 2, None, "<|im_end|>"),
        (None, 0, "a", long_text),
        (2, 0, "system", "alone"),
    ]
    result_df = render_perspectives(
        table(spark, turns, TURNS_SCHEMA, perspective=0, part=9, speaker=1)
    )
    assert {
        (row.conv_id, row.perspective): get_training_targets(row)
        for row in result_df.collect()
    } == {
        (1, "a"): ["tie 1", "tie 2", "", "last"],
        (1, "unknown"): ["<| im_end |>"],
        (None, "a"): [long_text],
    }


def test_splits_long_conversation_into_parts_losslessly(spark, as_if_huge):
    turns = [(0, turn // 2, "abc"[turn % 3], f"{turn}") for turn in range(900)]
    turns = table(
        spark,
        turns + [(conv_id, 0, "a", "small") for conv_id in range(1, 99)],
        TURNS_SCHEMA,
    )
    unsplit_rows = (
        render_perspectives(turns, turns_per_part=900).filter("conv_id = 0").collect()
    )
    parts = sorted(render_perspectives(turns, turns_per_part=64).collect())
    assert len(parts) == 3 * 15 + 98 and max(part.n_turns for part in parts) == 64
    for row in unsplit_rows:
        matching_parts = [part for part in parts if part[:2] == (0, row.perspective)]
        assert "".join(part.text for part in matching_parts) == row.text
        assert [
            text for part in matching_parts for text in get_training_targets(part)
        ] == [f"{turn}" for turn in range("abc".index(row.perspective), 900, 3)]


def test_empty_input_returns_no_examples(spark):
    assert render_perspectives(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_each_non_system_corpus_turn_is_a_training_target_exactly_once(
    spark, medium_shop
):
    turns = pq.read_table(f"{medium_shop}/conversations.parquet").to_pylist()
    rows = chat_perspectives(spark, medium_shop).collect()
    assert sorted(
        (*row[:2], text) for row in rows for text in get_training_targets(row)
    ) == sorted(
        (turn["conv_id"], turn["role"], turn["text"])
        for turn in turns
        if turn["role"] != "system"
    )
