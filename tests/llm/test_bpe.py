"""Tests for the backtracking BPE encoder, using tiktoken's merge-based encoder as the reference."""

import os
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.bpe import SPLIT_PATTERN, BytePairCodec, Encoder
from shopstrata.llm.corpus import VOCABULARY_FILE, load_codec
from shopstrata.llm.queries import token_round_trip
from tests.llm.corpora import generate_text, table


def build_reference_encoder(codec):
    return tiktoken.Encoding(
        "merging", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    codec = BytePairCodec.from_file(Path(os.environ["TOKENIZER_DIR"], request.param))
    return Encoder(codec.ranks).encode, build_reference_encoder(codec)


REPEATED_CHAR_STRATEGY = st.lists(
    st.tuples(st.sampled_from("aeinst0 .-=\n'é語🙂\x1c"), st.integers(1, 70))
).map(lambda runs: "".join(char * count for char, count in runs))


@settings(deadline=None, database=None, max_examples=400)
@given(st.one_of(st.text(), st.text("aeinrst", min_size=20), REPEATED_CHAR_STRATEGY))
def test_token_ids_match_reference(encoders, text):
    encode, reference_encode = encoders
    assert encode(text).tolist() == reference_encode(text)


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_reference_for_every_code_point(encoders, plane):
    encode, reference_encode = encoders
    code_points = (
        code
        for code in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code < 0xE000
    )
    # After a letter or digit the apostrophe starts a contraction; after a symbol it does not.
    text = "".join(f"{chr(code)}'s " for code in code_points)
    assert np.array_equal(encode(text), reference_encode(text))


@pytest.mark.parametrize(
    "unit", ["-", "a", "ab", generate_text(99, 0).replace(" ", "")], ids=range(4)
)
def test_very_long_pretoken_matches_reference(encoders, unit):
    encode, reference_encode = encoders
    text = unit * (20_001 // len(unit))
    assert encode(text).tolist() == reference_encode(text)


def test_edge_case_rows_round_trip(spark):
    codec = load_codec()
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "<|endoftext|>\0",
        generate_text(200_000, "long", "ab"),
    ]
    df = table(spark, list(enumerate(texts)), "number int, text string", ids="clash")
    encoded_df = df.withColumn("ids", codec.encode("text")).withColumn(
        "back", codec.decode("ids")
    )
    reference_encode = build_reference_encoder(codec)
    assert [(row.ids, row.back) for row in sorted(encoded_df.collect())] == [
        (reference_encode(text or ""), (text or "").encode()) for text in texts
    ]
    assert df.limit(0).select(codec.decode(codec.encode("text"))).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    df = table(
        spark, [(None,), ([0, None],), ([-1],), ([10**6],), ([0],)], "ids array<int>"
    )
    decoded = df.select(load_codec().decode("ids")).collect()
    assert [row[0] for row in decoded] == [None, None, None, None, b"!"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_corpus_digests_match_reference(spark, small_shop):
    reference_encode = build_reference_encoder(load_codec())
    expected = []
    for row in pq.read_table(f"{small_shop}/documents.parquet").to_pylist():
        ids = reference_encode(row["text"])
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            row["text"].encode()
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(token_round_trip(spark, small_shop).collect()) == sorted(expected)
