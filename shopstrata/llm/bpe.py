"""Linear-time byte-level BPE that produces the same token ids as standard pairwise merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone gives the same two tokens. The encoder therefore
greedily takes the longest match at each position, and backtracks to shorter tokens when a pair is
incompatible (van Antwerpen and Neubeck, 2024). Bytes are represented as Latin-1 strings so that the
Aho-Corasick automaton can search them.
"""

import base64
import math
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shopstrata.llm.columns import as_text, map_texts

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace. Tokens never
# cross the boundaries between these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The regex module recognizes them but tiktoken does
# not, so they must be split as symbols to match tiktoken's ids.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
# The leading character class skips Latin, Greek and Cyrillic text without checking every range.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_RANGES}])")

# Size limit for each per-task cache of pieces or token pairs. Only short pieces are cached.
_CACHE_MAX_ENTRIES = 340_000
_CACHE_MAX_PIECE_CHARS = 64
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that encode text as token ids and decode them again.

    Attributes:
        ranks: Maps each token's bytes to its id, which is also its merge rank.
    """

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one Base64 token and rank per line, on the driver only."""
        entries = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text produces no tokens.

        There are no special tokens, so their literal strings are encoded as ordinary text. Each row
        is encoded independently of other rows and columns.
        """
        ranks = SparkSession.active().sparkContext.broadcast(self.ranks)
        pattern = self.split_pattern
        return map_texts(
            as_text(text), "array<int>", lambda: Encoder(ranks.value, pattern).encode
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        ranks = SparkSession.active().sparkContext.broadcast(self.ranks)

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_token = {rank: token for token, rank in ranks.value.items()}
            unk_id = max(id_to_token) + 1
            tokens = pa.array(map(id_to_token.get, range(unk_id + 1)), pa.binary())
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    rows = batch[start : start + _DECODE_BATCH_SIZE]
                    flat_ids = rows.flatten().fill_null(unk_id).to_numpy()
                    token_bytes = tokens.take(
                        np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
                    )
                    offsets = np.append(0, np.cumsum(rows.value_lengths().fill_null(0)))
                    token_lists = pa.ListArray.from_arrays(
                        offsets, token_bytes, mask=rows.is_null()
                    )
                    yield pc.binary_join(token_lists, b"")

        return arrow_udf(decode_ids, "binary")(ids)


class _BoundedCache(dict):
    """A memoization cache that is cleared when full. Cache hits run no Python code."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _CACHE_MAX_PIECE_CHARS:
            self[key] = result
        return result


class Encoder:
    """A backtracking BPE encoder, instantiated once per task."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._longest_token = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._pattern = regex.compile(split_pattern)
        self._pieces = _BoundedCache(self._backtrack)
        self._compatible = _BoundedCache(self._stay_apart)
        self._halves = _BoundedCache(self._last_merge)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as an array of token ids."""
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.intc
        )

    def _split(self, text: str) -> list[str]:
        masked, num_masked = _NEWER_UNICODE_PATTERN.subn(
            "\N{REPLACEMENT CHARACTER}", text
        )
        if not num_masked:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _backtrack(self, word: str) -> bytes:
        """Encode one piece as packed ids. Failed offsets are never retried, so time is linear."""
        piece = word.encode().decode("latin-1")
        get_rank = self._ranks.get
        longest_match = self._automaton.longest_prefix
        max_token_len = self._longest_token
        compatible = self._compatible

        ids, failed_offsets = array("i"), set()
        start, end = 0, longest_match(piece)
        while start < len(piece):
            rank = get_rank(piece[start:end])
            if start == end:
                failed_offsets.add(start)
                start, end = start - len(self._tokens[ids.pop()]), start - 1
            elif (
                rank is None
                or end in failed_offsets
                or (ids and not compatible[ids[-1] << 32 | rank])
            ):
                end -= 1
            else:
                ids.append(rank)
                start = end
                end = end + longest_match(piece[end : end + max_token_len])
        return ids.tobytes()

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes yields the same two tokens.

        Undoes their merges in reverse order. At each step, the pair spanning the token boundary
        must not take priority over the merge that actually came next. On equal ranks, the leftmost
        merge takes priority.
        """
        (left, right), rank_limit = divmod(packed_pair, 1 << 32), math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            left_parts = self._halves[left]
            right_parts = self._halves[right]
            if left_parts and (left > right or not right_parts):
                left, rank_limit = left_parts[1], left
            elif right_parts:
                right, rank_limit = right_parts[0], right + 1
            else:
                return True
        return False

    def _last_merge(self, rank: int) -> tuple[int, int] | None:
        """Return the pair of ids merged last to form this token, or None for a single byte."""
        parts = list(self._tokens[rank])
        while len(parts) > 2:
            pair_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            index = pair_ranks.index(min(pair_ranks))
            if pair_ranks[index] > rank:
                raise ValueError(
                    f"Token {rank} does not come from merging tokens of lower rank"
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )
