"""Parity sketches of word shingles, used to bound the Jaccard similarity of two texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BAND = 8


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of ``shingle_words``-word shingle sets to match at a Jaccard ``threshold``.

    Each shingle flips one bit of the sketch. Shared shingles cancel out, so the Hamming distance
    between two sketches is at most the size of the sets' symmetric difference. A sketch has more
    blocks than matching sets can differ in, so by the pigeonhole principle some blocks are equal.

    Only sketches of equal length are comparable. Sets are therefore grouped into size bands, each
    identified by its maximum set size, and a pair is compared in the band of its smaller set.
    """

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def bands(self, size: int) -> list[int]:
        """Return the band for this set size and any lower bands that could contain a match."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        bands = [_MIN_BAND]
        while bands[-1] < size:
            bands.append(bands[-1] * 3 // 2)
        return [band for band in bands if band >= min_match_size > 0]

    def allowance(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference size for a matching pair in this band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return min(size, band) * (denominator - numerator) // numerator

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the parity sketch as an array of 64-bit blocks."""
        return self._xor_by_block(
            shingles, band, np.uint64(1) << (shingles >> np.uint64(58))
        )

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one join key per block, equal for sets with the same shingles in that block.

        Sketch blocks have few set bits and would collide by chance in a large corpus, so each key
        is based on the XOR of the block's full shingle hashes.
        """
        parities = self._xor_by_block(shingles, band, shingles)
        block_ids = np.arange(band << 32, (band << 32) + len(parities), dtype=np.uint64)
        return (parities ^ block_ids * _HASH_MULTIPLIER).view(np.int64)

    def _xor_by_block(
        self, shingles: np.ndarray, band: int, values: np.ndarray
    ) -> np.ndarray:
        # Use more blocks than the pigeonhole bound requires so each set can skip frequent keys.
        blocks = np.zeros(self.allowance(band, band) * 5 // 4 + 4, np.uint64)
        block_indices = (shingles >> np.uint64(16)).view(np.int64) % len(blocks)
        np.bitwise_xor.at(blocks, block_indices, values)
        return blocks

    def linked_classes(
        self, texts: Sequence[bytes], cluster_ids: np.ndarray, band: int
    ) -> np.ndarray:
        """Merge clusters connected by a matching pair and return each text's cluster id.

        Merged clusters keep the smallest id. Exact Jaccard similarity is only checked for texts in
        different clusters whose sketches are within the Hamming distance bound.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = np.stack([self.sketch(shingles, band) for shingles in shingle_sets])
        cluster_ids = cluster_ids.copy()
        for i in range(1, len(shingle_sets)):
            other_indices = np.flatnonzero(cluster_ids[:i] != cluster_ids[i])
            distances = np.bitwise_count(sketches[other_indices] ^ sketches[i]).sum(
                1, dtype=np.int64
            )
            size_sums = sizes[other_indices] + sizes[i]
            candidates = other_indices[
                distances * (denominator + numerator)
                <= size_sums * (denominator - numerator)
            ]
            while candidates.size:
                j, candidates = candidates[0], candidates[1:]
                overlap = len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                if overlap * denominator >= (sizes[i] + sizes[j] - overlap) * numerator:
                    min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
                    cluster_ids[cluster_ids == max_id] = min_id
                    candidates = candidates[cluster_ids[candidates] != min_id]
        return cluster_ids
