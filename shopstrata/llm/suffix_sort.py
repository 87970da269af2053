"""Per-task routines for substring deduplication: anchor selection and suffix sorting."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Each sort key holds up to seven suffix bytes; the eighth byte stores how many are valid.
_STEP = 7


class AnchoredSegments(NamedTuple):
    """Runs of consecutive passages that share an anchor, as byte offsets."""

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray


def find_anchored_segments(
    data: np.ndarray, text_ends: np.ndarray, length: int
) -> AnchoredSegments:
    """Assign a content-defined anchor to every passage of ``length`` bytes.

    The anchor is the start of the passage's minimizer: its n-gram with the smallest hash, where n
    is a third of ``length``. That hash is the fingerprint. Passages never cross ``text_ends``.
    """
    ngram_size = max(1, length // 3)
    hashes = _combine_windows(data.astype(np.uint64), ngram_size, _hash_pair)
    indexed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchors = (
        _combine_windows(indexed_hashes, length - ngram_size + 1, np.minimum)
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    for end in text_ends.tolist():
        anchors[max(0, end - length + 1) : end] = -1
    first = np.flatnonzero(np.diff(anchors, prepend=-2))
    last = np.append(first[1:], len(anchors)) - 1
    valid = anchors[first] >= 0
    minimizers = anchors[first[valid]]
    return AnchoredSegments(
        first[valid],
        minimizers,
        last[valid] + length,
        hashes[minimizers].view(np.int64),
    )


def _combine_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings ``data[start : start + length]``.

    Each partition is split three ways around a pivot, and only strings equal to the pivot advance
    to later bytes (Bentley and Sedgewick, 1997). Each pass is vectorized across all unsorted
    partitions.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    masks = np.array(
        [(1 << 64) - (1 << 64 - 8 * num_bytes) for num_bytes in range(_STEP + 1)],
        np.uint64,
    )
    rng = np.random.default_rng(0)

    order = np.arange(len(starts))
    positions = order.copy()
    partition = np.zeros_like(order)
    depth = np.zeros_like(order)
    while positions.size:
        string_idx = order[positions]
        key_lengths = np.minimum(lengths[string_idx] - depth, _STEP)
        keys = (
            words[starts[string_idx] + depth] & masks[key_lengths]
        ) | key_lengths.astype(np.uint64)
        partition_starts = np.flatnonzero(np.diff(partition, prepend=-1))
        sizes = np.diff(partition_starts, append=len(partition))
        pivots = np.repeat(keys[partition_starts + rng.integers(sizes)], sizes)
        partition = (
            np.repeat(3 * np.arange(len(partition_starts)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        equals_pivot = keys == pivots
        unsorted = (np.bincount(partition)[partition] > 1) & ~(
            equals_pivot & (key_lengths < _STEP)
        )

        sort_idx = np.argsort(partition, kind="stable")
        order[positions] = string_idx[sort_idx]
        positions = positions[unsorted[sort_idx]]
        sort_idx = sort_idx[unsorted[sort_idx]]
        partition = partition[sort_idx]
        depth = (depth + _STEP * equals_pivot)[sort_idx]
    return order


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and, per rank, the common prefix length with the previous (LCP)."""
    order = multikey_quicksort(data, starts, lengths)
    width = int(lengths.max()) + 1
    suffixes = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts[order]
    ]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    min_lengths = np.minimum(lengths[order[1:]], lengths[order[:-1]])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks, np.append(0, np.minimum(mismatches.argmax(axis=1), min_lengths))


class BucketMatches(NamedTuple):
    """A bucket's duplicate spans and boundary passages, as byte offsets into its data."""

    span_starts: np.ndarray
    span_ends: np.ndarray
    edge_starts: np.ndarray


def match_bucket(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, length: int
) -> BucketMatches:
    """Find duplicate passages among the segments of one bucket.

    Two passages starting ``anchor_offset`` bytes before their anchors are equal if the suffixes at
    the anchors match for ``length - anchor_offset`` bytes and the preceding text, read backwards,
    matches for ``anchor_offset`` bytes.

    Returns:
        One span per segment with duplicate passages, which overlap because they all contain the
        anchor. Also one occurrence of each distinct passage that matches the bucket's first or
        last suffix, since only those can have duplicates in another bucket.
    """
    prefix_lengths = anchors - offsets[:-1]
    suffix_lengths = offsets[1:] - anchors
    forward_ranks, forward_lcp = build_suffix_array(data, anchors, suffix_lengths)
    backward_ranks, backward_lcp = build_suffix_array(
        data[::-1], len(data) - anchors, prefix_lengths
    )

    min_offset = np.full(len(anchors), length)
    max_offset = np.full(len(anchors), -1)
    edge_starts = []
    for anchor_offset in range(int(prefix_lengths.max()) + 1):
        segment_idx = np.flatnonzero(
            (anchor_offset <= prefix_lengths)
            & (length - anchor_offset <= suffix_lengths)
        )
        group_ids = np.cumsum(forward_lcp < length - anchor_offset)
        forward_group = group_ids[forward_ranks[segment_idx]]
        backward_group = np.cumsum(backward_lcp < anchor_offset)[
            backward_ranks[segment_idx]
        ]
        _, first_idx, inverse, counts = np.unique_all(
            forward_group * (len(anchors) + 1) + backward_group
        )

        duplicate_idx = segment_idx[counts[inverse] > 1]
        min_offset[duplicate_idx] = np.minimum(min_offset[duplicate_idx], anchor_offset)
        max_offset[duplicate_idx] = anchor_offset
        at_edge = (forward_group[first_idx] == group_ids[0]) | (
            forward_group[first_idx] == group_ids[-1]
        )
        edge_starts.append(anchors[segment_idx[first_idx[at_edge]]] - anchor_offset)

    has_duplicate = max_offset >= 0
    return BucketMatches(
        (anchors - max_offset)[has_duplicate],
        (anchors - min_offset + length)[has_duplicate],
        np.concatenate(edge_starts),
    )
