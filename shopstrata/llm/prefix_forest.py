"""LSH forest hashing and the per-task search of a single sorted index page."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LABEL_BITS = 62

# Minimum candidates per requested neighbour that the top-down pass reads from a page, if available.
_INITIAL_CANDIDATES = 8
# Matrix product rounding varies by row position, so those scores only prefilter, with a tolerance.
_ROUNDING_TOLERANCE = 1e-12
_PROBES_AT_ONCE, _PAIRS_AT_ONCE = 128, 2048


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest in which each label bit is the sign of a random hyperplane projection.

    Attributes:
        trees: Number of trees. More trees enlarge the index but let queries use longer prefixes.
        recall: Minimum probability of finding any given true neighbour of a query.
        page_rows: Approximate number of rows of a tree's sorted array held by each task.
    """

    trees: int = 16
    recall: float = 0.95
    page_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.trees, self.page_rows) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "A forest needs a tree, a row per page and a recall above 0, up to 1"
            )

    @property
    def log_chance_per_tree(self) -> float:
        """The log probability with which each tree must find a neighbour to achieve ``recall``."""
        return math.log(1 - (1 - self.recall) ** (1 / self.trees))

    def labels(self, vectors: pa.ListArray, max_norm: float | None) -> pa.ListArray:
        """Compute each vector's hash label in every tree.

        Args:
            max_norm: The largest norm among the indexed vectors, or None when hashing queries.
                Indexed vectors are augmented with one component to reach this norm, so a smaller
                angle to a query means a larger inner product (Neyshabur and Srebro, 2015).
        """
        dims = vectors.value_lengths().to_numpy()
        labels = np.zeros((len(vectors), self.trees), np.int64)
        for dim in np.unique(dims).tolist():
            row_indices = np.flatnonzero(dims == dim)
            points = _to_matrix(vectors.take(row_indices))
            squared_padding = (max_norm or 0.0) ** 2 - np.einsum(
                "ij,ij->i", points, points
            )
            augmented = np.column_stack([points, np.sqrt(squared_padding.clip(0))])
            rng = np.random.default_rng([self.seed, dim])
            for tree in range(self.trees):
                sign_bits = augmented @ rng.normal(size=(dim + 1, LABEL_BITS)) > 0
                labels[row_indices, tree] = sign_bits @ (1 << np.arange(LABEL_BITS))
        return pa.ListArray.from_arrays(
            np.arange(0, labels.size + 1, self.trees), labels.ravel()
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def search_page(
    probes: pa.Table, page: pa.Table, count: int, skip_own_id: bool
) -> pa.Table:
    """Return each probe's top ``count`` matches among the page rows that share its label prefix.

    A probe with a ``depth`` matches rows that share that many leading bits and score at least its
    ``floor``. A probe with a null depth uses the longest prefix that still has enough candidates.
    Probes with the same prefix are scored in batches by matrix multiplication.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if probes.num_rows and page.num_rows:
        page = page.sort_by("label")
        ids = page["id"].to_numpy()
        query_ids = probes["id"].to_numpy()
        points, queries = (
            _to_matrix(table["vector"].combine_chunks()) for table in (page, probes)
        )
        min_scores = probes["floor"].to_numpy()
        tolerances = (
            _ROUNDING_TOLERANCE * np.abs(points).max() * np.abs(queries).sum(axis=1)
        )

        for prefix_range, batch in _iter_prefix_ranges(
            page["label"].to_numpy(), probes, _INITIAL_CANDIDATES * count
        ):
            approx_scores = queries[batch] @ points[prefix_range].T
            valid_mask = (ids[prefix_range] != query_ids[batch, None]) | (
                not skip_own_id
            )
            query_indices, row_indices = _select_top_candidates(
                approx_scores, valid_mask, count, min_scores[batch], tolerances[batch]
            )
            query_indices = batch[query_indices]
            row_indices = prefix_range.start + row_indices
            scores = _inner_products(queries, query_indices, points, row_indices)
            order = np.lexsort((ids[row_indices], -scores, query_indices))
            top_indices = order[
                np.arange(len(order)) - np.searchsorted(query_indices, query_indices)
                < count
            ]
            results.append(
                (
                    query_ids[query_indices[top_indices]],
                    ids[row_indices[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table([*map(np.concatenate, zip(*results))], ["query_id", "id", "score"])


def _iter_prefix_ranges(
    labels: np.ndarray, probes: pa.Table, min_candidates: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each prefix's slice of the sorted labels with ordered batches of its probe indices."""
    suffix_masks = (1 << np.arange(LABEL_BITS, -1, -1)) - 1
    probe_labels = probes["label"].to_numpy()
    depths = probes["depth"].fill_null(-1).to_numpy().copy()

    def find_bounds(
        label: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return labels.searchsorted(label & ~mask), labels.searchsorted(
            label | mask, side="right"
        )

    missing_depth = depths < 0
    starts, stops = find_bounds(probe_labels[missing_depth, None], suffix_masks)
    depths[missing_depth] = (
        np.count_nonzero(stops - starts > min_candidates, axis=1) - 1
    ).clip(0)

    ranges, probe_range_ids = np.unique(
        find_bounds(probe_labels, suffix_masks[depths]), axis=1, return_inverse=True
    )
    for range_id, (start, stop) in enumerate(ranges.T):
        probe_indices = np.flatnonzero(probe_range_ids == range_id)
        for offset in range(0, len(probe_indices), _PROBES_AT_ONCE):
            yield slice(start, stop), probe_indices[offset : offset + _PROBES_AT_ONCE]


def _select_top_candidates(
    approx_scores: np.ndarray,
    valid_mask: np.ndarray,
    count: int,
    min_scores: np.ndarray,
    tolerances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the scores that could be in their row's top ``count``."""
    candidate_mask = valid_mask & (approx_scores >= (min_scores - tolerances)[:, None])
    rows_to_prune = np.flatnonzero(np.count_nonzero(candidate_mask, axis=1) > count)
    if rows_to_prune.size:
        scores = np.where(
            candidate_mask[rows_to_prune], approx_scores[rows_to_prune], -np.inf
        )
        cutoffs = (
            np.partition(scores, -count, axis=1)[:, -count] - tolerances[rows_to_prune]
        )
        candidate_mask[rows_to_prune] &= scores >= cutoffs[:, None]
    return np.unravel_index(np.flatnonzero(candidate_mask), candidate_mask.shape)


def _inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    points: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, summing in component order so duplicates tie exactly."""
    scores = np.empty(len(row_indices))
    for offset in range(0, len(row_indices), _PAIRS_AT_ONCE):
        batch = slice(offset, offset + _PAIRS_AT_ONCE)
        scores[batch] = np.cumsum(
            points[row_indices[batch]] * queries[query_indices[batch]], axis=1
        )[:, -1]
    return scores
