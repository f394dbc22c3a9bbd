"""Exact top-k inner product search between a block of queries and a block of integer vectors.

Vectors are scanned in descending norm order, so a query terminates early once the product of the norms
falls below its k-th score. Both sides are rotated onto the block's singular vectors, which concentrates each
product in the leading coordinates. A partial sum plus the product of the residual norms is an upper bound
(Cauchy-Schwarz), and only pairs whose bound can still reach the top k are scored exactly, in integers.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_SCAN_BLOCK_SIZE = 256
_STAGES = 8
# Keep pruning with partial sums while more than this fraction of a scan block's pairs are still candidates.
_SPARSE_THRESHOLD = 0.02
# Relative to the product of the norms, and far larger than the rounding error of a bound.
_TOLERANCE = 1e-9
_EXACT_CELLS = 1 << 20


@dataclass(frozen=True)
class TopKResults:
    """The ids and scores of each query's top-k vectors in rank order, with scores padded with ``NO_SCORE``."""

    ids: np.ndarray
    scores: np.ndarray
    n_multiplied: int


@dataclass(frozen=True)
class _Rotated:
    """Rotated vectors and the residual norms of their coordinates from each stage boundary onward."""

    coordinates: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, rotation: np.ndarray, boundaries: np.ndarray
    ) -> "_Rotated":
        coordinates = vectors @ rotation
        return cls(
            coordinates,
            np.stack(
                [
                    np.linalg.norm(coordinates[:, start:], axis=1)
                    for start in boundaries
                ],
                1,
            ),
        )

    def __getitem__(self, rows: np.ndarray) -> "_Rotated":
        return _Rotated(self.coordinates[rows], self.remaining[rows])


def _candidate_mask(
    queries: _Rotated, block: _Rotated, boundaries: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the (query, vector) pairs that may reach their score threshold."""
    is_candidate = (
        np.outer(queries.remaining[:, 0], block.remaining[:, 0]) >= thresholds
    )
    partial_sums = np.zeros(thresholds.shape)
    for stage, (start, stop) in enumerate(pairwise(boundaries), 1):
        if is_candidate.mean() <= _SPARSE_THRESHOLD:
            break
        partial_sums += (
            queries.coordinates[:, start:stop] @ block.coordinates[:, start:stop].T
        )
        is_candidate &= (
            partial_sums
            + np.outer(queries.remaining[:, stage], block.remaining[:, stage])
            >= thresholds
        )
    return is_candidate


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores,
) -> None:
    """Merge newly scored pairs into the top-k lists of the queries at ``rows``, in place."""
    k = best_ids.shape[1]
    affected_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(affected_rows, k), rows])
    ids = np.concatenate([best_ids[affected_rows].ravel(), ids])
    scores = np.concatenate([best_scores[affected_rows].ravel(), scores])
    ranked = np.lexsort((ids, ~scores, rows))
    top = ranked[np.searchsorted(rows[ranked], affected_rows)[:, None] + np.arange(k)]
    best_ids[affected_rows], best_scores[affected_rows] = ids[top], scores[top]


def scan_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> TopKResults:
    """Find each query's top ``k`` vectors that meet its minimum score, excluding its own id. Ties go to the smaller id."""
    float_vectors = vectors.astype(float)
    rotation = np.linalg.svd(float_vectors.T @ float_vectors, hermitian=True).U
    boundaries = np.unique(np.linspace(0, vectors.shape[1], _STAGES + 1).astype(int))
    rotated_queries = _Rotated.of(queries, rotation, boundaries)
    rotated_vectors = _Rotated.of(float_vectors, rotation, boundaries)
    query_norms = rotated_queries.remaining[:, 0]
    vector_norms = rotated_vectors.remaining[:, 0]
    if query_norms.max() * vector_norms.max() * (1 + _TOLERANCE) >= 2.0**63:
        raise OverflowError("The vectors are too long for 64-bit inner products")
    slack = _TOLERANCE * query_norms * vector_norms.max()

    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NO_SCORE)
    scan_order = np.lexsort((ids, -vector_norms))
    pairs_per_batch = _EXACT_CELLS // vectors.shape[1] + 1
    n_multiplied = 0
    for block in np.split(
        scan_order, range(_SCAN_BLOCK_SIZE, len(ids), _SCAN_BLOCK_SIZE)
    ):
        query_thresholds = np.maximum(best_scores[:, -1], min_scores)
        active = np.flatnonzero(
            query_norms * vector_norms[block[0]] + slack >= query_thresholds
        )
        if not len(active):
            break
        loses_ties = ids[block] > best_ids[active, -1:]
        thresholds = (
            np.maximum(best_scores[active, -1:] + loses_ties, min_scores[active, None])
            - slack[active, None]
        )
        is_candidate = _candidate_mask(
            rotated_queries[active], rotated_vectors[block], boundaries, thresholds
        )
        pairs = np.argwhere(is_candidate & (query_ids[active, None] != ids[block]))
        n_multiplied += len(pairs)
        for batch in np.split(
            pairs, range(pairs_per_batch, len(pairs), pairs_per_batch)
        ):
            rows = active[batch[:, 0]]
            columns = block[batch[:, 1]]
            scores = np.einsum("ij,ij->i", queries[rows], vectors[columns])
            meets_min = scores >= min_scores[rows]
            _merge_top_k(
                best_ids,
                best_scores,
                rows[meets_min],
                ids[columns[meets_min]],
                scores[meets_min],
            )
    return TopKResults(best_ids, best_scores, n_multiplied)
