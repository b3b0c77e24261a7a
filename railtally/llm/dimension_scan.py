"""Nearest-neighbour scan of a candidate block for a block of queries (Gao and Long 2023).

After a random rotation, the squared distance over the first d of D dimensions, times D / d, is an
unbiased estimate of the full squared distance. After each column block, a candidate is pruned if
its estimate rejects the hypothesis that it lies within the query's radius. Original vectors are
read only for the candidates that remain.
"""

from typing import NamedTuple

import numpy as np

COLUMNS_PER_BLOCK = 16
_PAIR_BATCH_SIZE = 8192
# Tolerance for float32 rounding error, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-5


class VectorBlock(NamedTuple):
    """Vectors with their ids. ``rotated`` is indexed by column block, row and column."""

    ids: np.ndarray
    originals: np.ndarray
    rotated: np.ndarray


class Matches(NamedTuple):
    """Matched pairs as row indices into the query and candidate blocks, with exact distances."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray


def padded_dimension(dimension: int) -> int:
    """Round the dimension up to a whole number of column blocks."""
    return -(-dimension // COLUMNS_PER_BLOCK) * COLUMNS_PER_BLOCK


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Rearrange padded rows so that each column block is contiguous in memory."""
    return rotated.reshape(len(rotated), -1, COLUMNS_PER_BLOCK).swapaxes(0, 1).copy()


def scan_nearest_neighbours(
    queries: VectorBlock,
    radii: np.ndarray,
    candidates: VectorBlock,
    scale: float,
    k: int,
    margin: float,
) -> Matches:
    """Return each query's ``k`` nearest candidates within its radius, excluding its own id.

    Distances between rotated vectors are ``scale`` times those between the originals.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        is_self_match = queries.ids[:, None] == candidates.ids
        if len(candidates.ids) > k and np.isinf(radii).any():
            radii = np.minimum(radii, _initial_radii(queries, candidates, k))
        query_idx, candidate_idx = survivors(
            queries, radii * scale, candidates, ~is_self_match, margin
        )
        distances = _exact_distances(queries, candidates, query_idx, candidate_idx)
    order = np.lexsort((candidates.ids[candidate_idx], distances, query_idx))
    order = order[distances[order] <= radii[query_idx[order]]]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[ranks < k]
    return Matches(query_idx[top_k], candidate_idx[top_k], distances[top_k])


def survivors(
    queries: VectorBlock,
    radii: np.ndarray,
    candidates: VectorBlock,
    active_mask: np.ndarray,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of unpruned pairs in ``active_mask``. A larger ``margin`` prunes fewer."""
    num_blocks = len(queries.rotated)
    tolerance = _ROUNDING_TOLERANCE * (
        np.square(queries.rotated).sum(axis=(0, 2)) + radii**2
    )
    blocks_scanned = np.arange(1, num_blocks + 1)
    fractions = (
        blocks_scanned
        / num_blocks
        * (1 + margin / np.sqrt(blocks_scanned * COLUMNS_PER_BLOCK)) ** 2
    )
    thresholds = (np.minimum(fractions, 1)[:, None] * radii**2 + tolerance).astype(
        np.float32
    )

    # While many pairs are active, a dense matrix product is cheaper than gathering them by index.
    partial_sq_dist = np.zeros(active_mask.shape, np.float32)
    block = 0
    while block < num_blocks and 32 * np.count_nonzero(active_mask) > active_mask.size:
        partial_sq_dist += _squared_distances(
            queries.rotated[block], candidates.rotated[block]
        )
        active_mask = active_mask & ~(partial_sq_dist > thresholds[block][:, None])
        block += 1
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(active_mask), active_mask.shape[1]
    )
    partial_sq_dist = partial_sq_dist[query_idx, candidate_idx]
    for block in range(block, num_blocks):
        diffs = (
            queries.rotated[block][query_idx] - candidates.rotated[block][candidate_idx]
        )
        partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep = ~(partial_sq_dist > thresholds[block][query_idx])
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        partial_sq_dist = partial_sq_dist[keep]
    return query_idx, candidate_idx


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return squared_norm_sums - 2 * left @ right.T


def _initial_radii(queries: VectorBlock, candidates: VectorBlock, k: int) -> np.ndarray:
    """Return radii guaranteed to contain ``k`` neighbours, shortlisted using half the columns."""
    first_half = range(-(-len(queries.rotated) // 2))
    partial_sq_dist = sum(
        _squared_distances(queries.rotated[b], candidates.rotated[b])
        for b in first_half
    )
    shortlist_size = min(4 * k, len(candidates.ids))
    candidate_idx = np.argpartition(partial_sq_dist, shortlist_size - 1, axis=1)[
        :, :shortlist_size
    ].ravel()
    query_idx = np.repeat(np.arange(len(partial_sq_dist)), shortlist_size)
    return np.sort(
        _exact_distances(queries, candidates, query_idx, candidate_idx).reshape(
            -1, shortlist_size
        )
    )[:, k]


def _exact_distances(
    queries: VectorBlock,
    candidates: VectorBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        diffs = (
            queries.originals[query_idx[batch]].astype(np.float64)
            - candidates.originals[candidate_idx[batch]]
        )
        distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))
    return distances
