"""Build the prefix trie for one shard of conversations from padded matrices of turn ids.

Each conversation is a row, and column d holds the id of its d-th turn, or 0 as padding. Column 0
is the root. After sorting the rows, each node is a contiguous run of rows within a column. A run
starts wherever a row differs from the previous row in that column or an earlier one, which is the
cumulative OR of the change mask. Every node and subtree statistic is then a sum or minimum over
that run, so one ``reduceat`` over the transposed matrix computes it for all depths.

The matrix is split into column bands, each containing only the rows long enough to reach it, so
that one very long conversation does not force padding on all the others.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from railtally.llm.batches import sizes_to_offsets

_NARROWEST_BAND, _WIDEST_BAND = 8, 1024


class ShardNodes(NamedTuple):
    """A shard's trie nodes in preorder. Each covers ``n_convs`` sorted rows starting at ``first_row``.

    The first ``n_ends`` of those rows end at the node. ``size`` is the size of the node's own turn.
    """

    first_row: np.ndarray
    depth: np.ndarray
    size: np.ndarray
    smallest: np.ndarray
    n_convs: np.ndarray
    n_ends: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray

    def parents(self) -> np.ndarray:
        """Return each node's parent index: the closest preceding node at ``depth - 1``."""
        num_nodes = len(self.depth)
        level_keys = self.depth * num_nodes + np.arange(num_nodes)
        sorted_keys = np.sort(level_keys)
        return (
            sorted_keys[
                np.maximum(sorted_keys.searchsorted(level_keys - num_nodes) - 1, 0)
            ]
            % num_nodes
        )


class _PathLayout(NamedTuple):
    """The start offset and length of each row within a flat array of values."""

    starts: np.ndarray
    lengths: np.ndarray

    def bands(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and depths of each band, starting at the root."""
        start_depth = 0
        rows = np.arange(len(self.lengths))
        while len(rows := rows[self.lengths[rows] > start_depth]):
            width = min(max(start_depth, _NARROWEST_BAND), _WIDEST_BAND)
            yield rows, np.arange(start_depth, start_depth + width)
            start_depth += width

    def padded(
        self, flat_values: np.ndarray, rows: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        values = flat_values.take(self.starts[rows, None] + depths, mode="clip")
        return np.where(depths < self.lengths[rows, None], values, 0)


def build(
    keys: np.ndarray, offsets: np.ndarray, turn_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ShardNodes]:
    """Return the indices that sort the conversations by turns and then by key, and the trie nodes.

    Requires at least one conversation. ``turn_ids`` and ``sizes`` are flat arrays over all turns,
    split into conversations by ``offsets``. Turn ids must be positive.
    """
    ids = np.insert(turn_ids, offsets[:-1], 1)
    sizes = np.insert(sizes, offsets[:-1], 0)
    unsorted_paths = _PathLayout(
        offsets[:-1] + np.arange(len(keys)), np.diff(offsets) + 1
    )
    order = _argsort_paths(unsorted_paths, ids, keys)
    paths = _PathLayout(unsorted_paths.starts[order], unsorted_paths.lengths[order])
    masks, prefix_lengths = _find_node_starts(paths, ids)
    band_nodes = _aggregate_nodes(paths, masks, prefix_lengths, keys[order], sizes)
    nodes = ShardNodes(*map(np.concatenate, zip(*band_nodes)))
    preorder = np.lexsort((nodes.depth, nodes.first_row))
    return order, ShardNodes(*(column[preorder] for column in nodes))


def _argsort_paths(paths: _PathLayout, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort rows band by band, deepest first, using each band's ranks to break ties in the next."""
    suffix_rank = np.zeros(len(keys), np.int64)
    for rows, depths in reversed(list(paths.bands())):
        columns = paths.padded(ids, rows, depths).T
        order = rows[np.lexsort((keys[rows], suffix_rank[rows], *columns[::-1]))]
        suffix_rank[order] = np.arange(1, len(rows) + 1)
    return order


def _find_node_starts(
    paths: _PathLayout, ids: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-band masks of node starts and padding, and common prefix lengths with the previous row."""
    masks = []
    prefix_lengths = np.zeros(len(paths.lengths), np.int64)
    for rows, depths in paths.bands():
        matrix = paths.padded(ids, rows, depths)
        changed = matrix == 0
        changed[1:] |= matrix[1:] != matrix[:-1]
        # The previous row may have diverged in an earlier band or ended before this one.
        changed[:, 0] |= (prefix_lengths[rows] < depths[0]) | (
            np.diff(rows, prepend=-2) > 1
        )
        masks.append(np.logical_or.accumulate(changed, axis=1))
        prefix_lengths[rows] += (~masks[-1]).sum(axis=1)
    return masks, prefix_lengths


def _aggregate_nodes(
    paths: _PathLayout,
    masks: list[np.ndarray],
    prefix_lengths: np.ndarray,
    keys: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[ShardNodes]:
    """Yield the nodes of each band with their aggregated statistics.

    A row counts toward ``n_children`` if it starts a node at the next depth, and toward
    ``n_leaves`` unless it equals or is a prefix of the next row. It adds to ``saved`` the size of
    the turns it shares with the previous row, from the node's depth onward.
    """
    cumulative_sizes = sizes_to_offsets(sizes)
    ends_in_leaf = np.append(prefix_lengths[1:], 0) < paths.lengths
    for (rows, depths), mask in zip(paths.bands(), masks):
        start = paths.starts[rows]
        length = paths.lengths[rows]
        prefix_length = prefix_lengths[rows]
        depth = depths[:, None]
        shared_size = (
            cumulative_sizes[start + prefix_length]
            - cumulative_sizes[start + np.minimum(depth, prefix_length)]
        )
        reductions = [
            (np.minimum, keys[rows]),
            (np.add, 1),
            (np.add, length == depth + 1),
            (np.add, (prefix_length <= depth + 1) & (depth + 1 < length)),
            (np.add, ends_in_leaf[rows]),
            (np.add, shared_size),
        ]
        run_starts = np.flatnonzero(mask.T)
        is_node = (depth < length).ravel()[run_starts]
        stats = [
            ufunc.reduceat(
                np.broadcast_to(values, mask.T.shape).ravel(),
                run_starts,
                dtype=np.int64,
            )[is_node]
            for ufunc, values in reductions
        ]
        column, row = np.divmod(run_starts[is_node], len(rows))
        yield ShardNodes(
            rows[row], depths[column], sizes[start[row] + depths[column]], *stats
        )
