"""Array-backed binary trees and histogram-based split finding on binned features."""

from typing import NamedTuple

import numpy as np

from loanloom.learning.blocks import NUM_BINS, AggregateSpec

MAX_DEPTH = 10
# Minimum gain relative to the node's weight, so that rounding error cannot trigger a split.
_MIN_GAIN = 1e-12
# Up to this depth, testing every row at every node is cheaper than a per-row node lookup.
_DENSE_DEPTH = 7


class Trees(NamedTuple):
    """Complete binary trees, one per array row, where node n has children 2n + 1 and 2n + 2.

    A sample goes right if its value for the node's feature exceeds the threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> "Trees":
        """Create trees whose bin thresholds send every sample left."""
        shape = num_trees, 2 ** (depth + 1) - 1
        return cls(
            np.zeros(shape, np.int32),
            np.full(shape, NUM_BINS - 1, np.uint8),
            np.zeros(shape),
        )

    def descend(self, tree_idx: int, columns: np.ndarray, depth: int) -> np.ndarray:
        """Return the node that each sample reaches at ``depth``, indexed within that level.

        ``columns`` has shape (features, samples).
        """
        features = self.features[tree_idx]
        thresholds = self.cuts[tree_idx]
        num_rows = columns.shape[1]
        dense_depth = min(depth, _DENSE_DEPTH)
        # Compute bottom-up where each sample would end up if it passed through each node.
        destinations = np.arange(2**dense_depth, dtype=np.uint8)[:, None]
        for nodes in map(level_nodes, reversed(range(dense_depth))):
            left = destinations[::2]
            right = destinations[1::2]
            destinations = (columns[features[nodes]] > thresholds[nodes, None]).view(
                np.uint8
            )
            destinations *= right - left
            destinations += left
        node_ids = np.broadcast_to(destinations[0], num_rows).astype(np.intp)
        for nodes in map(level_nodes, range(dense_depth, depth)):
            feature_offsets = features[nodes].astype(np.intp) * num_rows
            values = columns.take(feature_offsets.take(node_ids) + np.arange(num_rows))
            node_ids = 2 * node_ids + (values > thresholds[nodes].take(node_ids))
        return node_ids

    def leaf_sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum each sample's leaf values across all trees."""
        columns = np.ascontiguousarray(rows.T)
        sums = np.zeros(len(rows))
        depth = self.values.shape[1].bit_length() - 1
        for tree_idx, leaf_values in enumerate(self.values[:, level_nodes(depth)]):
            sums += leaf_values.take(self.descend(tree_idx, columns, depth))
        return sums

    def part(self, tree_slice: slice) -> "Trees":
        """Return the trees selected by ``tree_slice``."""
        return self._make(field[tree_slice] for field in self)

    def over_values(self, bin_edges: np.ndarray) -> "Trees":
        """Convert thresholds from bin indices to values, using each feature's upper bin edges."""
        return self._replace(cuts=bin_edges[self.features, self.cuts])


class Splits(NamedTuple):
    """Each node's feature and threshold, with its children's weights and weighted target sums."""

    features: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray
    sums: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The weighted mean target of each child, or 0 for an empty child."""
        return _weighted_means(self.weights, self.sums)


def level_nodes(level: int) -> slice:
    """Return the slice of node indices at depth ``level``."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def splits_among(choices: int) -> AggregateSpec:
    """Build a spec applying ``best_splits`` to a histogram of ``choices`` (node, feature) pairs."""
    return AggregateSpec(2 * choices * NUM_BINS, best_splits)


def best_splits(histogram: np.ndarray) -> Splits:
    """Find the splits that minimise squared error, equivalent to Gini impurity for 0/1 targets.

    ``histogram`` holds the weights and weighted target sums per node, feature and bin. If no
    split improves a node, its threshold is set to the last bin so that all samples go left.
    """
    left = histogram.cumsum(axis=3)
    right = left[..., -1:] - left
    gains = left[0] * right[0] * (_weighted_means(*left) - _weighted_means(*right)) ** 2
    gains[:, 0, -1] = _MIN_GAIN * left[0, :, 0, -1] ** 2
    nodes = np.arange(len(gains))
    # Round to float32 so equal gains tie regardless of summation order; the first feature wins.
    best_idx = gains.astype(np.float32).reshape(len(gains), -1).argmax(axis=1)
    features, thresholds = np.divmod(best_idx, NUM_BINS)
    child_stats = np.stack(
        [side[:, nodes, features, thresholds] for side in (left, right)], axis=2
    )
    return Splits(features, thresholds, *child_stats.reshape(2, -1))


def _weighted_means(weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(weights, 1e-300)
