"""Compare the vectorized tree-fitting steps with loop-based reference implementations."""

import pickle

import numpy as np
import pytest

from loanloom.learning import blocks, boosting
from loanloom.learning.blocks import NUM_BINS, Block
from loanloom.learning.boosting import BoostedTrees


def traverse_tree(
    trees: BoostedTrees, tree_idx: int, row: np.ndarray, depth: int
) -> int:
    node = 0
    for _ in range(depth):
        node = (
            2 * node
            + 1
            + int(row[trees.features[tree_idx, node]] > trees.cuts[tree_idx, node])
        )
    return node


@pytest.mark.parametrize("level", [0, 1, 4, 8])
def test_histogram_matches_row_by_row_reference(level):
    rng = np.random.default_rng(level)
    n_rows = 5000
    shape = (2, 1023)
    thresholds = rng.integers(NUM_BINS, size=shape, dtype=np.uint8)
    trees = BoostedTrees(
        rng.integers(5, size=shape), thresholds, rng.normal(size=shape)
    )
    bins = rng.integers(NUM_BINS, size=(6, n_rows), dtype=np.uint8)
    feature_idx = [5, 0, 1, 3, 4]
    labels = rng.integers(2, size=n_rows) * 1.0
    weights = rng.integers(1, 9, n_rows) * 1.0
    expected = np.zeros((2, 2**level, 5, NUM_BINS))
    for row, label, weight in zip(bins[feature_idx].T, labels, weights):
        residual = 2 * (
            2 * label - 1 - np.tanh(trees.values[0, traverse_tree(trees, 0, row, 9)])
        )
        node = traverse_tree(trees, 1, row, level) - (2**level - 1)
        expected[:, node, range(5), row] += [[weight], [weight * residual]]
    actual = boosting._compute_histogram(
        Block(None, labels, weights, bins), feature_idx, trees, 1, level
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize("extreme", [127, 128, -40_000, 0.5, 0.1, 2**24 + 1, 1e300])
def test_downcast_preserves_values(extreme):
    assert blocks._downcast_lossless(np.array([0.0, extreme])).tolist() == [0, extreme]
