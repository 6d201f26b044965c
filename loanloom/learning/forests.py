"""Train decision trees and random forests on many feature subsets at once.

A single aggregation computes one level's histograms for every tree of every candidate, so each
search step takes one pass over the data per tree level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from loanloom.learning.blocks import NUM_BINS, Block, Blocks
from loanloom.learning.trees import MAX_DEPTH, Splits, Trees, level_nodes, splits_among

# Caps a model's per-level histogram at 8 MB for each candidate feature of a node.
MAX_LEAVES = 1 << 15


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a decision tree or random forest that splits by Gini impurity.

    A single tree uses all rows and features and matches MLlib's ``DecisionTreeClassifier``. With
    multiple ``trees``, each uses a bootstrap sample and each node considers sqrt(n) of n features.
    The score is the class 1 probability averaged over the trees, and a score above ``threshold``
    predicts 1. ``seed`` defaults to the seed passed to the fit.
    """

    trees: int = 20
    depth: int = 5
    threshold: float = 0.5
    seed: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH or not 0 < self.threshold < 1:
            raise ValueError(
                f"depth must be 1 to {MAX_DEPTH}, and threshold between 0 and 1"
            )
        if not 1 <= self.trees * 2**self.depth <= MAX_LEAVES:
            raise ValueError(
                f"a forest has 1 tree or more, and at most {MAX_LEAVES} leaves"
            )

    @property
    def least_margin(self) -> float:
        """The margin threshold, equal to ``threshold`` because a forest's margin is its score."""
        return self.threshold


class VotingTrees(Trees):
    """A tree ensemble whose node values are class 1 probabilities."""

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's class 1 probability, averaged over the trees."""
        return self.leaf_sums(feature_matrix) / len(self.values)


def fit_forests(
    blocks: Blocks, jobs: Sequence[tuple[ForestSettings, Sequence[int]]]
) -> list[VotingTrees]:
    """Fit one forest per (seeded settings, feature indices) job in shared passes over the data."""
    binned_blocks, bin_edges = blocks.binned
    forests = [
        VotingTrees.unsplit(settings.trees, settings.depth) for settings, _ in jobs
    ]

    def compute_histograms(block: Block) -> list[np.ndarray]:
        get_samples = cache(
            lambda trees, seed: _draw_bootstrap_samples(block, trees, seed)
        )
        return [
            _compute_histogram(
                block,
                get_samples(settings.trees, settings.seed),
                indices,
                trees,
                candidates,
            )
            for settings, indices, trees, candidates in active_jobs
        ]

    for level in range(max(settings.depth for settings, _ in jobs)):
        active_jobs = [
            (
                settings,
                indices,
                trees,
                _sample_candidate_features(settings, len(indices), level),
            )
            for (settings, indices), trees in zip(jobs, forests)
            if level < settings.depth
        ]
        best_splits = binned_blocks.sum(
            compute_histograms,
            [splits_among(candidates.size) for *_, candidates in active_jobs],
        )
        for (*_, trees, candidates), splits in zip(active_jobs, best_splits):
            _apply_splits(trees, level, candidates, splits)
    for (settings, _), trees in zip(jobs, forests):
        if settings.trees == 1:
            _prune(trees.values[0], settings)
    return [
        trees.over_values(bin_edges[list(indices)])
        for trees, (_, indices) in zip(forests, jobs)
    ]


def bootstrap(block: Block, trees: int, seed: int) -> np.ndarray:
    """Return per-tree sample counts for each row, Poisson distributed with its weight as the mean.

    This is equivalent to sampling each replica of a weighted row independently. Draws are hashed
    from the row numbers, so they are reproducible across passes and task retries without being
    stored. A single tree uses the row weights unchanged.
    """
    if trees == 1:
        return block.weights[None]
    salts = np.random.default_rng(seed % 2**64).integers(
        2**64, size=(trees, 1), dtype=np.uint64
    )
    # The increment, shifts and multipliers come from SplitMix64.
    hashes = salts + block.numbers * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    draws = (hashes >> np.uint64(11)) / 2.0**53
    for weight in np.unique(block.weights):
        mask = block.weights == weight
        min_count, cdf = _poisson_cdf(weight)
        draws[:, mask] = min_count + cdf.searchsorted(draws[:, mask])
    return draws


@cache
def _poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and the CDF starting there."""
    half_width = 10 * math.sqrt(mean) + 10
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    unnormalised_pmf = np.cumprod(mean / np.maximum(counts, 1))
    return counts[0], unnormalised_pmf.cumsum() / unnormalised_pmf.sum()


def _sample_candidate_features(
    settings: ForestSettings, num_features: int, level: int
) -> np.ndarray:
    """Return the sorted indices of the candidate split features for each tree and node in a level."""
    num_candidates = (
        num_features if settings.trees == 1 else math.ceil(math.sqrt(num_features))
    )
    rng = np.random.default_rng([settings.seed % 2**64, level + 1])
    return np.sort(
        rng.random((settings.trees, 2**level, num_features)).argsort()[
            ..., :num_candidates
        ]
    )


def _draw_bootstrap_samples(
    block: Block, trees: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the in-bag row indices and their sample counts for each tree."""
    draws = bootstrap(block, trees, seed)
    return [
        (indices, counts.take(indices))
        for counts, indices in zip(draws, map(np.flatnonzero, draws > 0))
    ]


def _compute_histogram(
    block: Block,
    samples: list[tuple],
    feature_indices: Sequence[int],
    trees: Trees,
    candidates: np.ndarray,
) -> np.ndarray:
    """Sum the total and class 1 weights by tree node, candidate feature and bin."""
    _, num_nodes, num_candidates = candidates.shape
    bins = block.features.take(feature_indices, axis=0)
    class_offsets = block.labels.astype(np.intp) * num_nodes
    histogram = np.empty((2, len(samples), num_nodes, num_candidates, NUM_BINS))
    for tree_idx, (row_indices, sample_counts) in enumerate(samples):
        nodes = trees.descend(tree_idx, bins, num_nodes.bit_length() - 1).take(
            row_indices
        )
        group_offsets = (class_offsets.take(row_indices) + nodes) * NUM_BINS
        for candidate_idx, feature_offsets in enumerate(
            candidates[tree_idx].T * len(class_offsets)
        ):
            flat_indices = group_offsets + bins.take(
                feature_offsets.take(nodes) + row_indices
            )
            weights_by_class = np.bincount(
                flat_indices, sample_counts, 2 * num_nodes * NUM_BINS
            )
            histogram[:, tree_idx, :, candidate_idx] = weights_by_class.reshape(
                2, num_nodes, NUM_BINS
            )
    histogram[0] += histogram[1]
    return histogram.reshape(2, -1, num_candidates, NUM_BINS)


def _apply_splits(
    trees: Trees, level: int, candidates: np.ndarray, splits: Splits
) -> None:
    """Apply a level's splits in place. An empty child node inherits its parent's probability."""
    splits = Splits(*(field.reshape(len(candidates), -1) for field in splits))
    nodes = level_nodes(level)
    trees.features[:, nodes] = np.take_along_axis(
        candidates, splits.features[..., None], 2
    )[..., 0]
    trees.cuts[:, nodes] = splits.cuts
    if level == 0:
        trees.values[:, 0] = splits.sums.sum(axis=1) / np.maximum(
            splits.weights.sum(axis=1), 1
        )
    parent_values = trees.values[:, nodes].repeat(2, axis=1)
    trees.values[:, level_nodes(level + 1)] = np.where(
        splits.weights > 0, splits.means, parent_values
    )


def _prune(node_values: np.ndarray, settings: ForestSettings) -> None:
    """Collapse each subtree whose leaves all predict the same class into a single leaf value."""
    leaf_values = node_values[level_nodes(settings.depth)]
    predictions = leaf_values > settings.threshold
    for level in reversed(range(settings.depth)):
        subtree_predictions = predictions.reshape(2**level, -1)
        prunable = subtree_predictions.all(axis=1) | ~subtree_predictions.any(axis=1)
        leaf_values.reshape(2**level, -1)[prunable] = node_values[level_nodes(level)][
            prunable, None
        ]
