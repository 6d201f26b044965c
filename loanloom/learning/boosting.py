"""Batched training of gradient-boosted trees on multiple feature subsets.

Boosting needs one pass over the data per level of each tree (100 by default), which dominates the
cost of a feature search. Here a single aggregation computes the histograms for every candidate in
a search step, so five models need no more passes than one. Each model matches MLlib's
``GBTClassifier`` and is independent of the other models in its batch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loanloom.learning.blocks import NUM_BINS, Block, Blocks
from loanloom.learning.trees import MAX_DEPTH, Trees, level_nodes, splits_among


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for boosting ``rounds`` regression trees with logistic loss.

    ``step`` is the learning rate, applied to every tree but the first. The score is the probability
    of class 1, and scores above ``threshold`` predict 1.
    """

    rounds: int = 20
    depth: int = 5
    step: float = 0.1
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if (
            self.rounds < 1
            or not 1 <= self.depth <= MAX_DEPTH
            or not 0 < self.threshold < 1
        ):
            raise ValueError(
                f"rounds must be positive, depth 1 to {MAX_DEPTH}, threshold 0 to 1"
            )

    @property
    def least_margin(self) -> float:
        """The decision threshold expressed as a margin (log-odds)."""
        return math.log(self.threshold / (1 - self.threshold))


class BoostedTrees(Trees):
    """A tree ensemble whose leaf values sum to half the log-odds of class 1."""

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return 2 * self.leaf_sums(features)


def fit_trees(
    blocks: Blocks, candidates: Sequence[tuple[BoostingSettings, Sequence[int]]]
) -> list[BoostedTrees]:
    """Fit one model per (settings, feature indices) pair, sharing passes over the data."""
    binned, edges = blocks.binned
    models = [
        BoostedTrees.unsplit(settings.rounds, settings.depth)
        for settings, _ in candidates
    ]

    def compute_histograms(block: Block) -> list[np.ndarray]:
        return [
            _compute_histogram(
                block, candidates[model_idx][1], models[model_idx], *position
            )
            for model_idx, position in active.items()
        ]

    for pass_idx in range(
        max(settings.rounds * settings.depth for settings, _ in candidates)
    ):
        active = {
            model_idx: divmod(pass_idx, settings.depth)
            for model_idx, (settings, _) in enumerate(candidates)
            if pass_idx < settings.rounds * settings.depth
        }
        histogram_counts = [
            2**level * len(candidates[model_idx][1])
            for model_idx, (_, level) in active.items()
        ]
        best_splits = binned.sum(
            compute_histograms, list(map(splits_among, histogram_counts))
        )
        for (model_idx, (tree_idx, level)), splits in zip(active.items(), best_splits):
            model, nodes = models[model_idx], level_nodes(level)
            model.features[tree_idx, nodes], model.cuts[tree_idx, nodes] = (
                splits.features,
                splits.cuts,
            )
            tree_weight = candidates[model_idx][0].step if tree_idx else 1
            model.values[tree_idx, level_nodes(level + 1)] = tree_weight * splits.means
    return [
        model.over_values(edges[list(feature_indices)])
        for model, (_, feature_indices) in zip(models, candidates)
    ]


def _compute_histogram(
    block: Block,
    feature_indices: Sequence[int],
    model: BoostedTrees,
    tree_idx: int,
    level: int,
) -> np.ndarray:
    """Sum weights and weighted residuals by node, feature and bin for one tree level."""
    bins = block.features.take(feature_indices, axis=0)
    signed_labels = 2 * block.labels - 1
    residuals = (
        2 * (signed_labels - np.tanh(model.part(slice(tree_idx)).leaf_sums(bins.T)))
        if tree_idx
        else signed_labels
    )
    # Pack both statistics into a complex number to accumulate them in one operation.
    row_stats = block.weights + 1j * (block.weights * residuals)
    nodes = model.descend(tree_idx, bins, level)
    histograms = np.zeros((len(feature_indices), 2**level * NUM_BINS), complex)
    # When rows far outnumber histogram cells, process features in pairs using a joint histogram.
    num_paired = (
        len(feature_indices) // 2 * 2 if len(nodes) > 2 * 2**level * NUM_BINS**2 else 0
    )
    joint_offsets = nodes * NUM_BINS**2
    single_offsets = nodes * NUM_BINS
    for i in range(0, num_paired, 2):
        joint_hist = np.zeros((2**level, NUM_BINS, NUM_BINS), complex)
        joint_bins = bins[i] * np.uint16(NUM_BINS) + bins[i + 1]
        np.add.at(joint_hist.ravel(), joint_offsets + joint_bins, row_stats)
        histograms[i], histograms[i + 1] = (
            joint_hist.sum(axis=2).ravel(),
            joint_hist.sum(axis=1).ravel(),
        )
    for feature_hist, feature_bins in zip(histograms[num_paired:], bins[num_paired:]):
        np.add.at(feature_hist, single_offsets + feature_bins, row_stats)
    by_node = histograms.reshape(len(feature_indices), -1, NUM_BINS).swapaxes(0, 1)
    return np.array([by_node.real, by_node.imag])
