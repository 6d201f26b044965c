"""Train multilayer perceptrons on many feature subsets at once.

MLlib's perceptron does not support sample weights, so oversampled rows must be replicated, and it
takes about 100 passes per model. This module weights rows and shares passes across the candidates
of a search step. The initial weights, loss and optimiser match MLlib's, so results differ only by
rounding error, which a long fit can amplify. Each model is independent of the others that share
its passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import array_repeat, lit

from loanloom.learning.blocks import Block, Blocks, AggregateSpec
from loanloom.learning.lbfgs import minimise
from loanloom.learning.lockstep import run_in_lockstep
from loanloom.learning.vectors import FEATURES_COL

# The loss is averaged over stacks (batches) of this many rows. A partition's last may be partial.
_STACK_SIZE = 128


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for a multilayer perceptron trained on standardised features with log loss.

    ``hidden`` lists the number of sigmoid units in each hidden layer. The score is the probability
    of class 1. ``seed`` defaults to the seed passed to the fit.
    """

    hidden: tuple[int, ...] = (8,)
    max_iterations: int = 100
    seed: int | None = None
    least_margin = 0.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden", tuple(self.hidden))
        if any(units < 1 for units in self.hidden):
            raise ValueError("a hidden layer has 1 unit or more")

    def pipeline(self, num_features: int) -> Pipeline:
        """Build the equivalent MLlib pipeline for ``num_features`` input features."""
        scaler = StandardScaler(
            withMean=True, inputCol=FEATURES_COL, outputCol="_standardised"
        )
        classifier = MultilayerPerceptronClassifier(featuresCol="_standardised")
        classifier.setLayers([num_features, *self.hidden, 2]).setMaxIter(
            self.max_iterations
        )
        if self.seed is not None:
            classifier.setSeed(self.seed)
        return Pipeline(stages=[scaler, classifier])


class FittedNetwork(NamedTuple):
    """A fitted network's layer sizes, weights and biases, and standardisation parameters."""

    sizes: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's log-odds of class 1."""
        inputs = ((feature_matrix - self.centres) * self.scales).T
        negative_logits, positive_logits = _forward_pass(
            _unpack_layers(self.sizes, self.weights), inputs
        )[-1]
        return positive_logits - negative_logits


def fit_networks(
    blocks: Blocks, jobs: Sequence[tuple[NetworkSettings, Sequence[int]]]
) -> list[FittedNetwork]:
    """Fit one network per (seeded settings, feature indices) job in shared passes over the data."""
    means, scales, total_weight = blocks.moments
    scales = scales * math.sqrt(1 - 1 / total_weight)
    (num_stacks,) = blocks.sum(lambda block: [_compute_stack_weights(block).sum()])
    feature_indices = [list(indices) for _, indices in jobs]
    layer_sizes = [(len(indices), *settings.hidden, 2) for settings, indices in jobs]

    def evaluate_block(
        requests: dict[int, np.ndarray], block: Block
    ) -> list[np.ndarray]:
        inputs = block.features - means[:, None]
        inputs *= scales[:, None]
        row_weights = _compute_stack_weights(block) / num_stacks
        return [
            _compute_gradient(
                _unpack_layers(layer_sizes[job], point),
                inputs[feature_indices[job]],
                block.labels,
                row_weights,
            )
            for job, point in requests.items()
        ]

    def aggregate_gradients(requests: dict[int, np.ndarray]) -> list[np.ndarray]:
        return blocks.sum(
            partial(evaluate_block, requests),
            [AggregateSpec(len(point) + 1) for point in requests.values()],
        )

    optimisers = [
        minimise(_initial_weights(sizes, settings.seed), settings.max_iterations)
        for (settings, _), sizes in zip(jobs, layer_sizes)
    ]
    return [
        FittedNetwork(np.array(sizes), weights, means[indices], scales[indices])
        for sizes, weights, indices in zip(
            layer_sizes,
            run_in_lockstep(optimisers, aggregate_gradients),
            feature_indices,
        )
    ]


@cache
def _initial_weights(layer_sizes: tuple[int, ...], seed: int) -> np.ndarray:
    """Return MLlib's random initial weights, obtained by fitting a model with zero iterations."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), layer_sizes[0])).alias(
        FEATURES_COL
    )
    dummy_df = (
        SparkSession.active()
        .range(1, numPartitions=1)
        .select(zero_vector, lit(0.0).alias("label"))
    )
    classifier = MultilayerPerceptronClassifier(
        layers=list(layer_sizes), maxIter=0, seed=seed
    )
    return classifier.fit(dummy_df).weights.toArray()


def _compute_stack_weights(block: Block) -> np.ndarray:
    """Return each row's weight as a fraction of a stack, allowing for a partial final stack."""
    remainder = block.partition_weight % _STACK_SIZE
    cumulative_weights = block.weight_before + block.weights.cumsum()
    remainder_weights = np.clip(
        cumulative_weights - (block.partition_weight - remainder), 0, block.weights
    )
    return (block.weights - remainder_weights) / _STACK_SIZE + remainder_weights / max(
        remainder, 1
    )


def _unpack_layers(layer_sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split flat weights into per-layer matrices with one row per input and a final bias row."""
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes)]
    )
    return [
        layer.reshape(-1, fan_out)
        for layer, fan_out in zip(np.split(weights, end_offsets), layer_sizes[1:])
    ]


def _forward_pass(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs and each layer's activations, one row per unit. The last layer is linear."""
    activations = [inputs]
    for layer in layers:
        logits = layer[:-1].T @ activations[-1]
        logits += layer[-1][:, None]
        activations.append(logits if layer is layers[-1] else _sigmoid(logits))
    return activations


def _compute_gradient(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    row_weights: np.ndarray,
) -> np.ndarray:
    """Compute a block's contribution to the gradient by backpropagation, with the loss appended."""
    *activations, (negative_logits, positive_logits) = _forward_pass(layers, inputs)
    margins = positive_logits - negative_logits
    losses = np.log1p(np.exp(-np.abs(margins))) + np.maximum(
        (1 - 2 * labels) * margins, 0
    )
    deltas = np.outer([-1, 1], row_weights * (_sigmoid(margins) - labels))
    parts = [[row_weights @ losses]]
    for layer, layer_inputs in zip(reversed(layers), reversed(activations)):
        parts += [deltas.sum(axis=1), (layer_inputs @ deltas.T).ravel()]
        if layer_inputs is not inputs:
            deltas = layer[:-1] @ deltas * layer_inputs * (1 - layer_inputs)
    return np.concatenate(parts[::-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))
