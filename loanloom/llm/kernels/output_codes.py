"""Error-correcting output codes with loss-weighted decoding (Escalera et al., 2008)."""

import math
from dataclasses import dataclass

import numpy as np

from loanloom.llm.common.logistic import fit_logistic

MAX_EXHAUSTIVE_CLASSES = 6
_NUM_RANDOM_CODE_TRIALS = 200


def build_codebook(num_classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per class and one binary split per column.

    Up to ``MAX_EXHAUSTIVE_CLASSES`` classes, every possible split is used. Above that, random
    balanced codes are sampled and the one with the largest minimum Hamming distance is chosen.
    """
    if num_classes <= MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 1 << max(num_classes - 1, 0))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(num_classes)
    balanced = np.tile(
        np.resize([1, -1], num_classes)[:, None], math.ceil(8 * math.log2(num_classes))
    )
    candidates = (
        rng.permuted(balanced, axis=0) for _ in range(_NUM_RANDOM_CODE_TRIALS)
    )
    return max(candidates, key=least_distance)


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min())


def bit_reliabilities(
    code: np.ndarray, logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the smoothed accuracy of each bit per class, normalized so each row has mean 1."""
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, labels, logits * code[labels] > 0)
    return correct_counts * code.shape[1] / correct_counts.sum(axis=1, keepdims=True)


def codeword_distances(
    code: np.ndarray, reliabilities: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return the distance from each row of per-bit logits to each codeword.

    The distance is the logistic loss of the codeword's bits, weighted by per-class reliability.
    """
    losses = np.logaddexp(0, -logits) @ (reliabilities * (code > 0)).T
    losses += np.logaddexp(0, logits) @ (reliabilities * (code < 0)).T
    # Avoid overcounting: codewords differ in about half their bits, all based on the same evidence.
    return losses / max(code.shape[1] / 2, 1)


def decode(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's nearest class, its probability and its margin over the runner-up.

    Probabilities are a softmax over negative distances. Requires at least two classes.
    """
    gaps = np.sort(distances, axis=1) - distances.min(axis=1, keepdims=True)
    return distances.argmin(axis=1), 1 / np.exp(-gaps).sum(axis=1), gaps[:, 1]


@dataclass(frozen=True)
class Decoder:
    """Decodes the raw scores of the per-bit classifiers into class predictions.

    Each bit's calibrated logit is ``slope * score + bias``.
    """

    code: np.ndarray
    slopes: np.ndarray
    biases: np.ndarray
    reliabilities: np.ndarray
    usual_leads: np.ndarray

    @classmethod
    def fit(cls, code: np.ndarray, scores: np.ndarray, labels: np.ndarray) -> "Decoder":
        """Calibrate a decoder on labeled examples."""
        coefficients = [
            fit_logistic(
                np.column_stack([bit_scores, np.ones(len(bit_scores))]),
                bits > 0,
                np.array([1, 0]),
            )
            for bit_scores, bits in zip(scores.T, code[labels].T)
        ]
        slopes, biases = np.transpose(coefficients)
        logits = scores * slopes + biases
        reliabilities = bit_reliabilities(code, logits, labels)
        margins = decode(codeword_distances(code, reliabilities, logits))[2]
        class_counts = np.maximum(np.bincount(labels, minlength=len(code)), 1)
        mean_margins = np.bincount(labels, margins, len(code)) / class_counts
        return cls(code, slopes, biases, reliabilities, mean_margins)

    def __call__(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predict as in ``decode``, with margins relative to the predicted class's mean margin."""
        logits = scores * self.slopes + self.biases
        predictions, probs, margins = decode(
            codeword_distances(self.code, self.reliabilities, logits)
        )
        return (
            predictions,
            probs,
            margins / np.maximum(self.usual_leads[predictions], 1),
        )
