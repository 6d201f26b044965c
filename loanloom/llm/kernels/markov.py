"""A discrete hidden Markov model with scaled forward-backward passes over batches of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loanloom.llm.common import ragged

# Total emission pseudocount per state, distributed according to the corpus unigram frequencies.
EMISSION_PRIOR = 2_000.0


class _PackedSequences:
    """A time-major layout of sequences, longest first, so each time step is one array operation.

    ``places`` holds the original symbol indices in packed order, and ``steps`` holds the
    ``(start, end)`` bounds of each time step. Active sequences always form a prefix of the batch.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        bounds = ragged.lengths_to_offsets(batch_sizes)
        step = ragged.offsets_to_row_ids(bounds)
        starts = offsets[np.argsort(-lengths)]
        self.places = starts[np.arange(bounds[-1]) - bounds[step]] + step
        self.steps = list(pairwise(bounds.tolist()))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, num_states: int, unigram: np.ndarray, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with sticky transitions and randomly perturbed unigram emissions."""
        emissions = unigram * np.random.default_rng(seed).lognormal(
            size=(num_states, len(unigram))
        )
        transitions = 0.9 * np.eye(num_states) + 0.1 / num_states
        return cls(
            np.full(num_states, 1 / num_states), transitions, _normalize(emissions)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, unigram: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step: estimate a smoothed model from summed ``expected_counts``."""
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            _normalize(start[:, 0] + 1),
            _normalize(transitions + 1),
            _normalize(emissions + EMISSION_PRIOR * unigram),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The shape of the array returned by ``expected_counts``."""
        num_states, num_symbols = self.emissions.shape
        return num_states, 1 + num_states + num_symbols

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        layout = _PackedSequences(offsets)
        transposed = self.transitions.T.copy()
        ones = np.ones(len(self.start))
        packed_symbols = symbols[layout.places]
        scales = np.empty(len(symbols))
        predicted = self.start[:, None]
        for start, end in layout.steps:
            alpha = self.emissions.take(packed_symbols[start:end], axis=1)
            alpha *= predicted[:, : end - start]
            alpha /= np.dot(ones, alpha, out=scales[start:end])
            predicted = transposed @ alpha
        log_scales = np.empty(len(symbols))
        log_scales[layout.places] = np.log10(scales)
        return ragged.row_sums(log_scales, offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step: return one row of start, transition and emission counts per state."""
        layout = _PackedSequences(offsets)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(len(transitions), np.float32)
        packed_symbols = symbols[layout.places].astype(np.intp)
        # The forward pass rescales these probabilities in place for use in the backward pass.
        emission_probs = np.ascontiguousarray(self.emissions.T, np.float32).take(
            packed_symbols, axis=0
        )
        posteriors = np.empty_like(emission_probs)
        predicted = self.start.astype(np.float32)[None, :]
        for start, end in layout.steps:
            predicted = predicted[: end - start]
            step_probs = emission_probs[start:end]
            step_probs /= ((predicted * step_probs) @ ones)[:, None]
            predicted = (
                np.multiply(predicted, step_probs, out=posteriors[start:end])
                @ transitions
            )

        transition_weights = np.zeros(transitions.shape)
        for (prev_start, _), (start, end) in reversed(list(pairwise(layout.steps))):
            active = slice(prev_start, prev_start + end - start)
            next_probs = emission_probs[start:end]
            transition_weights += posteriors[active].T @ next_probs
            beta = next_probs @ transitions.T
            posteriors[active] *= beta
            emission_probs[active] *= beta

        starts = posteriors[slice(*layout.steps[0])].sum(axis=0, dtype=float)
        emissions = [
            np.bincount(packed_symbols, gamma, self.emissions.shape[1])
            for gamma in posteriors.T
        ]
        return np.hstack(
            [starts[:, None], transition_weights * self.transitions, emissions]
        )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
