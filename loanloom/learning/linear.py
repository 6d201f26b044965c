"""Train linear classifiers on many feature subsets at once using Newton's method.

MLlib fits one model at a time, taking 100 to 200 passes over the data. Each search step has
several similar models to fit, so this module computes the loss, gradient and Hessian of all of
them in a single aggregation and fits them all in 10 to 40 passes. Each model is numerically
independent of the others that share its passes.

The per-row cost of a pass is quadratic in the number of features. For thousands of features, use
an MLlib estimator in the search instead.
"""

import logging
import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from loanloom.learning.blocks import Block, Blocks, AggregateSpec
from loanloom.learning.lockstep import run_in_lockstep

log = logging.getLogger(__name__)

LOGISTIC, HINGE = "logistic", "hinge"
# The hinge loss has no curvature, so it is smoothed using each of these widths in turn.
HINGE_WIDTHS = tuple(2.0**-n for n in range(-1, 7))
# A fit has converged when a full Newton step is predicted to reduce the mean loss by less than this.
TOLERANCE = 1e-7
# Keeps the Hessian invertible when features are constant or collinear.
_DAMPING = 1e-9


@dataclass(frozen=True)
class LinearSettings:
    """Settings for a linear classifier with an intercept and ``LOGISTIC`` or ``HINGE`` loss.

    L2 regularisation adds ``penalty / 2`` times the squared weights of the standardised features to
    the mean loss. The score is the class 1 probability, or the margin for hinge loss. A score above
    ``threshold`` predicts 1; by default, any positive margin does.
    """

    loss: str = LOGISTIC
    penalty: float = 0.0
    threshold: float | None = None
    max_iterations: int = 100

    def __post_init__(self) -> None:
        if self.loss not in (LOGISTIC, HINGE):
            raise ValueError(
                f"unknown loss {self.loss!r}; choose {LOGISTIC} or {HINGE}"
            )
        if (
            self.loss == LOGISTIC
            and self.threshold is not None
            and not 0 < self.threshold < 1
        ):
            raise ValueError("a threshold of probabilities must lie between 0 and 1")

    @property
    def least_margin(self) -> float:
        """The margin at which the score reaches the threshold."""
        if self.threshold is None:
            return 0.0
        if self.loss == HINGE:
            return self.threshold
        return math.log(self.threshold / (1 - self.threshold))


class Hyperplane(NamedTuple):
    """A fitted classifier whose margin is the intercept plus a weighted sum of centred features."""

    intercept: float
    weights: list[float]
    centres: list[float]

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's margin for class 1."""
        return (feature_matrix - self.centres) @ self.weights + self.intercept


class _EvaluationPoint(NamedTuple):
    """The coefficients and smoothing width (None for logistic loss) at which to evaluate the loss."""

    coefficients: np.ndarray
    width: float | None


class _NewtonStep(NamedTuple):
    """The loss at a point, the Newton step from it, and twice the predicted decrease in loss."""

    loss: float
    step: np.ndarray
    gain: float


def fit_planes(
    blocks: Blocks, jobs: Sequence[tuple[LinearSettings, Sequence[int]]]
) -> list[Hyperplane]:
    """Fit one linear classifier per (settings, feature indices) job in shared passes over the data."""
    means, scales, total_weight = blocks.moments
    design_indices = [
        np.array([0, *(1 + i for i in feature_indices)]) for _, feature_indices in jobs
    ]

    def evaluate_block(
        requests: dict[int, _EvaluationPoint], block: Block
    ) -> list[np.ndarray]:
        signed_design = np.empty((1 + len(means), len(block.labels)))
        signed_design[0] = 2 * block.labels - 1
        np.subtract(block.features, means[:, None], out=signed_design[1:])
        signed_design[1:] *= scales[:, None]
        signed_design[1:] *= signed_design[0]
        row_weights = block.weights / total_weight
        return [
            _compute_loss_terms(signed_design, design_indices[job], row_weights, point)
            for job, point in requests.items()
        ]

    def compute_newton_steps(
        requests: dict[int, _EvaluationPoint],
    ) -> list[_NewtonStep]:
        aggregate_specs = [
            AggregateSpec(
                (len(coefs) + 2) * len(coefs),
                partial(_solve_newton_step, jobs[job][0].penalty, coefs),
            )
            for job, (coefs, _) in requests.items()
        ]
        return blocks.sum(partial(evaluate_block, requests), aggregate_specs)

    def build_hyperplane(coefficients: np.ndarray, indices: np.ndarray) -> Hyperplane:
        feature_indices = indices[1:] - 1
        weights = coefficients[1:] * scales[feature_indices]
        return Hyperplane(
            float(coefficients[0]), weights.tolist(), means[feature_indices].tolist()
        )

    optimisers = [
        _minimise_newton(settings, len(indices))
        for (settings, _), indices in zip(jobs, design_indices)
    ]
    return list(
        map(
            build_hyperplane,
            run_in_lockstep(optimisers, compute_newton_steps),
            design_indices,
        )
    )


def _compute_loss_terms(
    signed_design: np.ndarray,
    indices: np.ndarray,
    row_weights: np.ndarray,
    point: _EvaluationPoint,
) -> np.ndarray:
    """Return a block's contribution to the Hessian, with the gradient and loss as two extra rows."""
    design = signed_design.take(indices, axis=0)
    margins = point.coefficients @ design
    if point.width is None:
        # Use the odds of the less likely class to avoid overflow.
        odds = np.exp(-np.abs(margins))
        losses = np.log(1 + odds) - np.minimum(margins, 0)
        first_derivatives = -np.maximum(odds, margins < 0) / (1 + odds)
        second_derivatives = odds / (1 + odds) ** 2
    else:
        radius_squared = (1 - margins) ** 2 + point.width**2
        radius = np.sqrt(radius_squared)
        losses = (1 - margins + radius) / 2
        first_derivatives = -losses / radius
        second_derivatives = point.width**2 / (2 * radius_squared * radius)
    gradient = design @ (row_weights * first_derivatives)
    design *= np.sqrt(row_weights * second_derivatives)
    return np.vstack(
        [design @ design.T, gradient, np.full(len(indices), row_weights @ losses)]
    )


def _solve_newton_step(
    penalty: float, coefficients: np.ndarray, loss_terms: np.ndarray
) -> _NewtonStep:
    """Add the L2 penalty to the summed ``_compute_loss_terms`` output and solve for the step."""
    ridge = np.append(0, np.full(len(coefficients) - 1, penalty))
    gradient = loss_terms[-2] + ridge * coefficients
    step = np.linalg.solve(loss_terms[:-2] + np.diag(ridge + _DAMPING), gradient)
    return _NewtonStep(
        loss_terms[-1, 0] + ridge @ coefficients**2 / 2, step, gradient @ step
    )


def _minimise_newton(
    settings: LinearSettings, num_coefficients: int
) -> Generator[_EvaluationPoint, _NewtonStep, np.ndarray]:
    """Yield points to evaluate, receive a ``_NewtonStep`` for each, and return the coefficients."""
    coefficients = np.zeros(num_coefficients)
    iterations = 0
    for width in HINGE_WIDTHS if settings.loss == HINGE else [None]:
        # The smoothed hinge is an approximation, so a tolerance far below its error gains nothing.
        tolerance = TOLERANCE if width is None else width**2 / 100
        current = yield _EvaluationPoint(coefficients, width)
        while current.gain > 2 * tolerance:
            if iterations == settings.max_iterations:
                log.warning(
                    "%s has not converged; its loss is %.6g", settings, current.loss
                )
                return coefficients
            (previous_loss, step, gain), iterations = current, iterations + 1
            current = yield _EvaluationPoint(coefficients - step, width)
            while current.loss > previous_loss and gain > TOLERANCE:
                # Backtrack to the minimum of the quadratic that interpolates the two losses.
                shrink_factor = max(
                    gain / (2 * (current.loss - previous_loss + gain)), 0.05
                )
                step = step * shrink_factor
                gain = gain * shrink_factor
                current = yield _EvaluationPoint(coefficients - step, width)
            coefficients = coefficients - step
    log.debug(
        "%s converged in %d iterations to a loss of %.6g",
        settings,
        iterations,
        current.loss,
    )
    return coefficients
