"""L-BFGS with MLlib's settings, implemented as a generator so that fits can share data passes."""

import logging
from collections import deque
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

TOLERANCE = 1e-6
_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_FALL, _FLATNESS = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    """The loss, directional derivative and gradient at a given step length."""

    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    point: np.ndarray, max_iterations: int
) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise a loss with L-BFGS, starting from ``point``, and return the final point.

    Yields each point to evaluate; the caller sends back its gradient with the loss appended.
    Stops after ``max_iterations`` or when the loss no longer decreases.
    """
    grad_and_loss = yield point
    gradient = grad_and_loss[:-1]
    loss = grad_and_loss[-1]
    iterations = 0
    history = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([np.inf], _CONVERGENCE_WINDOW)
    min_decrease = TOLERANCE * loss
    while iterations < max_iterations and max(recent_losses) - loss > min_decrease:
        if np.linalg.norm(gradient) <= max(TOLERANCE * loss, 1e-8):
            break
        direction = _compute_search_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        step_length = 1.0 if iterations else 1 / np.linalg.norm(direction)
        if accepted := (yield from _line_search(point, direction, start, step_length)):
            step = accepted.length * direction
            history.append((step, accepted.gradient - gradient))
            point = point + step
            gradient = accepted.gradient
            loss = accepted.loss
            recent_losses.append(loss)
            iterations += 1
        elif history:
            history.clear()
        else:
            break
    log.info(
        "L-BFGS took %d of %d iterations to a loss of %.6g",
        iterations,
        max_iterations,
        loss,
    )
    return point


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent steps and gradient changes."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _line_search(
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_length: float,
) -> Generator:
    """Return a trial point that satisfies the strong Wolfe conditions, or None if none is found."""

    def evaluate_step(step_length: float) -> Generator:
        grad_and_loss = yield point + step_length * direction
        return _LineSearchPoint(
            step_length,
            grad_and_loss[-1],
            grad_and_loss[:-1] @ direction,
            grad_and_loss[:-1],
        )

    def overshoots(trial: _LineSearchPoint) -> bool:
        armijo_bound = start.loss + _FALL * trial.length * start.slope
        return trial.loss > armijo_bound or trial.loss >= low.loss

    low = start
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        high = yield from evaluate_step(step_length)
        if overshoots(high):
            break
        if abs(high.slope) <= _FLATNESS * abs(start.slope):
            return high
        if high.slope >= 0:
            low, high = high, low
            break
        low, step_length = high, 1.5 * step_length
    else:
        return None
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        trial = yield from evaluate_step(
            _cubic_interpolate(*sorted((low, high), key=lambda bound: bound.length))
        )
        if overshoots(trial):
            high = trial
        elif abs(trial.slope) <= _FLATNESS * abs(start.slope):
            return trial
        else:
            low, high = trial, (
                low if trial.slope * (high.length - low.length) >= 0 else high
            )
    return None


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolant, clipped to the middle 80% of the interval."""
    span = right.length - left.length
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / span
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        backtrack_fraction = (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    return right.length - span * np.clip(
        np.nan_to_num(backtrack_fraction, nan=0.5), 0.1, 0.9
    )
