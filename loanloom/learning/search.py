"""Hill climbing, simulated annealing and joint tuning over feature subsets.

A subset is represented by its dropped features. A search strategy only selects which subsets
to try next; the scorer fits and evaluates them on the cluster.
"""

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

DroppedFeatures = frozenset[str]
# Maps subsets to scores. Joint tuning also passes one hyperparameter value per subset.
Scorer = Callable[..., Iterable[float]]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for neighbour sampling and the annealing schedule."""

    seed: int = 0
    neighbors: int = 5
    flips: int = 5
    temperature: float = 10.0
    cooling: float = 0.95
    min_temperature: float = 1.0
    patience: int = 5
    # Scales score differences, which are on the order of 0.01, to match the temperature.
    score_scale: float = 200.0

    def __post_init__(self) -> None:
        if min(self.neighbors, self.flips, self.patience) < 1:
            raise ValueError("neighbors, flips and patience must be at least 1")
        if not 0 < self.cooling < 1 or self.min_temperature <= 0:
            raise ValueError(
                "cooling must lie between 0 and 1, and min_temperature above 0"
            )

    def temperature_at(self, step_no: int) -> float:
        """Return the temperature at the given 1-based step."""
        return self.temperature * self.cooling ** (step_no - 1)

    def chance_to_move(self, gain: float, temperature: float) -> float:
        """Return the annealing acceptance probability for a score change of ``gain``."""
        if gain < 0:
            return math.exp(self.score_scale * gain / temperature)
        return 1.0 if gain > 0 else 0.0

    def random_at(self, step_no: int) -> random.Random:
        """Return an RNG seeded per step, so a resumed search matches an uninterrupted one."""
        return random.Random(f"{self.seed}:{step_no}")


@dataclass(frozen=True)
class Trial:
    """A feature subset and its score, plus the model's depth or penalty when tuning."""

    dropped: DroppedFeatures
    score: float
    setting: float | None = None


@dataclass(frozen=True)
class SearchStep:
    """One search iteration. Step 0 scores the full feature set.

    ``chosen`` is the index of the trial proposed as the next move, and ``current`` is the
    solution after this step. ``patience`` is the remaining number of steps allowed without an
    accepted move. ``temperature`` and ``draw`` apply only to annealing.
    """

    number: int
    trials: tuple[Trial, ...]
    chosen: int | None
    accepted: bool
    current: Trial
    patience: int | None = None
    temperature: float | None = None
    draw: float | None = None


def sample_neighbors(
    features: Sequence[str],
    dropped: DroppedFeatures,
    settings: SearchSettings,
    rng: random.Random,
) -> list[DroppedFeatures]:
    """Sample subsets that differ from the current one in ``flips`` features and keep at least one.

    ``flips`` is capped at ``len(features) - 1``, so a single feature has no neighbours.
    """
    flips = min(settings.flips, len(features) - 1)
    neighbors = []
    while flips > 0 and len(neighbors) < settings.neighbors:
        candidate = dropped.symmetric_difference(rng.sample(sorted(features), flips))
        if len(candidate) < len(features):
            neighbors.append(candidate)
    return neighbors


def _evaluate_candidates(
    score: Scorer, candidates: Sequence[DroppedFeatures]
) -> Iterator[Trial]:
    return map(Trial, candidates, score(candidates))


def _start(score: Scorer, patience: int | None = None) -> SearchStep:
    (baseline_trial,) = _evaluate_candidates(score, [DroppedFeatures()])
    return SearchStep(0, (baseline_trial,), 0, True, baseline_trial, patience)


def _find_first_improvement(
    step_no: int, trials: Iterable[Trial], current: Trial
) -> SearchStep:
    evaluated = []
    for trial in trials:
        evaluated.append(trial)
        if trial.score > current.score:
            return SearchStep(
                step_no, tuple(evaluated), len(evaluated) - 1, True, trial
            )
    return SearchStep(step_no, tuple(evaluated), None, False, current)


def baseline(
    score: Scorer,
    features: Sequence[str],
    settings: SearchSettings,
    after: SearchStep | None = None,
) -> Iterator[SearchStep]:
    """Score the full feature set without searching."""
    if after is None:
        yield _start(score)


def hill_climb(
    score: Scorer,
    features: Sequence[str],
    settings: SearchSettings,
    after: SearchStep | None = None,
) -> Iterator[SearchStep]:
    """Run first-improvement hill climbing until no sampled neighbour scores strictly higher.

    Yields every step. If ``after`` is given, resumes from that step.
    """
    step = after or _start(score)
    if after is None:
        yield step
    while step.accepted and len(features) > 1:
        step_no, current = step.number + 1, step.current
        neighbors = sample_neighbors(
            features, current.dropped, settings, settings.random_at(step_no)
        )
        step = _find_first_improvement(
            step_no, _evaluate_candidates(score, neighbors), current
        )
        yield step


def anneal(
    score: Scorer,
    features: Sequence[str],
    settings: SearchSettings,
    after: SearchStep | None = None,
) -> Iterator[SearchStep]:
    """Run simulated annealing, proposing the best sampled neighbour at each step.

    Better scores are always accepted, equal scores never, and worse scores with a probability
    that falls with the temperature. The search stops after ``patience`` consecutive rejections
    or below ``min_temperature``, so the final solution may not be the best one seen.

    Yields every step. If ``after`` is given, resumes from that step.
    """
    step = after or _start(score, settings.patience)
    if after is None:
        yield step
    while step.patience and len(features) > 1:
        step_no, current = step.number + 1, step.current
        temperature = settings.temperature_at(step_no)
        if temperature < settings.min_temperature:
            return
        rng = settings.random_at(step_no)
        trials = tuple(
            _evaluate_candidates(
                score, sample_neighbors(features, current.dropped, settings, rng)
            )
        )
        draw = rng.random()
        best_score = max(trial.score for trial in trials)
        best_idx = rng.choice(
            [i for i, trial in enumerate(trials) if trial.score == best_score]
        )
        accepted = draw < settings.chance_to_move(
            best_score - current.score, temperature
        )
        if accepted:
            current = trials[best_idx]
            patience = settings.patience
        else:
            patience = step.patience - 1
        step = SearchStep(
            step_no, trials, best_idx, accepted, current, patience, temperature, draw
        )
        yield step


def tune_jointly(
    score: Scorer,
    features: Sequence[str],
    settings: SearchSettings,
    after: SearchStep | None = None,
    *,
    values: Sequence[float],
) -> Iterator[SearchStep]:
    """Hill-climb over feature subsets on odd steps and hyperparameter ``values`` on even steps.

    Starts from the first value and stops when neither kind of step improves the score. Yields
    every step. If ``after`` is given, resumes from that step.
    """

    def run_trials(
        subsets: Sequence[DroppedFeatures], param_values: Sequence[float]
    ) -> Iterator[Trial]:
        return map(Trial, subsets, score(subsets, param_values), param_values)

    step = after
    if step is None:
        (baseline_trial,) = run_trials([DroppedFeatures()], values[:1])
        step = SearchStep(0, (baseline_trial,), 0, True, baseline_trial, patience=2)
        yield step
    while step.patience:
        step_no, current = step.number + 1, step.current
        if step_no % 2:
            rng = settings.random_at(step_no)
            subsets = sample_neighbors(features, current.dropped, settings, rng)
            param_values = [current.setting] * len(subsets)
        else:
            param_values = [value for value in values if value != current.setting]
            subsets = [current.dropped] * len(param_values)
        next_step = _find_first_improvement(
            step_no, run_trials(subsets, param_values), current
        )
        step = replace(
            next_step, patience=2 if next_step.accepted else step.patience - 1
        )
        yield step


STRATEGIES = {
    "baseline": baseline,
    "hill_climb": hill_climb,
    "simulated_annealing": anneal,
    "joint_tuning": tune_jointly,
}
