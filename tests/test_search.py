"""Test hill climbing and simulated annealing using stub scorers instead of trained models."""

import math
import random
from itertools import count, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.learning.search import (
    SearchSettings,
    anneal,
    baseline,
    sample_neighbors,
    hill_climb,
)

FEATURES = [f"f{index:02d}" for index in range(20)]
DEFAULT_SETTINGS = SearchSettings()
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def make_stub_scorer(scores):
    """Return a scorer that lazily yields the given scores in order, one per candidate."""
    remaining = iter(scores)
    return lambda candidates: (next(remaining) for _ in candidates)


def rugged(candidates):
    """Score each feature subset deterministically, producing many ties and local optima."""
    return [
        random.Random(repr(sorted(dropped))).randrange(50, 58) / 100
        for dropped in candidates
    ]


@deterministic_settings
@given(size=st.integers(2, 8), off=st.integers(0, 7), seed=st.integers())
def test_neighbors_flip_distinct_features_and_keep_at_least_one(size, off, seed):
    features = FEATURES[:size]
    dropped = frozenset(features[: min(off, size - 1)])
    neighbors = sample_neighbors(
        features, dropped, DEFAULT_SETTINGS, random.Random(seed)
    )
    assert len(neighbors) == 5
    for neighbor in neighbors:
        assert len(neighbor ^ dropped) == min(5, size - 1)
        assert neighbor < set(features)


@pytest.mark.parametrize("search", [baseline, hill_climb, anneal])
def test_single_feature_is_not_dropped(search):
    (step,) = search(make_stub_scorer([0.5]), ["only"], DEFAULT_SETTINGS)
    assert step.current.dropped == frozenset()


@deterministic_settings
@given(seed=st.integers())
def test_annealing_follows_cooling_schedule_and_acceptance_rule(seed):
    steps = list(anneal(rugged, FEATURES, SearchSettings(seed)))
    for prev_step, step in pairwise(steps):
        chosen = step.trials[step.chosen]
        gain = chosen.score - prev_step.current.score
        assert step.temperature == pytest.approx(10 * 0.95 ** (step.number - 1))
        assert chosen.score == max(trial.score for trial in step.trials)
        accept_worse = gain < 0 and step.draw < math.exp(200 * gain / step.temperature)
        assert step.accepted == (gain > 0 or accept_worse)
        assert step.current == (chosen if step.accepted else prev_step.current)
        assert step.patience == (5 if step.accepted else prev_step.patience - 1)
    assert steps[-1].patience == 0 or steps[-1].number == 45


@pytest.mark.parametrize("search", [baseline, hill_climb, anneal])
@deterministic_settings
@given(seed=st.integers(), stop=st.integers(0, 50))
def test_search_resumes_from_any_step(search, seed, stop):
    steps = list(search(rugged, FEATURES, SearchSettings(seed)))
    completed = steps[: stop + 1]
    assert (
        completed + list(search(rugged, FEATURES, SearchSettings(seed), completed[-1]))
        == steps
    )


@pytest.mark.parametrize(
    "wrong", [{"flips": 0}, {"cooling": 1.0}, {"min_temperature": 0}]
)
def test_rejects_non_terminating_settings(wrong):
    with pytest.raises(ValueError):
        SearchSettings(**wrong)
