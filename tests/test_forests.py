import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import greatest, lit, pmod, xxhash64

from loanloom.learning import examples as examples_module
from loanloom.learning.blocks import Block, Blocks
from loanloom.learning.classifiers import describe_learner
from loanloom.learning.examples import Examples
from loanloom.learning.forests import ForestSettings, bootstrap
from tests.comparing import assert_rows

FEATURES = ["few", "many", "mostly_zero", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    a, b, c, noise = (pmod(xxhash64("id", lit(salt)), 1000) for salt in range(4))
    columns = [a % 7, b / 3, greatest(c - 700, lit(0)), lit(1)]
    label = (100 * (a % 7) + b + c + 2 * noise > 3000).cast("int")
    return spark.range(3000).withColumns({"y": label, **dict(zip(FEATURES, columns))})


@pytest.fixture
def train(rows, monkeypatch):
    monkeypatch.setattr(examples_module, "MIN_PARTITION_VALUES", 2000)
    with Examples(rows, FEATURES, "y", "id", "oversample") as examples:
        assert examples.partitions == 3
        yield examples


def trees_equal(left, right) -> bool:
    return all(map(np.array_equal, left.fitted, right.fitted))


def test_single_tree_matches_mllib_decision_tree(rows, train):
    jobs = [
        (ForestSettings(1, depth=5), FEATURES),
        (ForestSettings(1, depth=2), ["mostly_zero", "few"]),
    ]
    jobs.append((ForestSettings(1, depth=3), ["constant"]))
    for model, (settings, feature_cols) in zip(train.fit_together(jobs), jobs):
        mllib_model = train.fit(
            DecisionTreeClassifier(maxDepth=settings.depth), feature_cols
        )
        assert_rows(model.predict(rows), mllib_model.predict(rows).collect())


def test_batched_forests_use_one_pass_per_level_and_match_individual_fits(
    train, monkeypatch
):
    jobs = [
        (ForestSettings(), FEATURES),
        (ForestSettings(7, depth=3), ["many"]),
        (ForestSettings(1), ["many", "few"]),
    ]
    passes, original_sum = [], Blocks.sum
    monkeypatch.setattr(
        Blocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    models = train.fit_together(jobs)
    assert len(passes) == 5
    assert [model.n_trees for model in models] == [20, 7, 1]
    assert all(trees_equal(model, train.fit(*job)) for model, job in zip(models, jobs))


def test_forest_uses_fit_seed_unless_overridden(train):
    default_model, seeded_model = train.fit_together(
        [(ForestSettings(), FEATURES), (ForestSettings(seed=-3), FEATURES)], seed=1
    )
    assert not trees_equal(default_model, seeded_model)
    assert trees_equal(seeded_model, train.fit(ForestSettings(), seed=-3))
    assert describe_learner(ForestSettings(), 4, seed=1) != describe_learner(
        ForestSettings(), 4, seed=2
    )


@pytest.mark.parametrize("weight", [1.0, 11.0, 1e6])
def test_bootstrap_samples_weighted_rows_like_replicated_rows(weight):
    block = Block(
        np.arange(20_000, dtype=np.uint64), None, np.full(20_000, weight), None
    )
    sample_counts = bootstrap(block, trees=5, seed=0)
    assert sample_counts.mean() == pytest.approx(weight, rel=0.02)
    assert sample_counts.var() == pytest.approx(weight, rel=0.03)
    assert np.abs(np.corrcoef(sample_counts) - np.eye(5)).max() < 0.03
    tail_block = block._replace(
        numbers=block.numbers[700:], weights=block.weights[700:]
    )
    assert np.array_equal(
        bootstrap(tail_block, trees=5, seed=0), sample_counts[:, 700:]
    )


@pytest.mark.parametrize(
    "settings", [{"trees": 0}, {"depth": 11}, {"trees": 500, "depth": 10}]
)
def test_rejects_forest_with_zero_trees_or_too_many_leaves(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)
