import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit, pmod, xxhash64

from loanloom.learning import examples as examples_module
from loanloom.learning.blocks import Blocks
from loanloom.learning.boosting import BoostingSettings
from loanloom.learning.classifiers import CLASSIFIERS, make_perceptron
from loanloom.learning.examples import Examples
from loanloom.learning.linear import HINGE, LinearSettings
from loanloom.learning.models import load_model
from loanloom.learning.scoring import Holdout
from loanloom.learning.vectors import assemble
from loanloom.operators.sampling import MissingClassError, oversample
from loanloom.plans.prediction import ApplicationSplit
from loanloom.queries import classification, features
from loanloom.sources.tables import read_table
from tests import independent_fit as numpy_fit
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a synthetic dataset whose label depends only on ``signal``."""
    signal, noise = (pmod(xxhash64("id", lit(salt)), 100) / 100 for salt in (1, 2))
    return spark.range(600).select(
        "id",
        (signal > 0.8).cast("int").alias("y"),
        signal.alias("signal"),
        noise.alias("noise"),
    )


def examples(df, sampling="none") -> Examples:
    return Examples(df, ["noise", "signal"], "y", "id", sampling)


def test_logistic_scores_match_maximum_likelihood_probabilities(spark, medium_dir):
    train, test = numpy_fit.split_applications(medium_dir)
    expected = numpy_fit.predict_probabilities(
        numpy_fit.rebalance_classes(train, "oversample"), test
    )
    scored = (
        classification.classify_logistic(spark, medium_dir)
        .toPandas()
        .set_index("sk_id_curr")
    )
    assert sorted(scored.index) == sorted(expected.index)
    assert (scored.score - expected).abs().mean() < 1e-3


@pytest.mark.parametrize(
    ("query", "classifier", "tolerance"),
    [
        (classification.classify_decision_tree, "decision_tree", 0.12),
        (classification.classify_random_forest, "random_forest", 0.05),
        (classification.classify_gradient_boost, "gradient_boost", 0.05),
    ],
)
def test_tree_model_auc_matches_reference(
    spark, medium_dir, query, classifier, tolerance
):
    train, test = numpy_fit.split_applications(medium_dir)
    scores = numpy_fit.predict_tree_scores(
        numpy_fit.rebalance_classes(train, "oversample"), test, classifier
    )
    expected = numpy_fit.compute_roc_auc(test.assign(label=test.target, score=scores))
    scored = query(spark, medium_dir).toPandas()
    assert dict(zip(scored.sk_id_curr, scored.label)) == dict(
        zip(test.sk_id_curr, test.target)
    )
    assert (scored.prediction == (scored.score > 0.5)).all()
    assert numpy_fit.compute_roc_auc(scored) == pytest.approx(expected, abs=tolerance)


def test_tree_on_weighted_rows_matches_tree_on_oversampled_rows(spark, medium_dir):
    split = ApplicationSplit(read_table(spark, medium_dir, "applications"))
    oversampled_df = assemble(oversample(split.train, "target"), split.features)
    tree = DecisionTreeClassifier(labelCol="target", seed=0).fit(oversampled_df)
    predictions = tree.transform(assemble(split.test, split.features)).collect()
    expected = [(row.sk_id_curr, float(row.probability[1])) for row in predictions]
    scored_df = classification.classify_decision_tree(spark, medium_dir)
    assert_rows(scored_df.select("sk_id_curr", "score"), expected)


def test_linear_svc_margins_match_reference(spark, medium_dir):
    train, test = numpy_fit.split_applications(medium_dir)
    margins = numpy_fit.predict_hinge_margins(
        numpy_fit.rebalance_classes(train, "oversample"), test
    )
    scores = margins.to_numpy()
    expected = numpy_fit.compute_roc_auc(test.assign(label=test.target, score=scores))
    scored = classification.classify_linear_svc(spark, medium_dir).toPandas()
    assert len(scored) == len(test)
    assert (scored.prediction == (scored.score > 0)).all()
    assert numpy_fit.compute_roc_auc(scored) == pytest.approx(expected, abs=0.02)
    assert (scored.set_index("sk_id_curr").score - margins).abs().mean() < 0.05


def test_scores_all_edge_case_applications(spark, awkward_dir):
    scored = classification.classify_decision_tree(spark, awkward_dir).toPandas()
    assert len(scored) == len(numpy_fit.split_applications(awkward_dir)[1])
    assert scored.score.between(0, 1).all()


def test_sampling_comparison_matches_reference(spark, medium_dir):
    train, test = numpy_fit.split_applications(medium_dir)
    results = classification.sampling_comparison(spark, medium_dir).collect()
    assert sorted(row.sampling for row in results) == [
        "none",
        "oversample",
        "undersample",
    ]
    for row in results:
        sample = numpy_fit.rebalance_classes(train, row.sampling)
        assert row.train_positives == sample.target.sum()
        assert row.train_negatives == len(sample) - sample.target.sum()
        expected = numpy_fit.compute_confusion_metrics(
            test, numpy_fit.predict_probabilities(sample, test)
        )
        assert all(
            abs(row[metric] - expected[metric]) <= 1
            for metric in ("tp", "fp", "fn", "tn")
        )


def test_refit_excludes_most_frequently_dropped_features(spark, medium_dir):
    train, test = numpy_fit.split_applications(medium_dir)
    refits = classification.refit_without_dropped(spark, medium_dir).collect()
    results = {row.classifier: row for row in refits}
    assert set(results) == set(CLASSIFIERS)
    assert all(
        row.n_kept == 18 and min(row.f1_all, row.f1_kept) > 0.3
        for row in results.values()
    )
    removed = results["logistic"].removed.split(",")
    scores = numpy_fit.predict_probabilities(
        numpy_fit.rebalance_classes(train, "oversample"), test, removed
    )
    expected = numpy_fit.compute_confusion_metrics(test, scores)["f1"]
    assert results["logistic"].f1_kept == pytest.approx(expected, abs=0.01)


def test_open_application_scores_match_reference(spark, medium_dir):
    feature_table = features.feature_table(spark, medium_dir).toPandas()
    train = numpy_fit.rebalance_classes(
        feature_table[feature_table.target.notna()], "oversample"
    )
    expected = numpy_fit.predict_probabilities(
        train, feature_table[feature_table.target.isna()]
    )
    scored = classification.score_open_applications(spark, medium_dir).toPandas()
    assert sorted(scored.sk_id_curr) == sorted(expected.index)
    assert (scored.set_index("sk_id_curr").score - expected).abs().mean() < 0.01


@pytest.mark.parametrize("classifier", [*CLASSIFIERS, make_perceptron(2)])
def test_save_and_load_preserves_predictions(rows, tmp_path, classifier):
    with examples(rows, "oversample") as train:
        model = train.fit(classifier, ["signal", "noise"])
    model.save(str(tmp_path / "model"))
    loaded_model = load_model(str(tmp_path / "model"))
    assert loaded_model.features == ("signal", "noise")
    assert_rows(loaded_model.predict(rows), model.predict(rows).collect())


def test_fit_is_independent_of_input_partitioning(rows):
    def fit_and_predict(num_partitions: int):
        with examples(rows.repartition(num_partitions), "oversample") as train:
            return train.fit("random_forest").predict(rows)

    assert_rows(fit_and_predict(2), fit_and_predict(7).collect())


@pytest.mark.parametrize("classifier", CLASSIFIERS)
def test_multi_partition_fit_is_independent_of_default_parallelism(
    rows, monkeypatch, classifier
):
    monkeypatch.setattr(examples_module, "MIN_PARTITION_VALUES", 150)

    def fit_and_predict(parallelism: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with examples(rows, "oversample") as train:
            assert train.vectors.rdd.getNumPartitions() == 3
            model = train.fit(classifier)
            assert train.evaluate(model).f1 > 0.95
            return model.predict(rows)

    assert_rows(fit_and_predict(2), fit_and_predict(64).collect())


def test_batched_linear_fits_share_passes_and_match_individual_fits(rows, monkeypatch):
    jobs = [
        (LinearSettings(penalty=0.1), ["signal"]),
        (LinearSettings(HINGE), ["noise", "signal"]),
    ]
    jobs.append((LinearSettings(), ["noise"]))
    passes, original_sum = [], Blocks.sum
    with examples(rows) as train:
        assert train.blocks.moments
        monkeypatch.setattr(
            Blocks,
            "sum",
            lambda *args: passes.append(len(batch)) or original_sum(*args),
        )
        models = []
        for batch in [jobs, *([job] for job in jobs)]:
            models += train.fit_together(batch)
    assert models[:3] == models[3:]
    assert passes.count(3) < passes.count(1) and passes.count(3) < 100


def test_batched_boosting_matches_individual_mllib_fits(spark, monkeypatch):
    monkeypatch.setattr(examples_module, "MIN_PARTITION_VALUES", 1000)
    # With fewer distinct values than bins, both implementations use the same split thresholds.
    a, b, c, noise = (pmod(xxhash64("id", lit(salt)), 20) for salt in range(4))
    label = (a + b / 2 + 3 * noise > 55).cast("int")
    df = spark.range(3000).withColumns({"y": label, "a": a, "b": b, "c": c})
    jobs = [
        (BoostingSettings(rounds=4, depth=3), ["a", "b", "c"]),
        (BoostingSettings(rounds=3, depth=2), ["c", "b"]),
    ]
    with Examples(df, ["a", "b", "c"], "y", "id", "oversample") as train:
        for model, (settings, feature_cols) in zip(train.fit_together(jobs), jobs):
            mllib_model = train.fit(
                GBTClassifier(maxIter=settings.rounds, maxDepth=settings.depth),
                feature_cols,
            )
            assert_rows(model.predict(df), mllib_model.predict(df).collect())


def test_logs_non_convergence_at_max_iterations(rows, caplog):
    with examples(rows) as train:
        train.fit(LinearSettings(HINGE))
        assert "not converged" not in caplog.text
        train.fit(LinearSettings(max_iterations=2))
        assert "not converged" in caplog.text


@pytest.mark.parametrize(
    "tree", ["decision_tree", lambda num_features: DecisionTreeClassifier()]
)
def test_scorer_excludes_dropped_features_and_caches_scores(rows, monkeypatch, tree):
    with Holdout(examples(rows), examples(rows)) as holdout:
        drop_sets = [frozenset({"noise"}), frozenset({"signal"})]
        without_noise, without_signal = holdout.scorer(tree)(drop_sets)
        assert without_noise > 0.95 > 0.5 > without_signal
        monkeypatch.delattr(Examples, "fit")
        monkeypatch.delattr(Examples, "fit_together")
        assert list(holdout.scorer(tree)(drop_sets[:1])) == [without_noise]
        assert holdout.train.vectors.is_cached
    assert not holdout.train.vectors.is_cached


def test_mllib_fits_run_lazily_when_cluster_is_saturated(rows, monkeypatch):
    fit_calls, original_fit = [], Examples.fit
    monkeypatch.setattr(
        Examples, "fit", lambda *args: fit_calls.append(args[2]) or original_fit(*args)
    )
    monkeypatch.setattr(examples_module, "MIN_PARTITION_VALUES", 150)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    with Holdout(examples(rows), examples(rows)) as holdout:
        scorer = holdout.scorer(DecisionTreeClassifier())
        next(scorer([frozenset({"noise"}), frozenset({"signal"})]))
    assert fit_calls == [["signal"]]


def test_fit_accepts_arbitrary_mllib_classifier(rows):
    with examples(rows, "undersample") as train:
        assert (
            train.evaluate(train.fit(NaiveBayes(modelType="gaussian"))).accuracy > 0.9
        )


def test_fit_rejects_single_class_input(rows):
    with pytest.raises(MissingClassError):
        examples(rows.where("y = 0")).fit("logistic")


def test_scoring_works_after_session_uses_observation(rows):
    rows.observe(Observation(), count("*")).collect()
    with examples(rows) as train:
        assert train.evaluate(train.fit("logistic")).f1 == 1
        assert train.evaluate(train.fit(LogisticRegression())).f1 == 1
