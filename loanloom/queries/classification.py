"""Queries that train classifiers and predict loan default."""

import logging
from itertools import batched

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.learning.classifiers import CLASSIFIERS
from loanloom.learning.examples import fit_predict
from loanloom.learning.scoring import Candidate
from loanloom.learning.traces import join_names
from loanloom.learning.vectors import FEATURES_COL, assemble, split_incomplete_rows
from loanloom.operators.drop_log import most_dropped
from loanloom.operators.sampling import SAMPLING_METHODS, filter_labelled
from loanloom.plans.features import build_feature_table
from loanloom.plans.lender import APPLICANT_ID, LABEL_COL
from loanloom.plans.prediction import ApplicationSplit, score_unlabelled, train_model
from loanloom.plans.selection import TEST_SCORE_SCHEMA
from loanloom.queries.shared_sql import known
from loanloom.sources.reports import create_report_df
from loanloom.sources.scratch import scratch_folder, write_table
from loanloom.sources.tables import read_table, read_tables
from loanloom.threads import run_in_parallel

log = logging.getLogger(__name__)

SCORECARD_FEATURES = (
    "ext_score_2",
    "amt_income",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "days_employed",
    "region_rating_city",
    "cnt_social_defaults",
    "cnt_children",
    "flag_email",
)
NUM_TOP_DROPPED_FEATURES = 5


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a scorecard feature vector per labelled application; quarantine incomplete rows."""
    applications = filter_labelled(
        read_table(spark, data_dir, "applications"), LABEL_COL
    )
    scorecard_df = applications.select(
        APPLICANT_ID, col(LABEL_COL).alias("label"), *SCORECARD_FEATURES
    )
    complete_df, incomplete_df = split_incomplete_rows(scorecard_df, SCORECARD_FEATURES)
    quarantined_df = write_table(
        incomplete_df, f"{scratch_folder(spark, 'vectors')}/incomplete"
    )
    log.info("%d applications lack a feature and are set aside", quarantined_df.count())
    return assemble(complete_df, SCORECARD_FEATURES).select(
        APPLICANT_ID, "label", vector_to_array(col(FEATURES_COL)).alias("features")
    )


FEATURE_VECTORS_SQL = f"""
SELECT sk_id_curr, target AS label, [{", ".join(SCORECARD_FEATURES)}]::DOUBLE[] AS features
FROM applications
WHERE target IN (0, 1) AND {known(f"COLUMNS({list(SCORECARD_FEATURES)})")} IS NOT NULL"""


def _classify(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    data_split = ApplicationSplit(read_table(spark, data_dir, "applications"))
    with data_split.training_examples() as train:
        predictions = fit_predict(classifier, train, data_split.test)
    return predictions.select(
        APPLICANT_ID, col(LABEL_COL).alias("label"), "score", "prediction"
    )


def classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probability of default for the test applications with logistic regression."""
    return _classify(spark, data_dir, "logistic")


def classify_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probability of default for the test applications with a decision tree."""
    return _classify(spark, data_dir, "decision_tree")


def classify_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probability of default for the test applications with a random forest."""
    return _classify(spark, data_dir, "random_forest")


def classify_gradient_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probability of default for the test applications with gradient-boosted trees."""
    return _classify(spark, data_dir, "gradient_boost")


def classify_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test applications by linear SVM margin; higher values indicate default."""
    return _classify(spark, data_dir, "linear_svc")


def sampling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression test metrics across methods of resampling the training set."""
    data_split = ApplicationSplit(read_table(spark, data_dir, "applications"))

    def evaluate_sampling_method(method: str) -> dict:
        with data_split.training_examples(method) as train:
            metrics = test.evaluate(train.fit("logistic"))
        return metrics.asDict() | {
            "sampling": method,
            "train_positives": train.counts.positives,
            "train_negatives": train.counts.negatives,
            "test_positives": test.counts.positives,
            "test_negatives": test.counts.negatives,
        }

    with data_split.test_examples() as test:
        rows = run_in_parallel(spark, evaluate_sampling_method, SAMPLING_METHODS)
    schema = (
        "sampling string, train_positives bigint, train_negatives bigint,"
        f" test_positives bigint, test_negatives bigint, {TEST_SCORE_SCHEMA}"
    )
    return create_report_df(spark, rows, schema)


def refit_without_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's F1 with and without the features most often dropped in past runs."""
    data_split = ApplicationSplit(read_table(spark, data_dir, "applications"))
    drop_log = read_table(spark, data_dir, "drop_log")
    removed_features = frozenset(
        most_dropped(drop_log, data_split.features, NUM_TOP_DROPPED_FEATURES)
    )
    with data_split.holdout() as holdout:
        drop_sets = frozenset(), removed_features
        candidates = [
            Candidate(name, dropped) for name in CLASSIFIERS for dropped in drop_sets
        ]
        rows = [
            {
                "classifier": name,
                "removed": join_names(removed_features),
                "n_kept": len(holdout.kept(removed_features)),
                "f1_all": baseline_metrics.f1,
                "f1_kept": reduced_metrics.f1,
            }
            for name, (baseline_metrics, reduced_metrics) in zip(
                CLASSIFIERS, batched(holdout.measure(candidates), 2)
            )
        ]
    schema = (
        "classifier string, removed string, n_kept int, f1_all double, f1_kept double"
    )
    return create_report_df(spark, rows, schema)


def score_open_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all features, then use it to score the unlabelled applications."""
    features_df = build_feature_table(read_tables(spark, data_dir)).rows
    scratch_dir = scratch_folder(spark, "scoring")
    train_model(features_df, f"{scratch_dir}/model")
    return score_unlabelled(
        features_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )
