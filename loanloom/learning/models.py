"""Fitted classifiers, with support for scoring, saving and loading."""

import logging
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, lit, nanvl, raise_error

from loanloom.functions.values import named
from loanloom.learning.blocks import to_matrix
from loanloom.learning.boosting import BoostingSettings, BoostedTrees
from loanloom.learning.forests import ForestSettings, VotingTrees
from loanloom.learning.linear import LOGISTIC, LinearSettings, Hyperplane
from loanloom.learning.networks import FittedNetwork, NetworkSettings
from loanloom.learning.vectors import FEATURES_COL, assemble
from loanloom.shipping import ship_package
from loanloom.sources import files

log = logging.getLogger(__name__)

_MODEL_FILE = "model.json"
_STORED_NAMES = f"metadata,stages,{_MODEL_FILE}"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear classifier and its ordered feature names."""

    features: tuple[str, ...]
    settings: LinearSettings
    fitted: Hyperplane
    n_trees = 0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add score and prediction columns. Missing feature values raise an error."""
        intercept, weights, means = self.fitted
        centred = [named(name) - mean for name, mean in zip(self.features, means)]
        terms = [value * weight for value, weight in zip(centred, weights)]
        margin = nanvl(_balanced_sum([lit(intercept), *terms]), lit(None))
        margin = coalesce(margin, raise_error("a feature is null or NaN"))
        return _with_scores(
            df, margin, self.settings.least_margin, self.settings.loss == LOGISTIC
        )

    def save(self, path: str) -> None:
        """Save the model as JSON in the ``path`` directory, overwriting any existing model."""
        _write_model(path, self, plane=self.fitted)


@dataclass(frozen=True)
class TreeModel:
    """A fitted boosted or voting tree ensemble and its ordered feature names."""

    features: tuple[str, ...]
    settings: BoostingSettings | ForestSettings
    fitted: BoostedTrees | VotingTrees

    @property
    def n_trees(self) -> int:
        """The number of trees in the model."""
        return len(self.fitted.values)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add score and prediction columns. Missing feature values raise an error."""
        return _score_in_batches(df, self, isinstance(self.settings, BoostingSettings))

    def save(self, path: str) -> None:
        """Save the model as JSON in the ``path`` directory, overwriting any existing model."""
        _write_model(path, self, trees=[field.tolist() for field in self.fitted])


@dataclass(frozen=True)
class NetworkModel:
    """A fitted multilayer perceptron and its ordered feature names."""

    features: tuple[str, ...]
    settings: NetworkSettings
    fitted: FittedNetwork
    n_trees = 0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add score and prediction columns. Missing feature values raise an error."""
        return _score_in_batches(df, self, log_odds=True)

    def save(self, path: str) -> None:
        """Save the model as JSON in the ``path`` directory, overwriting any existing model."""
        _write_model(path, self, layers=[field.tolist() for field in self.fitted])


@dataclass(frozen=True)
class MLlibModel:
    """The fitted pipeline stages of an MLlib classifier and its ordered feature names."""

    features: tuple[str, ...]
    stages: list[Transformer]

    @property
    def n_trees(self) -> int:
        """The number of trees in the model."""
        classifier = self.stages[-1]
        return len(getattr(classifier, "treeWeights", [])) or int(
            hasattr(classifier, "depth")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add score and prediction columns. Missing feature values raise an error.

        The score is the probability of class 1, or the margin if the model has no probabilities.
        """
        return self.predict_vectors(assemble(df, self.features))

    def predict_vectors(self, assembled_df: DataFrame) -> DataFrame:
        """Add score and prediction columns to a DataFrame of assembled feature vectors."""
        classifier = self.stages[-1]
        if isinstance(classifier, ProbabilisticClassificationModel):
            score_col = classifier.getProbabilityCol()
        else:
            score_col = classifier.getRawPredictionCol()
        return (
            PipelineModel(self.stages)
            .transform(assembled_df)
            .select(
                *(named(name) for name in assembled_df.columns if name != FEATURES_COL),
                vector_to_array(col(score_col))[1].alias("score"),
                col(classifier.getPredictionCol()).cast("int").alias("prediction"),
            )
        )

    def save(self, path: str) -> None:
        """Save the model as an MLlib pipeline, overwriting any existing model."""
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol=FEATURES_COL
        )
        writer = PipelineModel([assembler, *self.stages]).write()
        files.check_safe_to_overwrite(writer.sparkSession, path, _STORED_NAMES)
        writer.overwrite().save(path)


NativeModel = LinearModel | TreeModel | NetworkModel
Model = NativeModel | MLlibModel


def load_model(path: str) -> Model:
    """Load a saved native or MLlib model."""
    payload = files.read_json(SparkSession.active(), f"{path}/{_MODEL_FILE}")
    if payload is None:
        assembler, *stages = PipelineModel.load(path).stages
        return MLlibModel(tuple(assembler.getInputCols()), stages)
    features = tuple(payload["features"])
    settings = payload["settings"]
    if "plane" in payload:
        return LinearModel(
            features, LinearSettings(**settings), Hyperplane(*payload["plane"])
        )
    if "layers" in payload:
        return NetworkModel(
            features,
            NetworkSettings(**settings),
            FittedNetwork(*map(np.array, payload["layers"])),
        )
    settings_cls, trees_cls = (
        (BoostingSettings, BoostedTrees)
        if "rounds" in settings
        else (ForestSettings, VotingTrees)
    )
    return TreeModel(
        features, settings_cls(**settings), trees_cls(*map(np.array, payload["trees"]))
    )


def drop_summary(model: Transformer) -> None:
    """Log convergence statistics and drop the training summary so it is not sent to scoring tasks.

    The summary references the SparkSession, which Spark cannot serialise once an ``Observation``
    has been used in it. PySpark has no API for clearing the summary.
    """
    if getattr(model, "hasSummary", False):
        if model.hasParam("maxIter"):
            summary = model.summary() if callable(model.summary) else model.summary
            stats = (
                summary.totalIterations,
                model.getMaxIter(),
                summary.objectiveHistory[-1],
            )
            log.info("%s took %d of %d iterations to a loss of %.6g", model.uid, *stats)
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())


def _write_model(path: str, model: NativeModel, **fitted_params: object) -> None:
    spark = SparkSession.active()
    files.check_safe_to_overwrite(spark, path, _STORED_NAMES)
    payload = {
        "features": model.features,
        "settings": asdict(model.settings),
        **fitted_params,
    }
    files.write_json(spark, f"{path}/{_MODEL_FILE}", payload)


def _score_in_batches(df: DataFrame, model: NativeModel, log_odds: bool) -> DataFrame:
    ship_package(df.sparkSession)

    @arrow_udf("double")
    def margin_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(model.fitted.margins(to_matrix(columns)))

    feature_cols = (named(name).cast("double") for name in model.features)
    return _with_scores(
        df, margin_udf(*feature_cols), model.settings.least_margin, log_odds
    )


def _with_scores(
    df: DataFrame, margin: Column, margin_threshold: float, log_odds: bool
) -> DataFrame:
    score = col("score")
    return df.withColumn("score", margin).withColumns(
        {
            "score": 1 / (1 + exp(-score)) if log_odds else score,
            "prediction": (score > margin_threshold).cast("int"),
        }
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced expression tree, since a deep chain is slow to plan on wide tables."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
