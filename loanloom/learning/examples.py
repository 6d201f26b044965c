"""Labelled datasets, vectorised and cached once for reuse across model training and evaluation."""

import math
import threading
from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from loanloom.functions.scores import CONFUSION_CELLS, confusion_counts
from loanloom.functions.values import named
from loanloom.learning.blocks import Block, Blocks
from loanloom.learning.boosting import BoostingSettings, fit_trees
from loanloom.learning.classifiers import (
    Learner,
    NativeLearner,
    build_stages,
    resolve,
    with_default_seed,
)
from loanloom.learning.forests import ForestSettings, fit_forests
from loanloom.learning.linear import LinearSettings, fit_planes
from loanloom.learning.models import (
    LinearModel,
    MLlibModel,
    Model,
    NetworkModel,
    NativeModel,
    TreeModel,
    drop_summary,
)
from loanloom.learning.networks import NetworkSettings, fit_networks
from loanloom.learning.vectors import FEATURES_COL, assemble, slice_features
from loanloom.operators.sampling import (
    ClassCounts,
    validate_sampling_method,
    count_classes,
    filter_labelled,
    replicate_rows,
    undersample,
)
from loanloom.sources.scratch import checkpoint

MIN_PARTITION_VALUES = 250_000
MAX_PARTITION_VALUES = 8_000_000
# MLlib sums partition gradients in arrival order, which is nondeterministic beyond two partitions.
MAX_MLLIB_NETWORK_PARTITIONS = 2
# Marks the label as binary, which saves each fit a pass to infer the number of classes.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_NATIVE_TRAINERS = {
    LinearSettings: (fit_planes, LinearModel),
    ForestSettings: (fit_forests, TreeModel),
    BoostingSettings: (fit_trees, TreeModel),
    NetworkSettings: (fit_networks, NetworkModel),
}


def compute_num_partitions(num_values: int) -> int:
    """Return the partition count for ``num_values`` feature values.

    Partition count and size both grow with the data, up to 64 MB per partition. Sampling is
    seeded per partition, so the count must not depend on the cluster.
    """
    balanced_count = math.sqrt(num_values / MIN_PARTITION_VALUES)
    return math.ceil(max(1, balanced_count, num_values / MAX_PARTITION_VALUES))


class Examples:
    """A dataset of the rows labelled 0 or 1. Use it as a context manager to release cached data.

    Rows are partitioned and sorted by id, so the same rows produce the same model regardless of
    the input file layout.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str,
        sampling: str = "none",
        seed: int = 0,
        counts: ClassCounts | None = None,
    ):
        """Prepare the dataset, rebalancing the classes according to ``sampling``.

        Oversampling weights rows instead of replicating them. Pass precomputed class ``counts``
        to skip the counting pass.
        """
        validate_sampling_method(sampling)
        df, weight = filter_labelled(df, label), lit(1)
        if sampling == "undersample":
            df = undersample(df, label, seed, [id_col], counts)
            counts = None
        self.counts = unweighted_counts = counts or count_classes(df, label)
        if sampling == "oversample":
            self.counts = unweighted_counts.require_both().oversampled()
            weight = when(col(label) == 1, unweighted_counts.positive_copies).otherwise(
                1
            )

        self.spark = df.sparkSession
        self.features = tuple(features)
        self.partitions = compute_num_partitions(
            unweighted_counts.total * len(features)
        )
        partitioned_df = df.repartition(self.partitions, id_col).sortWithinPartitions(
            id_col
        )
        self._rows = partitioned_df.select(
            col(label).cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
            weight.cast("double").alias("weight"),
            *(
                named(name).cast("double").alias(f"_{i}")
                for i, name in enumerate(features)
            ),
        )
        self._vectors = self._blocks = None
        self._caching = threading.Lock()
        self._cached = ExitStack()

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.close()

    @property
    def vectors(self) -> DataFrame:
        """The cached DataFrame of labels, weights and feature vectors used by MLlib."""
        with self._caching:
            if self._vectors is None:
                assembled_df = assemble(self._rows, self._rows.columns[2:])
                # Checkpoint to truncate the lineage, which every training pass sends to its tasks.
                # Partitions lost with an executor are then reread instead of reshuffled.
                self._vectors = checkpoint(
                    assembled_df.select("label", "weight", FEATURES_COL)
                ).persist()
                self._cached.callback(self._vectors.unpersist)
            return self._vectors

    @property
    def blocks(self) -> Blocks:
        """The cached blocks of labels, weights and features used by the native learners."""
        with self._caching:
            if self._blocks is None:
                self._blocks = Blocks.of(self._rows)
                self._cached.callback(self._blocks.release)
            return self._blocks

    @cached_property
    def fingerprint(self) -> str:
        """A checksum of the labels, weights and feature values, independent of row order."""
        return str(
            self._rows.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).collect()[0][0]
        )

    def resolve(self, learner: Learner) -> Learner:
        """Resolve the learner implementation for this dataset. Networks use MLlib on small data."""
        if (
            isinstance(learner, NetworkSettings)
            and self.partitions <= MAX_MLLIB_NETWORK_PARTITIONS
        ):
            return learner.pipeline
        return resolve(learner)

    def fit(
        self, learner: Learner, features: Sequence[str] | None = None, seed: int = 0
    ) -> Model:
        """Fit a classifier on the given features, or on all features by default."""
        learner = self.resolve(learner)
        features = self.features if features is None else tuple(features)
        if isinstance(learner, NativeLearner):
            return self.fit_together([(learner, features)], seed)[0]
        self.counts.require_both()
        train_df = slice_features(self.vectors, self.features, features)
        *preprocessors, classifier = build_stages(learner, len(features), seed)
        # Bootstrapping samples replicas independently, but keeps or drops a weighted row as a whole.
        if (
            preprocessors
            or classifier.hasParam("bootstrap")
            or not classifier.hasParam("weightCol")
        ):
            train_df = replicate_rows(train_df, col("weight"))
        else:
            classifier.setWeightCol("weight")
        stages = Pipeline(stages=[*preprocessors, classifier]).fit(train_df).stages
        drop_summary(stages[-1])
        return MLlibModel(features, stages)

    def fit_together(
        self, jobs: Sequence[tuple[NativeLearner, Sequence[str]]], seed: int = 0
    ) -> list[NativeModel]:
        """Fit classifiers of one type, each on its own features, in shared passes over the data."""
        self.counts.require_both()
        (learner_type,) = {type(learner) for learner, _ in jobs}
        fit_fn, model_cls = _NATIVE_TRAINERS[learner_type]
        results = fit_fn(
            self.blocks,
            [
                (with_default_seed(learner, seed), self._places(cols))
                for learner, cols in jobs
            ],
        )
        return [
            model_cls(tuple(cols), learner, fitted)
            for (learner, cols), fitted in zip(jobs, results)
        ]

    def evaluate(self, model: Model) -> Row:
        """Return the model's unweighted tp, fp, fn, tn, accuracy and f1, along with its n_trees."""
        if isinstance(model, NativeModel):
            return self.evaluate_together([model])[0]
        predictions_df = model.predict_vectors(
            slice_features(self.vectors, self.features, model.features)
        )
        return _build_metrics_row(
            model, *predictions_df.agg(*confusion_counts()[1:]).collect()[0]
        )

    def evaluate_together(self, models: Sequence[NativeModel]) -> list[Row]:
        """Compute the ``evaluate`` metrics for several models in a single pass."""
        predictors = [
            (self._places(m.features), m.fitted, m.settings.least_margin)
            for m in models
        ]

        def compute_confusion_counts(block: Block) -> list[np.ndarray]:
            counts = []
            for feature_indices, fitted, margin_threshold in predictors:
                predictions = (
                    fitted.margins(block.features[feature_indices].T) > margin_threshold
                )
                masks = [
                    (block.labels == label) & (predictions == pred)
                    for label, pred in CONFUSION_CELLS.values()
                ]
                counts.append(np.sum(masks, axis=1))
            return counts

        counts = self.blocks.sum(compute_confusion_counts) or np.zeros(
            (len(models), len(CONFUSION_CELLS)), int
        )
        return [
            _build_metrics_row(model, *model_counts.tolist())
            for model, model_counts in zip(models, counts)
        ]

    def _places(self, features: Sequence[str]) -> list[int]:
        return [self.features.index(name) for name in features]


def _build_metrics_row(model: Model, tp: int, fp: int, fn: int, tn: int) -> Row:
    accuracy = (tp + tn) / max(tp + fp + fn + tn, 1)
    f1 = 2 * tp / max(2 * tp + fp + fn, 1)
    return Row(
        tp=tp, fp=fp, fn=fn, tn=tn, accuracy=accuracy, f1=f1, n_trees=model.n_trees
    )


def fit_predict(
    learner: Learner, train: Examples, test_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Fit on all features of ``train`` and add score and prediction columns to ``test_df``."""
    return train.fit(learner, seed=seed).predict(test_df)
