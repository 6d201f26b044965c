"""Loan default prediction from numeric application columns or a saved model of all features."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import NumericType

from loanloom.functions.values import order_free_mean
from loanloom.learning.classifiers import Learner
from loanloom.learning.examples import Examples
from loanloom.learning.models import Model, load_model
from loanloom.learning.scoring import Holdout
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.sampling import ClassCounts, filter_labelled, split
from loanloom.plans.lender import APPLICANT_ID, DOCUMENT_FLAG_COLUMNS, LABEL_COL
from loanloom.sources.scratch import write_table


class ApplicationSplit:
    """An 80/20 train/test split of labelled applications, for models without history features.

    The features are the numeric columns other than the document flags. Missing values in both
    splits are imputed with the training set mean.
    """

    def __init__(self, applications: DataFrame, seed: int = 0):
        self.seed = seed
        self.features = get_columns_by_type(
            applications, NumericType, [APPLICANT_ID, LABEL_COL, *DOCUMENT_FLAG_COLUMNS]
        )
        numeric_df = filter_labelled(applications, LABEL_COL).select(
            APPLICANT_ID, LABEL_COL, *self.features
        )
        train_df, test_df = split(numeric_df, seed=seed, id_cols=[APPLICANT_ID])
        means = [order_free_mean(train_df.schema[name]) for name in self.features]
        count_exprs = [count_if(col(LABEL_COL) == value) for value in (1, 0)]
        positives, negatives, *means = train_df.agg(*count_exprs, *means).collect()[0]
        self._counts = ClassCounts(positives, negatives)
        fill_values = {name: mean or 0.0 for name, mean in zip(self.features, means)}
        double_casts = {name: col(name).cast("double") for name in self.features}
        self.train, self.test = (
            split_df.withColumns(double_casts).fillna(fill_values)
            for split_df in (train_df, test_df)
        )

    def training_examples(self, sampling: str = "oversample") -> Examples:
        """Return the rebalanced training examples."""
        columns = self.features, LABEL_COL, APPLICANT_ID
        return Examples(self.train, *columns, sampling, self.seed, self._counts)

    def test_examples(self) -> Examples:
        """Return the test examples."""
        return Examples(self.test, self.features, LABEL_COL, APPLICANT_ID)

    def holdout(self, sampling: str = "oversample") -> Holdout:
        """Return both splits as a ``Holdout`` for evaluating feature subsets."""
        return Holdout(
            self.training_examples(sampling), self.test_examples(), self.seed
        )


def train_model(
    features_df: DataFrame,
    model_path: str,
    classifier: Learner = "logistic",
    sampling: str = "oversample",
    excluded_features: Collection[str] = (),
    seed: int = 0,
) -> Model:
    """Fit a model on the labelled rows of a feature table and save it."""
    if unknown_features := sorted(set(excluded_features) - set(features_df.columns)):
        raise ValueError(f"the table has no features {unknown_features}")
    feature_cols = features_df.drop(APPLICANT_ID, LABEL_COL, *excluded_features).columns
    with Examples(
        features_df, feature_cols, LABEL_COL, APPLICANT_ID, sampling, seed
    ) as examples:
        model = examples.fit(classifier, seed=seed)
    model.save(model_path)
    return model


def score_unlabelled(
    features_df: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score the rows of a feature table that have a null label, and write the scores."""
    scored_df = load_model(model_path).predict(
        features_df.filter(col(LABEL_COL).isNull())
    )
    return write_table(
        scored_df.select(APPLICANT_ID, "score", "prediction"), output_path
    )
