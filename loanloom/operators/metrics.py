"""Evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, rank, when

from loanloom.functions.scores import confusion_counts, derived_metrics

LOWER_IS_BETTER = ("num_wrong",)


def compute_binary_metrics(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix and derived metrics per ``by`` group in one aggregation.

    The columns are n_rows, tp, fp, fn, tn, accuracy, num_wrong, precision_score, recall_score
    and f1 (for class 1 only). Undefined ratios are reported as 0.
    """
    return (
        df.groupBy(*by)
        .agg(*confusion_counts(label_col, prediction_col))
        .withColumns(derived_metrics())
    )


def select_best_models(
    scores: DataFrame,
    run_col: str,
    model_col: str,
    metrics: Sequence[str] = ("accuracy", "f1", "num_wrong"),
) -> DataFrame:
    """Return the best-scoring models for each run and metric, including ties.

    ``scores`` has one row per run and model, as returned by ``compute_binary_metrics``.
    """
    score = col("score")
    sort_key = when(col("metric").isin(*LOWER_IS_BETTER), -score).otherwise(score)
    return (
        scores.unpivot([run_col, model_col], list(metrics), "metric", "score")
        .withColumn(
            "place",
            rank().over(Window.partitionBy(run_col, "metric").orderBy(sort_key.desc())),
        )
        .filter(col("place") == 1)
        .select(run_col, "metric", model_col, score.cast("double"))
    )
