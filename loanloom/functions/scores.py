"""Confusion matrix counts and derived classification metrics. Class 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from loanloom.functions.values import named

# The (label, prediction) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    label_col: str = "label", prediction_col: str = "prediction"
) -> list[Column]:
    """Return the n_rows, tp, fp, fn and tn aggregates.

    Rows whose label or prediction is not 0 or 1 count only towards n_rows.
    """
    cell_counts = [
        count_if(
            (named(label_col) == actual) & (named(prediction_col) == predicted)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return [count("*").alias("n_rows"), *cell_counts]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def derived_metrics() -> dict[str, Column]:
    """Return metric expressions over the ``confusion_counts`` columns, keyed by name."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return {
        "accuracy": safe_divide(tp + tn, col("n_rows")),
        "num_wrong": fp + fn,
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
