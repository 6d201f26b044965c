from loanloom.operators.metrics import select_best_models, compute_binary_metrics
from tests.comparing import assert_rows

PREDICTION_SCHEMA = "label int, prediction int"


def test_computes_metrics_from_confusion_matrix(table):
    predictions_df = table(
        PREDICTION_SCHEMA, [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    )
    assert_rows(
        compute_binary_metrics(predictions_df),
        [(10, 2, 1, 2, 5, 0.7, 3, 2 / 3, 1 / 2, 4 / 7)],
    )


def test_undefined_ratios_are_zero(table):
    assert_rows(
        compute_binary_metrics(table(PREDICTION_SCHEMA, [])),
        [(0, 0, 0, 0, 0, 0.0, 0, 0.0, 0.0, 0.0)],
    )
    predictions_df = table(PREDICTION_SCHEMA, [(0, 0), (None, 1), (1, -1), (0, None)])
    assert_rows(
        compute_binary_metrics(predictions_df),
        [(4, 0, 0, 0, 1, 0.25, 0, 0.0, 0.0, 0.0)],
    )


def test_select_best_models_keeps_accuracy_ties_and_minimizes_error_count(table):
    pairs = [(1, 1), (0, 1), (1, 0)]
    rows = [(1, "once", *pair) for pair in pairs] + [
        (1, "thrice", *pair) for pair in pairs * 3
    ]
    metrics_df = compute_binary_metrics(
        table(f"run int, model string, {PREDICTION_SCHEMA}", rows), by=["run", "model"]
    )
    expected_ties = [(1, "accuracy", model, 1 / 3) for model in ("once", "thrice")]
    best_models_df = select_best_models(
        metrics_df, "run", "model", ["accuracy", "num_wrong"]
    )
    assert_rows(best_models_df, [*expected_ties, (1, "num_wrong", "once", 2.0)])
