import numpy as np

from loanloom.learning import linear


def test_logistic_loss_terms_are_numerically_stable_at_extreme_margins():
    margins = np.array([-900, -30, -1e-9, 0, 0.5, 30, 900])
    signed_features = np.array([np.ones(7), np.full(7, np.nan), margins])
    weights = np.arange(1, 8) / 28
    actual = linear._compute_loss_terms(
        signed_features,
        [0, 2],
        weights,
        linear._EvaluationPoint(np.array([0.0, 1.0]), None),
    )
    features = signed_features[[0, 2]]
    error_probs = np.exp(-np.logaddexp(0, margins))
    hessian = (features * weights * error_probs * (1 - error_probs)) @ features.T
    loss = weights @ np.logaddexp(0, -margins)
    np.testing.assert_allclose(
        actual, [*hessian, -features @ (weights * error_probs), [loss, loss]], 1e-9
    )
