"""NumPy reference implementations of splitting, rebalancing and fitting to validate Spark jobs."""

import hashlib
import math

import numpy as np
import pandas as pd

NUM_BINS = 32


def hash_to_uniform(df: pd.DataFrame, salt: str) -> np.ndarray:
    digests = (
        hashlib.md5(f"{salt}:0:{key}".encode()).hexdigest() for key in df.sk_id_curr
    )
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def split_applications(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split applications into train and test sets, with mean-imputed numeric columns only."""
    df = pd.read_parquet(f"{data_dir}/applications.parquet").select_dtypes("number")
    df = df.loc[df.target.isin([0, 1]), ~df.columns.str.startswith("flag_document")]
    is_train = hash_to_uniform(df, "split") < 0.8
    imputed_df = df.fillna(df[is_train].mean())
    return imputed_df[is_train], imputed_df[~is_train]


def rebalance_classes(train: pd.DataFrame, method: str) -> pd.DataFrame:
    is_positive = train.target == 1
    if method == "undersample":
        return train[
            is_positive
            | (
                hash_to_uniform(train, "sample")
                < is_positive.sum() / (~is_positive).sum()
            )
        ]
    n_copies = (
        max(1, (~is_positive).sum() // is_positive.sum())
        if method == "oversample"
        else 1
    )
    return train.loc[train.index.repeat(np.where(is_positive, n_copies, 1))]


def _build_design_matrices(
    train: pd.DataFrame, test: pd.DataFrame, drop_cols
) -> list[np.ndarray]:
    """Build train and test matrices: an intercept plus features standardised on the training set."""
    features = train.drop(columns=["sk_id_curr", "target", *drop_cols])
    features = features.loc[:, features.nunique() > 1]
    scaled_dfs = (
        (df[features.columns] - features.mean()) / features.std()
        for df in (train, test)
    )
    return [np.column_stack([np.ones(len(df)), df]) for df in scaled_dfs]


def predict_probabilities(
    train: pd.DataFrame, test: pd.DataFrame, drop_cols=(), l2_penalty=0.0
) -> pd.Series:
    """Fit logistic regression with Newton's method and return the test set probabilities."""

    def sigmoid(margin: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(margin / 2)

    x_train, x_test = _build_design_matrices(train, test, drop_cols)
    weights = np.zeros(x_train.shape[1])
    ridge = np.diag([0] + [l2_penalty * len(x_train)] * (x_train.shape[1] - 1))
    for _ in range(15):
        p = sigmoid(x_train @ weights)
        hessian = (x_train * (p * (1 - p))[:, None]).T @ x_train + ridge
        gradient = x_train.T @ (train.target.to_numpy() - p) - ridge @ weights
        weights += np.linalg.lstsq(hessian, gradient)[0]
    return pd.Series(sigmoid(x_test @ weights), index=test.sk_id_curr)


def predict_hinge_margins(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    """Minimise the exact hinge loss with ADMM and return the test set margins."""
    x_train, x_test = _build_design_matrices(train, test, ())
    signed_x = x_train * (2 * train.target.to_numpy()[:, None] - 1)
    pseudoinverse = np.linalg.pinv(signed_x)
    margins = np.zeros(len(x_train))
    dual = np.zeros(len(x_train))
    for _ in range(2000):
        weights = pseudoinverse @ (margins - dual)
        prox_input = signed_x @ weights + dual
        margins = prox_input + np.clip(1 - prox_input, 0, 3)
        dual = prox_input - margins
    return pd.Series(x_test @ weights, index=test.sk_id_curr)


def compute_confusion_metrics(
    test: pd.DataFrame, probability: pd.Series
) -> dict[str, float]:
    actual = test.target.to_numpy() == 1
    predicted = probability.to_numpy() > 0.5
    tp, fp, fn, tn = (
        int(mask.sum())
        for mask in (
            actual & predicted,
            ~actual & predicted,
            actual & ~predicted,
            ~actual & ~predicted,
        )
    )
    metrics = {"accuracy": (tp + tn) / len(test), "f1": 2 * tp / (2 * tp + fp + fn)}
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn} | metrics


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    is_positive = predictions.label == 1
    mean_rank = predictions.score.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def _binned(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Bin each feature on up to 31 training quantiles; return training rows, then test rows."""
    columns = []
    for name in train.columns.drop(["sk_id_curr", "target"]):
        bin_edges = np.unique(train[name])
        if len(bin_edges) > NUM_BINS:
            bin_edges = np.quantile(
                train[name], np.arange(1, NUM_BINS + 1) / NUM_BINS, method="lower"
            )
        columns.append(
            np.searchsorted(bin_edges[:-1], pd.concat([train[name], test[name]]))
        )
    return np.column_stack(columns)


def _fit_predict_tree(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, select_features, depth: int = 5
) -> np.ndarray:
    """Fit a tree and return each row's leaf mean. For 0/1 labels, MSE and Gini splits are equal."""
    total_sum = (weight * y).sum()
    total_weight = weight.sum()
    best_score = total_sum**2 / total_weight + 1e-9
    left_mask = None
    for feature in select_features(x.shape[1]) if depth else []:
        left_sums, left_weights = (
            np.bincount(x[:, feature], v, NUM_BINS).cumsum()
            for v in (weight * y, weight)
        )
        for split in np.flatnonzero((left_weights > 0) & (left_weights < total_weight)):
            score = left_sums[split] ** 2 / left_weights[split] + (
                total_sum - left_sums[split]
            ) ** 2 / (total_weight - left_weights[split])
            if score > best_score:
                best_score = score
                left_mask = x[:, feature] <= split
    leaf_means = np.full(len(x), total_sum / total_weight)
    for mask in () if left_mask is None else (left_mask, ~left_mask):
        leaf_means[mask] = _fit_predict_tree(
            x[mask], y[mask], weight[mask], select_features, depth - 1
        )
    return leaf_means


def predict_tree_scores(
    train: pd.DataFrame, test: pd.DataFrame, classifier: str
) -> np.ndarray:
    """Score the test set with a decision tree, a 20-tree random forest or 20 boosted trees."""
    x = _binned(train, test)
    rng = np.random.default_rng(0)
    # Test rows traverse the trees with the training rows, but with zero sample weight.
    y, weight = (np.pad(v, (0, len(test))) for v in (train.target, np.ones(len(train))))
    if classifier == "decision_tree":
        scores = _fit_predict_tree(x, y, weight, range)
    elif classifier == "random_forest":

        def sample_features(n_features: int) -> np.ndarray:
            return rng.choice(
                n_features, math.ceil(math.sqrt(n_features)), replace=False
            )

        scores = (
            sum(
                _fit_predict_tree(x, y, rng.poisson(weight), sample_features)
                for _ in range(20)
            )
            / 20
        )
    else:
        signed_y = 2 * y - 1
        scores = _fit_predict_tree(x, signed_y, weight, range)
        for _ in range(19):
            scores += 0.1 * _fit_predict_tree(
                x, 4 * signed_y / (1 + np.exp(2 * signed_y * scores)), weight, range
            )
    return scores[len(train) :]
