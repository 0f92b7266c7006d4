"""Brute-force NumPy reference implementations for validating the distributed models."""

import numpy as np


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def folds(n_rows: int, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the train and test indices of each contiguous fold."""
    indices = np.arange(n_rows)
    return [
        (np.setdiff1d(indices, test_indices), test_indices)
        for test_indices in np.array_split(indices, k)
    ]


def predict_least_squares(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    mean, std = x.mean(axis=0), x.std(axis=0)
    weights, *_ = np.linalg.lstsq((x - mean) / std, y - y.mean())
    return (x_test - mean) / std @ weights + y.mean()


def svr_objective(x, y, weights, intercept, epsilon=0.0, cost=1.0) -> float:
    slack = np.abs(y - x @ weights - intercept) - epsilon
    return weights @ weights / 2 + cost * slack.clip(0).sum()


def fit_svr(x, y, epsilon=0.0, cost=1.0) -> tuple[np.ndarray, float]:
    """Fit a linear SVR by iteratively reweighted least squares and return weights and intercept."""
    design = np.column_stack([x, np.ones(len(y))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    targets = np.array([y - epsilon, y + epsilon])
    for _ in range(400):
        irls_weights = (
            cost / 2 / np.maximum(np.abs(targets - design @ coefficients), 1e-7)
        )
        hessian = penalty + design.T @ (design * irls_weights.sum(axis=0)[:, None])
        coefficients = np.linalg.solve(
            hessian, design.T @ (irls_weights * targets).sum(axis=0)
        )
    return coefficients[:-1], coefficients[-1]


def tree(x, y, depth, weight=None, min_leaf=1, l2=0.0) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its training predictions."""
    weight = np.ones(len(y)) if weight is None else weight

    def score(mask: np.ndarray) -> float:
        return (weight[mask] @ y[mask]) ** 2 / (weight[mask].sum() + l2)

    predictions = np.full(len(y), weight @ y / (weight.sum() + l2))
    splits = (
        [feature <= threshold for feature in x.T for threshold in np.unique(feature)]
        if depth
        else []
    )
    splits = [left for left in splits if min_leaf <= left.sum() <= len(y) - min_leaf]
    best_split = max(splits, key=lambda left: score(left) + score(~left), default=None)
    if best_split is not None and score(best_split) + score(~best_split) > score(
        best_split | ~best_split
    ):
        for child in (best_split, ~best_split):
            predictions[child] = tree(
                x[child], y[child], depth - 1, weight[child], min_leaf, l2
            )
    return predictions


def predict_boosting_stages(
    x, y, n_trees, learning_rate, depth, **tree_params
) -> list[np.ndarray]:
    """Return the training predictions after each boosting iteration."""
    stages = [np.full(len(y), y.mean())]
    for _ in range(n_trees):
        stages.append(
            stages[-1] + learning_rate * tree(x, y - stages[-1], depth, **tree_params)
        )
    return stages[1:]


def predict_adaboost(x, y, n_trees, learning_rate) -> np.ndarray:
    sample_weight = np.ones(len(y))
    tree_predictions = []
    tree_weights = []
    for _ in range(n_trees):
        y_pred = tree(x, y, 3, sample_weight)
        loss = np.abs(y_pred - y) / np.abs(y_pred - y).max()
        mean_loss = np.average(loss, weights=sample_weight)
        if mean_loss >= 0.5:
            break
        beta = mean_loss / (1 - mean_loss)
        sample_weight = sample_weight * beta ** ((1 - loss) * learning_rate)
        tree_predictions.append(y_pred)
        tree_weights.append(learning_rate * np.log(1 / beta))
    return np.quantile(
        tree_predictions, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
    )
