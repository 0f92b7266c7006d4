"""Tests for forest cross-validation inside the tasks that train the subtrees."""

import numpy as np
import pytest

from kerbline.learning import branches, forest, growth, training_set
from kerbline.learning.forest import RandomForest
from kerbline.learning.metrics import error_metric_columns
from kerbline.learning.splits import Split

SPLITS = [Split(frozenset({0, 1, 2}) - {fold}, fold) for fold in range(2)]
CANDIDATES = [{"max_depth": 2}, {}]
ESTIMATOR = RandomForest(features=["a", "b"], label="y", n_trees=2)


@pytest.fixture(scope="module")
def table(spark):
    features = "nullif(pmod(hash(id, 1), 20), 0) AS a", "pmod(hash(id, 2), 20) AS b"
    label = "5 * nvl(a, 9) + b + pmod(hash(id, 3), 9) AS y"
    return spark.range(0, 600, 1, 1).selectExpr(
        "id", "int(id % 3) AS fold", *features, label
    )


@pytest.fixture(scope="module")
def errors_of_stored_trees(table) -> np.ndarray:
    scored = ESTIMATOR.held_out_predictions(table, SPLITS, CANDIDATES)
    errors = (
        scored.groupBy("candidate", "fold")
        .agg(*error_metric_columns(label="y"))
        .collect()
    )
    return np.reshape([(row.mse, row.rmsle**2) for row in sorted(errors)], (2, 2, 2))


def test_held_out_errors_do_not_materialize_trees(
    table, errors_of_stored_trees, monkeypatch
):
    monkeypatch.setattr(training_set, "MIN_TASK_CELLS", 3000)
    monkeypatch.delattr(forest, "materialize")
    actual = ESTIMATOR.held_out_errors(table, SPLITS, CANDIDATES, ["mse", "rmsle"])
    np.testing.assert_allclose(actual, errors_of_stored_trees, rtol=1e-12)


def test_held_out_errors_match_for_oversized_subtrees(
    table, errors_of_stored_trees, monkeypatch
):
    monkeypatch.setattr(growth, "CROWN_BYTES", 0)
    monkeypatch.setattr(branches, "MAX_BRANCH_ROWS", 190)
    actual = ESTIMATOR.held_out_errors(table, SPLITS, CANDIDATES, ["mse", "rmsle"])
    np.testing.assert_allclose(actual, errors_of_stored_trees, rtol=1e-12)
