"""Tests that compare the estimators with brute-force implementations on small tables."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from kerbline.learning import branches, forest, growth
from kerbline.learning.binning import compute_bin_edges
from kerbline.learning.forest import LEAF_ID_COL, RandomForest, RegressionTree
from kerbline.learning.histograms import HistogramAggregator
from kerbline.learning.metrics import PREDICTION_COL, error_metric_columns
from kerbline.operators import joins
from kerbline.stages.base import save_and_reload
from tests import brute_force
from tests.support import assert_same_rows, column

FEATURES = ["a", "b", "c"]
COLUMN_PARAMS = {"features": FEATURES, "label": "y"}


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Low-cardinality data, so binning is lossless. A third of the rows share a feature vector."""
    rng = np.random.default_rng(11)
    x = rng.integers(0, 8, (900, 3)).astype(float)
    x[::3] = (2, 5, 1)
    y = 3 * x[:, 0] + x[:, 1] * x[:, 2] + rng.standard_t(4, len(x))
    return pd.DataFrame(x, columns=FEATURES).assign(y=y).reset_index(names="id")


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows)


@pytest.fixture(scope="module")
def xy(rows) -> tuple[np.ndarray, np.ndarray]:
    return rows[FEATURES].to_numpy(), rows.y.to_numpy()


@pytest.fixture
def passes(monkeypatch) -> list[dict]:
    """Record the result of every histogram aggregation pass during the test."""
    original_answer = HistogramAggregator.answer
    results = []

    def answer_spy(aggregator, requests):
        results.append(original_answer(aggregator, requests))
        return results[-1]

    monkeypatch.setattr(HistogramAggregator, "answer", answer_spy)
    return results


def fit_predict(estimator, df) -> np.ndarray:
    return np.array(column(estimator.fit(df).transform(df), PREDICTION_COL))


def test_error_metrics(spark):
    rows = [(1, 3.0), (3, 7.0), (None, 1.0), (5, None)]
    scored = spark.createDataFrame(rows, "trip_duration int, prediction double")
    actual = scored.agg(*error_metric_columns()).first()
    assert tuple(actual) == pytest.approx((2, 10, 10**0.5, np.log(10) / 2, np.log(2)))


@pytest.mark.parametrize(("depth", "min_leaf"), [(3, 1), (9, 12), (64, 1)])
def test_tree_matches_brute_force(table, xy, depth, min_leaf):
    actual = fit_predict(
        RegressionTree(**COLUMN_PARAMS, max_depth=depth, min_leaf_rows=min_leaf), table
    )
    np.testing.assert_allclose(
        actual, brute_force.tree(*xy, depth, min_leaf=min_leaf), atol=1e-8
    )


def test_forest_predictions_match_when_too_large_to_broadcast(table, monkeypatch):
    model = RandomForest(**COLUMN_PARAMS, n_trees=3).fit(table)
    duplicate_ids_df = table.withColumns({"place": col("id"), "id": col("id") % 7})
    expected = model.transform(duplicate_ids_df).toPandas()
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(forest, "MAX_SCORED_ROWS", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    actual = model.transform(duplicate_ids_df).toPandas()
    joined = expected.merge(actual, on="place", validate="one_to_one")
    assert len(joined) == len(expected)
    np.testing.assert_allclose(joined.prediction_x, joined.prediction_y)
    assert joined[f"{LEAF_ID_COL}_x"].tolist() == joined[f"{LEAF_ID_COL}_y"].tolist()


def test_forest_is_independent_of_memory_budget(table, monkeypatch):
    """Labels are rounded to integers so that their sums do not depend on summation order."""
    rounded_df = table.withColumns({"y": F.round("y"), "a": expr("nullif(a, 6)")})
    estimator = RandomForest(**COLUMN_PARAMS, n_trees=2)
    expected = estimator.fit(rounded_df).transform(rounded_df).toArrow()
    monkeypatch.setattr(growth, "CROWN_BYTES", 50)
    monkeypatch.setattr(branches, "MAX_BRANCH_ROWS", 350)
    model = estimator.fit(rounded_df)
    assert model.tables["trees"].agg(F.max("tier")).first()[0] > 2
    assert_same_rows(model.transform(rounded_df), expected)
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(model.transform(rounded_df), expected)


def test_oversized_node_with_identical_features_becomes_leaf(spark, monkeypatch):
    monkeypatch.setattr(growth, "CROWN_BYTES", 0)
    monkeypatch.setattr(branches, "MAX_BRANCH_ROWS", 20)
    df = spark.range(100).selectExpr("id", "id % 2 AS a", "id % 4 AS y")
    assert (
        fit_predict(RegressionTree(features=["a"], label="y"), df).tolist()
        == [1, 2] * 50
    )


def test_tree_splits_on_rare_feature_value(spark):
    df = spark.range(400_000).selectExpr(
        "id", "int(id % 500 > 0) a", "if(a = 0, 5000, 10) y"
    )
    scored = RegressionTree(features=["a"], label="y").fit(df).transform(df)
    assert column(
        scored.select("a", PREDICTION_COL).distinct(), PREDICTION_COL, "a"
    ) == [5000, 10]


def test_bin_edges_use_all_rows_regardless_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "double(CASE id WHEN 7 THEN -1 WHEN 8 THEN 1 + 1e-12 ELSE 1 END) AS few",
        "if(id % 3 = 0, 40.75, if(id < 9, 0, 40.7 + id * 1e-6)) AS spiked",
        "exp(id / 500) AS spread",
        "double(NULL) AS absent",
    )
    few, spiked, spread, absent = edges = compute_bin_edges(df, 20)
    assert edges == compute_bin_edges(df.orderBy(desc("spread")).repartition(3), 20)
    assert (few, absent, len(spread)) == (
        [0, pytest.approx(1 + 5e-13, abs=1e-14)],
        [],
        19,
    )
    pdf = df.toPandas()
    np.testing.assert_allclose(
        np.bincount(np.searchsorted(spread, pdf.spread)), 5000, rtol=0.3
    )
    in_spike_bin = np.searchsorted(spiked, pdf.spiked) == np.searchsorted(spiked, 40.75)
    assert len(spiked) < 20 and set(pdf.spiked[in_spike_bin]) == {40.75}


def test_cell_counts_are_aggregated_before_collect(spark, monkeypatch):
    df = spark.range(0, 900, numPartitions=6).selectExpr("double(id % 3) AS a")
    original_to_arrow = type(df).toArrow
    collected = []

    def to_arrow_spy(self):
        collected.append(original_to_arrow(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    assert compute_bin_edges(df, 20) == [[0.5, 1.5]]
    [cells] = collected
    assert len(cells) == 3 and cells["count"].to_pylist() == [300, 300, 300]


def test_null_unseen_in_training_follows_majority_branch(spark):
    df = spark.range(10).selectExpr("id", "id AS a", "int(id > 2) AS y")
    model = RegressionTree(features=["a"], label="y").fit(df)
    assert model.transform(df.withColumn("a", lit(None))).first().prediction == 1


def test_tree_splits_nulls_from_non_nulls(spark):
    df = spark.range(90).selectExpr(
        "id", "nullif(id % 3, 1) AS a", "if(id % 3 = 1, 9, 2) AS y"
    )
    actual = fit_predict(RegressionTree(features=["a"], label="y", max_depth=1), df)
    assert actual.tolist() == [2, 9, 2] * 30


def test_histograms_are_aggregated_only_for_smaller_sibling(table, passes):
    RegressionTree(**COLUMN_PARAMS, max_depth=3).fit(table)
    row_counts = [
        [hist[0, 0].sum() for hist in results[0].nodes.values()] for results in passes
    ]
    assert list(map(len, row_counts)) == [1, 1, 2]
    assert row_counts[0] == [900] and max(map(sum, row_counts[1:])) <= 450


def test_saved_tree_is_readable_as_plain_parquet(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "id AS a", "10 * int(id > 2) AS y")
    tree = RegressionTree(features=["a"], label="y", max_depth=2).fit(df)
    [split] = save_and_reload(spark, tree, str(tmp_path)).splits().collect()
    assert (split.feature, split.threshold) == ("a", 2.5)
    leaves = spark.read.parquet(f"{tmp_path}/*/trees").where("step = 0")
    assert column(leaves, "value", "node") == pytest.approx([0, 10])
