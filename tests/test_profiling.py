"""Tests for quantiles, correlations, histograms and drift against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from kerbline.operators import quantiles
from kerbline.operators.correlation import compute_correlation_matrix, rank_scores
from kerbline.operators.quantiles import RANK_TOLERANCE, summarise_columns
from kerbline.plans.drift import drift_report
from kerbline.plans.exploration import (
    correlation_matrix,
    describe_trips,
    describe_trips_approx,
)
from kerbline.schema import TABLE_SCHEMAS
from kerbline.sources.tables import load_table
from tests.support import assert_same_rows, write_rows

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    size = 6000
    return pd.DataFrame(
        {
            "smooth": rng.normal(size=size),
            "hot": np.where(rng.random(size) < 1 / 3, 0.25, rng.random(size)),
            "wild": rng.standard_cauchy(size) ** 9,
            "two_values": np.arange(size) % 2 * 1e9,
            "gappy": np.where(
                rng.random(size) < 0.4, np.nan, 1.45e9 + rng.random(size) * 1e4
            ),
            "constant": 0.1,
        }
    )


@pytest.fixture(scope="module")
def table(spark, samples):
    return spark.createDataFrame(samples).repartition(5)


@pytest.mark.parametrize("span", [None, (7.0, 7.5)], ids=["guessed", "misguessed"])
def test_exact_summary_of_pathological_distributions(table, samples, monkeypatch, span):
    monkeypatch.setattr(quantiles, "BUCKETS", 256)
    spans = span and dict.fromkeys(samples, span)
    for name, stats in summarise_columns(
        table, table.columns, PROBABILITIES, spans=spans
    ).items():
        values = samples[name]
        assert (stats.n_rows, stats.n_values) == (len(values), values.count())
        assert stats.quantiles == pytest.approx(
            values.quantile(PROBABILITIES).tolist(), rel=1e-12
        )
        assert (stats.mean, stats.std) == pytest.approx(
            (values.mean(), values.std()), rel=1e-9
        )


def test_approximate_quantiles_are_within_rank_tolerance(table, samples, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 256)
    for name, stats in summarise_columns(
        table, table.columns, [0.25, 0.5], exact=False
    ).items():
        values = samples[name].dropna()
        for prob, value in zip([0.25, 0.5], stats.quantiles):
            assert (values < value).sum() <= (prob + RANK_TOLERANCE) * len(values) + 1
            assert (values <= value).sum() >= (prob - RANK_TOLERANCE) * len(values) - 1


def test_approximate_summary_differs_only_in_quartiles(spark, either_dir):
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    approximate = describe_trips_approx(spark, either_dir)
    exact = describe_trips(spark, either_dir)
    assert_same_rows(approximate.drop(*quartiles), exact.drop(*quartiles))
    trips = load_table(spark, either_dir, "trips").toArrow().to_pandas()
    for row in approximate.collect():
        for name, prob in quartiles.items():
            low, high = trips[row.column_name].quantile([prob - 0.001, prob + 0.001])
            assert low <= row[name] <= high


def test_correlations_use_pairwise_complete_rows(table, samples):
    actual = compute_correlation_matrix(table, table.columns)
    not_null = samples.notna().to_numpy(int)
    np.testing.assert_array_equal(actual.n_rows, not_null.T @ not_null)
    np.testing.assert_allclose(actual.r, samples.corr(), atol=1e-9)


def test_correlation_is_null_for_column_constant_on_pairwise_complete_rows(spark):
    rows = [(0.1, float(i)) for i in range(50)] + [(9.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert compute_correlation_matrix(df, ["a", "b"]).against("a") == {
        "a": 1.0,
        "b": None,
    }
    assert compute_correlation_matrix(df.limit(0), ["a", "b"]).against("a") == {
        "a": None,
        "b": None,
    }


def test_rank_scores_orders_by_signed_score_with_nulls_last():
    scores = {"none": None, "low": -0.9, "b": 0.1, "a": 0.1}
    assert [name for name, _, _ in rank_scores(scores)] == ["a", "b", "low", "none"]


@pytest.mark.parametrize(
    ("query", "n_rows", "measure"),
    [
        (describe_trips, 6, "q50"),
        (correlation_matrix, 81, "r"),
        (drift_report, 11, "train_mean"),
    ],
)
def test_reports_on_empty_tables_list_every_column(
    spark, tmp_path, query, n_rows, measure
):
    for name in ("trips", "unlabelled_trips"):
        write_rows(tmp_path / f"{name}.parquet", [], TABLE_SCHEMAS[name])
    assert [row[measure] for row in query(spark, str(tmp_path)).collect()] == [
        None
    ] * n_rows
