from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbline.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from kerbline.llm.queries import load, quality_verdicts
from kerbline.llm.robust import RobustCovarianceEstimator, consistency_factor
from kerbline.llm.tables import TempWorkspace
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)


def test_consistency_factor_matches_known_values():
    assert consistency_factor(2, 0.5) == pytest.approx(1 / (1 - np.log(2)))
    assert consistency_factor(1, 0.75) == pytest.approx(2.714, abs=0.001)


def test_fit_is_robust_to_20_percent_outliers(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    centre = [1.0, -2.0, 0.0]
    covariance = [[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]]
    inliers = rng.multivariate_normal(centre, covariance, 4000)
    points = np.vstack([inliers, rng.normal(9, 1, (1000, 3))])
    rows = [("big", n, *point) for n, point in enumerate(points.round(2))] + [
        ("small", 0, 0, 0, 0)
    ]
    df = create_small_dataframe(
        spark, rows, "cohort string, row_key long, x double, y double, z double"
    )
    estimator = RobustCovarianceEstimator(dict.fromkeys("xyz", 0.01))
    with TempWorkspace() as workspace:
        fits = estimator.fit(df, 10, workspace)
        [fit] = fits.collect()
        distances_df = df.join(fits, "cohort").select(
            "row_key", estimator.squared_distance().alias("d")
        )
        distances = np.array(collect_by_id(distances_df, "d"))
    precision = np.reshape(fit.precision, (3, 3))
    fitted_covariance = np.linalg.inv(precision)
    np.testing.assert_allclose(fit.centre, centre, atol=0.1)
    np.testing.assert_allclose(
        fitted_covariance / fitted_covariance[0, 0], covariance, atol=0.25
    )
    assert fit.log_det == pytest.approx(np.linalg.slogdet(fitted_covariance).logabsdet)
    offsets = points.round(2) - fit.centre
    np.testing.assert_allclose(
        distances, np.einsum("ni,ij,nj->n", offsets, precision, offsets)
    )
    assert distances[:4000].max() < distances[4000:].min()


def test_fit_selects_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 13)
    points = np.vstack([inliers, [[1, -1], [-1.2, 1], [5, 9]]]).round(2)
    rows = [("only", n, *point) for n, point in enumerate(points)]
    df = create_small_dataframe(
        spark, rows, "cohort string, row_key long, x double, y double"
    )
    with TempWorkspace() as workspace:
        [fit] = (
            RobustCovarianceEstimator(dict.fromkeys("xy", 1e-4))
            .fit(df, 1, workspace)
            .collect()
        )
    subsets = map(np.array, combinations(points, 12))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    np.testing.assert_allclose(fit.centre, best_subset.mean(axis=0))


def test_distances_change_smoothly_with_source_size(spark):
    sizes = range(2, 62, 4)
    table_text = random_text("table", 80).replace(" ", " | ")
    rows = [(random_text(n, 100), "news") for n in range(2000)]
    rows += [(table_text, f"source {size}") for size in sizes for _ in range(size)]
    docs = create_small_dataframe(
        spark, [(n, t, "en", s, 0) for n, (t, s) in enumerate(rows)], DOCUMENT_SCHEMA
    )
    distances = np.take(
        collect_by_id(evaluate_quality(docs), "distance"), 1999 + np.cumsum(sizes)
    )
    ratios = distances[1:] / distances[:-1]
    assert distances[0] > 6 > distances[-1] and ((0.8 < ratios) & (ratios < 1)).all()


def test_detects_outliers_per_source(spark):
    def make_table_text(seed) -> str:
        return random_text(seed, 80).replace(" ", " | ")

    rows = [(random_text(n, 150), "en", "news") for n in range(300)]
    rows += [(make_table_text(n), "en", "tables") for n in range(60)]
    rows += [
        (random_text("rare", 150), "en", "rare"),
        (random_text("unknown", 150), None, None),
    ]
    rows += [(random_text("long", 100_000), "en", "news")]
    n_clean = len(rows)
    rows += [(make_table_text(-n), "en", "news") for n in range(40)]
    rows += [
        (random_text("loud", 150).upper(), "en", "news"),
        (random_text(0, 80).upper(), "en", "rare"),
    ]
    docs = create_small_dataframe(
        spark, [(n, *row, None) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    verdicts = collect_by_id(evaluate_quality(docs), "base_failed", "kept")
    assert verdicts == [(False, n < n_clean) for n in range(len(rows))]


def test_detects_multivariate_outliers(spark):
    def make_text(seed, n_capitals: int, n_periods: int) -> str:
        return " ".join(
            (word.title() if i < n_capitals else word) + "." * (i < n_periods)
            for i, word in enumerate(random_words(seed, 400))
        )

    # The last two texts have individually typical counts but break the correlation between them.
    counts = [(n, n) for n in range(20, 220)] + [(85, 155), (155, 85)]
    docs = make_documents_df(
        spark, [make_text(seed, *pair) for seed, pair in enumerate(counts)]
    )
    assert collect_by_id(evaluate_quality(docs), "kept") == [True] * 200 + [False] * 2


def test_keeps_all_documents_when_a_third_are_duplicates(spark):
    texts = [random_text("copy", 100)] * 100 + [
        random_text(n, 60 + n) for n in range(200)
    ]
    assert drop_low_quality(make_documents_df(spark, texts)).count() == 300


def test_edge_case_rows_and_base_rule_thresholds(spark):
    def make_text_with_repeat(n_repeated: int, n_words: int) -> str:
        return (
            f"{random_text('twice', n_repeated)} {random_text(0, n_words - 2 * n_repeated)}\n"
            + (random_text("twice", n_repeated))
        )

    rows = [
        (None, "é# b c\n\n \né# b c"),
        (1, None),
        (2, ""),
        (3, random_text(1, 49)),
        (3, random_text(1, 49)),
    ]
    rows += [
        (4, random_text(1, 50)),
        (5, make_text_with_repeat(25, 100)),
        (6, make_text_with_repeat(25, 99)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    quality_df = evaluate_quality(docs)
    assert collect_by_id(quality_df, *COUNT_COLUMNS)[:3] == [
        (6, 8, 2, 1, 6),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert collect_by_id(quality_df, "kept") == [False] * 5 + [True, True, False]
    assert quality_df.filter("base_failed != isnull(distance)").isEmpty()
    filtered_df = drop_low_quality(docs)
    assert (filtered_df.columns, collect_by_id(filtered_df, "doc_id")) == (
        docs.columns,
        [4, 5],
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(load(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99
