"""Tests for outlier removal and scaling."""

import numpy as np
import pytest
from kerbline.operators.frames import select_trip_measures
from kerbline.operators.outliers import remove_outliers
from kerbline.plans import cleaning
from kerbline.plans.cleaning_sql import CLEANED_TRIPS
from kerbline.schema import LABEL, FEATURE_AND_LABEL_COLUMNS
from kerbline.sources.tables import load_table, read_table, table_path
from tests.support import assert_same_rows, column, run_sql


def test_each_step_computes_statistics_on_previous_step_output(spark):
    rows = [(1, 10), (2, 10), (3, 10), (4, 10), (5, 20), (100, 1000)]
    filtered_df = remove_outliers(
        spark.createDataFrame(rows, "a int, b int"), ["a", "b"]
    )
    assert column(filtered_df, "a", order="a") == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("values", "n_kept"),
    [([], 0), ([7.0], 0), ([None, None], 0), ([0.1] * 30, 30), ([0.1, 0.1, None], 2)],
)
def test_outlier_removal_on_degenerate_columns(spark, values, n_kept):
    df = spark.createDataFrame(list(zip(values)), "x double")
    assert remove_outliers(df, ["x"]).count() == n_kept


def test_approximate_removal_reports_applied_bounds(spark, either_dir, tmp_path):
    report = cleaning.run_outlier_removal(
        spark, table_path(either_dir, "trips"), str(tmp_path)
    )
    assert_same_rows(report, cleaning.outlier_cascade_approx(spark, either_dir))
    trips = load_table(spark, either_dir, "trips")
    remaining_pdf = select_trip_measures(trips).toArrow().to_pandas()
    for name, step in zip(
        FEATURE_AND_LABEL_COLUMNS, report.orderBy("step_no").collect(), strict=True
    ):
        low, high = remaining_pdf[name].quantile([0.499, 0.501])
        assert (step.column_name, step.rows_in) == (name, len(remaining_pdf))
        assert low <= step.median_value <= high
        assert step.std_value == pytest.approx(remaining_pdf[name].std(), rel=1e-9)
        remaining_pdf = remaining_pdf[
            np.abs(remaining_pdf[name] - step.median_value) <= 2 * step.std_value
        ]
        assert step.rows_out == len(remaining_pdf)
    expected_df = trips.join(spark.createDataFrame(remaining_pdf[["id"]]), "id")
    assert_same_rows(read_table(spark, str(tmp_path)), expected_df)


def test_cleaned_sample_is_subset_of_training_table(spark, model_dir):
    sample_df = cleaning.sample_cleaned_trips(spark, model_dir)
    cleaned_df = spark.createDataFrame(run_sql(CLEANED_TRIPS, model_dir))
    assert sample_df.count() == 1000
    assert_same_rows(
        sample_df.drop(LABEL), cleaned_df.join(sample_df, "id", "semi").drop(LABEL)
    )
