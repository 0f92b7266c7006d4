"""Training data preparation: outlier removal, scaling, and their effect on correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from kerbline.functions.values import polynomial_terms
from kerbline.operators.correlation import compute_label_correlations, rank_scores
from kerbline.operators.frames import (
    columns_to_array,
    array_to_columns,
    create_small_dataframe,
    select_trip_measures,
)
from kerbline.operators.outliers import (
    build_outlier_report,
    fit_outlier_bounds,
    within_bounds,
    remove_outliers,
)
from kerbline.operators.profiling import describe
from kerbline.operators.sampling import sample_rows
from kerbline.schema import (
    BASIC_FEATURES,
    STORE_AND_FWD_FLAG,
    LABEL,
    FEATURE_AND_LABEL_COLUMNS,
)
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import overwrite_table
from kerbline.sources.tables import load_table, read_trips, table_path
from kerbline.stages.base import TableFunction, save_and_reload
from kerbline.stages.features import encode_flag
from kerbline.stages.preparation import Standardizer, cleaning_pipeline, for_scoring


def clean(trips: DataFrame) -> DataFrame:
    """Remove outliers and return eight standardised features with the unscaled label."""
    return cleaning_pipeline().fit(trips).transform(trips)


def run_cleaning(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean a trip table or CSV exports, then write and return the training table.

    Outliers are removed because a few trips that last for days or start at (0, 0) would dominate
    the squared error. Each output row has the trip id, eight standardised features and the duration
    in seconds.
    """
    cleaned_df = clean(read_trips(spark, input_path, keep_unknown=False))
    return overwrite_table(
        cleaned_df.withColumn(LABEL, col(LABEL).cast("double")), output_path
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the trip table using `run_cleaning`."""
    return run_cleaning(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "cleaned")
    )


def clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the well-formed lines of the raw CSV exports.

    Lines are not deduplicated, so the output may contain duplicate ids.
    """
    return run_cleaning(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "cleaned")
    )


def run_scaling(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write standardised `features` vectors and `labels` for all trips; return them joined on id.

    No rows are filtered and nulls are preserved, so this shows how a model would see the outliers.
    """
    scaled_df = _standardise_all(read_trips(spark, input_path, keep_unknown=False))
    vectors_df = scaled_df.select(
        "id", columns_to_array(BASIC_FEATURES).alias("features")
    )
    features_df = overwrite_table(vectors_df, f"{output_dir}/features")
    labels_df = overwrite_table(scaled_df.select("id", LABEL), f"{output_dir}/labels")
    return features_df.select("id", *array_to_columns("features", BASIC_FEATURES)).join(
        labels_df, "id"
    )


def scale_trips_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised features and label of every trip, as written by `run_scaling`."""
    return run_scaling(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "scaled")
    )


def describe_scaled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the standardised trips, showing the outliers' z-scores."""
    return describe(
        _standardise_all(load_table(spark, data_dir, "trips")),
        FEATURE_AND_LABEL_COLUMNS,
    )


def sample_cleaned_trips(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Return a deterministic uniform sample of the training table for feature-vs-label plots."""
    return sample_rows(clean(load_table(spark, data_dir, "trips")), size)


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips whose duration is within two sample standard deviations of the exact median.

    Columns are unchanged. Trips with a null duration are dropped, and the result is empty if there
    are fewer than two non-null durations.
    """
    return remove_outliers(load_table(spark, data_dir, "trips"), [LABEL])


def outlier_cascade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bounds and row counts of each outlier removal step.

    This shows which steps dropped rows from the training table. A row with a null value is dropped
    at the step for that column.
    """
    measures_df = select_trip_measures(load_table(spark, data_dir, "trips"))
    bounds = fit_outlier_bounds(measures_df, FEATURE_AND_LABEL_COLUMNS)
    return build_outlier_report(bounds, measures_df.filter(within_bounds(bounds)))


def run_outlier_removal(
    spark: SparkSession, input_path: str, output_path: str, exact: bool = False
) -> DataFrame:
    """Write the non-outlier trips unchanged and return the per-step outlier report."""
    trips = read_trips(spark, input_path)
    measures_df = select_trip_measures(trips.withColumn("_trip", struct("*")), "_trip")
    bounds = fit_outlier_bounds(measures_df, FEATURE_AND_LABEL_COLUMNS, exact=exact)
    inliers_df = overwrite_table(
        measures_df.filter(within_bounds(bounds)).select("_trip.*"), output_path
    )
    return build_outlier_report(bounds, inliers_df)


def outlier_cascade_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers in one scan per step, for very large tables, and return the per-step report.

    Medians have a rank error of up to 0.05%. Standard deviations and counts are exact.
    """
    return run_outlier_removal(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "inliers")
    )


def apply_fitted_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cleaning pipeline with a custom stage and apply a reloaded copy to unlabelled trips.

    New trips must be scaled with the training statistics rather than their own, and must not be
    dropped as outliers. The custom stage encodes the store-and-forward flag as 0 or 1.
    """
    pipeline = cleaning_pipeline(
        TableFunction.of(encode_flag), keep=[STORE_AND_FWD_FLAG]
    )
    model = for_scoring(pipeline.fit(load_table(spark, data_dir, "trips")))
    reloaded_model = save_and_reload(spark, model, new_scratch_path(spark, "chain"))
    return reloaded_model.transform(load_table(spark, data_dir, "unlabelled_trips"))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by correlation with the duration, before and after outlier removal.

    Comparing the 'all' and 'cleaned' datasets shows how much signal the outliers mask.
    """
    measures_df = select_trip_measures(load_table(spark, data_dir, "trips"))
    dataset_filters = {
        "all": lit(True),
        "cleaned": within_bounds(
            fit_outlier_bounds(measures_df, FEATURE_AND_LABEL_COLUMNS)
        ),
    }
    correlations = compute_label_correlations(
        measures_df, FEATURE_AND_LABEL_COLUMNS, LABEL, dataset_filters
    )
    ranked_rows = [
        (dataset, *entry)
        for dataset, scores in correlations.items()
        for entry in rank_scores(scores)
    ]
    return create_small_dataframe(
        spark, ranked_rows, "dataset string, feature string, r double, rank_no int"
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight cleaned features and their 36 pairwise products, named like `a_x_b`.

    The products let a linear model capture curvature and interactions. They are not rescaled.
    """
    terms = (
        term.alias(name) for name, term in polynomial_terms(BASIC_FEATURES).items()
    )
    return clean(load_table(spark, data_dir, "trips")).select("id", *terms, LABEL)


def polynomial_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 44 polynomial terms by correlation with the duration to identify useful ones."""
    expanded_df = polynomial_features(spark, data_dir)
    term_cols = expanded_df.drop("id", LABEL).columns
    scores = compute_label_correlations(
        expanded_df, term_cols, LABEL, {"all": lit(True)}
    )["all"]
    return create_small_dataframe(
        spark, rank_scores(scores), "term string, r double, rank_no int"
    )


def _standardise_all(trips: DataFrame) -> DataFrame:
    measures_df = select_trip_measures(trips)
    return Standardizer().fit(measures_df).transform(measures_df)
