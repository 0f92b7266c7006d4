"""Feature drift reports comparing the labelled (train) and unlabelled (test) trips."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.drift import compare_splits, largest_gaps
from kerbline.plans.features import IS_LABELLED_SQL, load_provided_zones
from kerbline.schema import COORDINATES, STORE_AND_FWD_FLAG
from kerbline.sources.tables import load_both_splits
from kerbline.stages.features import (
    MODEL_FEATURES,
    CalendarFeatures,
    add_geometry,
    encode_flag,
    with_features,
)

# Row-level features: apart from the fitted time origin, they do not depend on other trips.
PER_TRIP_FEATURES = (
    "passenger_count",
    *COORDINATES,
    STORE_AND_FWD_FLAG,
    "pickup_weekday",
    "pickup_hour",
    "pickup_minute",
    "pickup_dt",
    "distance_haversine",
)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean, standard deviation and missing rate of per-trip features across splits.

    A large difference suggests that a model's validation error will not generalise to the
    unlabelled trips. The difference in means is scaled by the splits' average standard deviation.
    """
    combined_df = load_both_splits(spark, data_dir)
    calendar_df = (
        CalendarFeatures(learn_from=IS_LABELLED_SQL)
        .fit(combined_df)
        .transform(combined_df)
    )
    return compare_splits(encode_flag(add_geometry(calendar_df)), PER_TRIP_FEATURES)


def top_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five per-trip features by mean drift and by missing-rate drift."""
    return largest_gaps(drift_report(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drift report for all 52 features of the full model, using the provided zones.

    Unlike the per-trip report, this covers group statistics, which are often missing for unlabelled
    trips.
    """
    combined_df = load_both_splits(spark, data_dir)
    features_df = with_features(
        combined_df, load_provided_zones(spark, data_dir), IS_LABELLED_SQL
    )
    return compare_splits(features_df, MODEL_FEATURES)


def top_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five of the full model's 52 features for each drift metric."""
    return largest_gaps(feature_drift_report(spark, data_dir))
