"""The 'complete' and 'cleaned' datasets used to train and evaluate the basic models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.learning.selection import Folds
from kerbline.operators.frames import select_trip_measures
from kerbline.operators.outliers import fit_outlier_bounds, within_bounds
from kerbline.schema import FEATURE_AND_LABEL_COLUMNS
from kerbline.sources.folders import materialize
from kerbline.sources.tables import load_table

IN_TRAINING = "in_training"

_RAW_MEASURES = [name for name in FEATURE_AND_LABEL_COLUMNS if name != "distance"]


def load_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips with no missing feature or label values, outliers included."""
    return select_trip_measures(
        load_table(spark, data_dir, "trips").dropna(subset=_RAW_MEASURES)
    )


def load_flagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete trips with an `in_training` flag that is true for non-outliers."""
    bounds = fit_outlier_bounds(
        select_trip_measures(load_table(spark, data_dir, "trips")),
        FEATURE_AND_LABEL_COLUMNS,
    )
    return load_complete_trips(spark, data_dir).withColumn(
        IN_TRAINING, within_bounds(bounds)
    )


def build_cleaned_folds(flagged_trips: DataFrame, k: int) -> Folds:
    """Build contiguous folds of the cleaned trips, materialized because searches reread them."""
    return Folds.contiguous(materialize_cleaned_trips(flagged_trips), k)


def materialize_cleaned_trips(flagged_trips: DataFrame) -> DataFrame:
    return materialize(
        flagged_trips.filter(col(IN_TRAINING)).drop(IN_TRAINING), "cleaned"
    )
