"""Exploratory data analysis of the trips: summaries, distributions, maps and sanity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sqrt, to_date

from kerbline.functions.clock import HOUR_SECONDS, calendar_columns
from kerbline.functions.geometry import (
    CITY_BOUNDS,
    LOCATION,
    displacement,
    haversine_km,
    squared_distance_degrees,
)
from kerbline.functions.values import log_duration
from kerbline.operators import profiling
from kerbline.operators.checks import duration_mismatches, report_verdict
from kerbline.operators.correlation import compute_correlation_matrix
from kerbline.operators.frames import (
    common_feature_columns,
    create_small_dataframe,
    stack_points,
    select_trip_measures,
)
from kerbline.operators.group_stats import (
    SPEED,
    compute_group_statistics,
    single_key_sets,
)
from kerbline.operators.quantiles import summarise_columns
from kerbline.schema import (
    DROPOFF_TIME,
    LABEL,
    FEATURE_AND_LABEL_COLUMNS,
    PICKUP_TIME,
    RAW_NUMERIC_COLUMNS,
)
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import overwrite_table
from kerbline.sources.tables import load_both_splits, load_table, read_trips, table_path

MAP_CELLS_PER_DEGREE = 1000
# Duration charts exclude trips at or above this threshold.
MAX_PLAUSIBLE_DURATION_SECONDS = 20_000


def run_exploration(spark: SparkSession, input_path: str, report_dir: str) -> DataFrame:
    """Write `summary`, `histograms` and `correlations` of the raw trips; return the summary.

    The report covers the nine measures, with timestamps as epoch seconds and outliers included.
    """
    measures_df = select_trip_measures(
        read_trips(spark, input_path, keep_unknown=False)
    )
    overwrite_table(
        profiling.histograms(measures_df, FEATURE_AND_LABEL_COLUMNS),
        f"{report_dir}/histograms",
    )
    correlations = compute_correlation_matrix(measures_df, FEATURE_AND_LABEL_COLUMNS)
    overwrite_table(correlations.as_table(spark), f"{report_dir}/correlations")
    label_r = correlations.against(LABEL)
    summary_df = create_small_dataframe(
        spark,
        [
            (name, stats.n_values, stats.n_rows - stats.n_values, stats.mean, stats.std)
            + (stats.minimum, *stats.quantiles, stats.maximum, label_r[name])
            for name, stats in summarise_columns(
                measures_df, FEATURE_AND_LABEL_COLUMNS, [0.5]
            ).items()
        ],
        "column_name string, n_values bigint, n_nulls bigint, mean_value double, std_value double, "
        "min_value double, median_value double, max_value double, label_r double",
    )
    return overwrite_table(summary_df, f"{report_dir}/summary")


def explore_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's null count, summary statistics and correlation with the duration."""
    return run_exploration(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "report")
    )


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each raw numeric column."""
    return profiling.describe(load_table(spark, data_dir, "trips"), RAW_NUMERIC_COLUMNS)


def describe_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `describe_trips` in fewer scans, with a quartile rank error of up to 0.05%."""
    return profiling.describe(
        load_table(spark, data_dir, "trips"), RAW_NUMERIC_COLUMNS, exact=False
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type, non-null count per split and whether it is a shared feature.

    A shared feature is any column present in both splits other than the id and the pickup time.
    """
    train_df = load_table(spark, data_dir, "trips")
    test_df = load_table(spark, data_dir, "unlabelled_trips")
    train_rows, train_counts = profiling.count_values(train_df)
    test_rows, test_counts = profiling.count_values(test_df)
    shared_features = common_feature_columns(train_df, test_df)
    return create_small_dataframe(
        spark,
        [
            (name, position, data_type, train_rows, train_counts[name])
            + (test_rows, test_counts.get(name), name in shared_features)
            for position, (name, data_type) in enumerate(train_df.dtypes, start=1)
        ],
        "column_name string, column_no int, data_type string, train_rows bigint, "
        "train_non_null bigint, test_rows bigint, test_non_null bigint, is_shared_feature boolean",
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram over each raw numeric column's full range, keeping empty bins."""
    return profiling.histograms(
        load_table(spark, data_dir, "trips"), RAW_NUMERIC_COLUMNS, bins=10
    )


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of the duration and its log, which compresses the long tail."""
    trips = load_table(spark, data_dir, "trips")
    durations_df = trips.select(col(LABEL).alias("raw"), log_duration().alias("log"))
    histograms_df = profiling.histograms(durations_df, durations_df.columns, bins=100)
    return histograms_df.withColumnRenamed("column_name", "scale_name")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the nine measures, excluding nulls pairwise."""
    return compute_correlation_matrix(
        select_trip_measures(load_table(spark, data_dir, "trips")),
        FEATURE_AND_LABEL_COLUMNS,
    ).as_table(spark)


def trip_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the earliest pickup and the longest duration in seconds and whole hours."""
    return load_table(spark, data_dir, "trips").agg(
        F.min(PICKUP_TIME).alias("earliest_pickup"),
        F.max(LABEL).alias("longest_seconds"),
        floor(F.max(LABEL) / HOUR_SECONDS).alias("longest_hours"),
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day and split, to check whether the splits cover the same period."""
    return (
        load_both_splits(spark, data_dir)
        .filter(col(PICKUP_TIME).isNotNull())
        .groupBy("split", to_date(PICKUP_TIME).alias("pickup_date"))
        .agg(count("*").alias("n_trips"))
    )


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip speed in metres per second by hour of day, weekday and hour of week.

    This shows the rush hours. The mean is taken over per-trip straight-line speeds, so every trip
    has equal weight regardless of its length.
    """
    trips = load_table(spark, data_dir, "trips").withColumns(calendar_columns())
    dimensions = single_key_sets(["pickup_hour", "pickup_weekday", "pickup_week_hour"])
    return compute_group_statistics(trips, dimensions).select(
        col("key_set").alias("dimension"),
        col("key_value").cast("int").alias("bucket"),
        "n_trips",
        SPEED,
    )


def duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration differs from drop-off minus pickup by more than one second.

    Logs whether any were found. A mismatch means that the label or a timestamp is wrong. Trips with
    a null label or timestamp cannot be checked.
    """
    trips = load_table(spark, data_dir, "trips").select(
        "id", PICKUP_TIME, DROPOFF_TIME, LABEL
    )
    mismatches_df = duration_mismatches(trips)
    report_verdict(mismatches_df)
    return mismatches_df


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's pickups and drop-offs per grid cell within the city bounds.

    Cells are 0.001 degrees wide. Plotted as maps, they show whether the splits cover the same area.
    """
    return (
        stack_points(load_both_splits(spark, data_dir), "split")
        .filter(CITY_BOUNDS.contains(LOCATION))
        .groupBy(
            "split",
            "trip_end",
            floor(col("longitude") * MAP_CELLS_PER_DEGREE)
            .cast("int")
            .alias("lon_cell"),
            floor(col("latitude") * MAP_CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
        )
        .agg(count("*").alias("n_points"))
    )


def duration_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by duration in minutes against passenger count and against whole kilometres.

    Binning keeps the scatter plot data small regardless of the number of trips.
    """
    return (
        load_table(spark, data_dir, "trips")
        .filter(col(LABEL) < MAX_PLAUSIBLE_DURATION_SECONDS)
        .select(
            floor(col(LABEL) / 60).alias("duration_minute"),
            "passenger_count",
            floor(haversine_km()).alias("distance"),
        )
        .unpivot("duration_minute", ["passenger_count", "distance"], "feature", "x_bin")
        .filter(col("x_bin").isNotNull())
        .groupBy("feature", "x_bin", "duration_minute")
        .agg(count("*").alias("n_trips"))
    )


def planar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's coordinate deltas and Euclidean distance in degrees."""
    delta_lat, delta_lon = displacement()
    return load_table(spark, data_dir, "trips").select(
        "id",
        delta_lon.alias("delta_longitude"),
        delta_lat.alias("delta_latitude"),
        sqrt(squared_distance_degrees()).alias("planar_distance"),
    )


def displacement_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of the displacements of all trips with non-null coordinates."""
    squared_distance = squared_distance_degrees()
    return load_table(spark, data_dir, "trips").agg(
        count(squared_distance).alias("n_trips"),
        sqrt(coalesce(F.sum(squared_distance), lit(0.0))).alias("displacement_norm"),
    )
