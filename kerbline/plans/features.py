"""Feature engineering jobs, plus queries that run each stage individually."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions.clock import (
    calendar_columns,
    epoch_hour_to_timestamp,
    nearest_epoch_hour,
)
from kerbline.functions.values import quoted, trip_speed
from kerbline.operators import traffic
from kerbline.operators.frames import TEST, TRAIN, union_splits, common_feature_columns
from kerbline.operators.group_stats import (
    LOG_DURATION,
    MEAN_KEYS,
    SPEED,
    MIN_SUPPORT_KEY_SETS,
    compute_lookup_coverage,
    compute_group_statistics,
    single_key_sets,
)
from kerbline.schema import DROPOFF_TIME, PICKUP_TIME, UNLABELLED_SCHEMA
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import StoredTable, overwrite_table
from kerbline.sources.tables import (
    load_both_splits,
    load_table,
    read_table,
    read_trips,
    table_path,
)
from kerbline.stages.features import (
    BIN_FEATURES,
    CALENDAR_FEATURES,
    COORDINATE_BINS,
    DERIVED_FEATURES,
    GEOMETRY_FEATURES,
    GROUP_FEATURES,
    PCA_FEATURES,
    TRAFFIC_FEATURES,
    ZONE_FEATURES,
    CalendarFeatures,
    GroupStatistics,
    CoordinatePCA,
    TrafficContext,
    ZoneKMeans,
    ZoneModel,
    add_geometry,
    build_group_key_stages,
    with_features,
)

IS_LABELLED_SQL = f"split = '{TRAIN}'"

_HELPER_COLUMNS = ("pickup_date", SPEED, LOG_DURATION, *BIN_FEATURES)


def load_provided_zones(spark: SparkSession, data_dir: str) -> ZoneModel:
    return ZoneModel.from_table(load_table(spark, data_dir, "zone_centers"))


def get_zone_stage(
    spark: SparkSession, zones_path: str | None
) -> ZoneModel | ZoneKMeans:
    """Load the zone model from `zones_path`, or return a k-means estimator if no path is given."""
    return (
        ZoneModel.from_table(read_table(spark, zones_path))
        if zones_path
        else ZoneKMeans()
    )


def run_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    zones_path: str | None = None,
) -> DataFrame:
    """Write the 47 features and the label of every trip, and return the written table.

    Both timestamps and all helper columns are dropped; any other input column is passed through.
    """
    trips = read_trips(spark, input_path)
    features_df = with_features(trips, get_zone_stage(spark, zones_path))
    passthrough_cols = trips.drop(
        PICKUP_TIME, DROPOFF_TIME, *_HELPER_COLUMNS, *DERIVED_FEATURES
    ).columns
    return overwrite_table(
        features_df.select(*map(quoted, passthrough_cols), *DERIVED_FEATURES),
        output_path,
    )


def run_split_features(
    spark: SparkSession,
    labelled_path: str,
    unlabelled_path: str,
    output_path: str,
    zones_path: str | None = None,
) -> DataFrame:
    """Write the same 52 features for both splits, and return the written data.

    Each split is written to its own table, `split=train` or `split=test`, and both are committed
    together. The time origin and the group statistics are fitted on labelled trips only.
    """
    train_df = read_trips(spark, labelled_path)
    test_df = read_trips(spark, unlabelled_path, UNLABELLED_SCHEMA)
    combined_df = union_splits(train_df, test_df)
    derived_cols = (*DERIVED_FEATURES, *BIN_FEATURES)
    passthrough_cols = common_feature_columns(
        train_df.drop("split", *derived_cols), test_df
    )
    features_df = with_features(
        combined_df, get_zone_stage(spark, zones_path), IS_LABELLED_SQL
    )
    table = StoredTable(spark, output_path)
    table.replace(
        features_df.select(
            "split", "id", *map(quoted, passthrough_cols), *derived_cols
        ),
        split_by="split",
    )
    return table.read()


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 47 features and the label of every trip, using the provided zones."""
    trips_path = table_path(data_dir, "trips")
    zones_path = table_path(data_dir, "zone_centers")
    return run_features(
        spark, trips_path, new_scratch_path(spark, "features"), zones_path
    )


def trip_features_fitted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip's 47 features and label, using 100 zones fitted on trip endpoints."""
    return run_features(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "features")
    )


def train_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same 52 features for labelled and unlabelled trips, using the provided zones."""
    return run_split_features(
        spark,
        table_path(data_dir, "trips"),
        table_path(data_dir, "unlabelled_trips"),
        new_scratch_path(spark, "features"),
        table_path(data_dir, "zone_centers"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's calendar fields, elapsed time and nearest pickup hour.

    Weekdays start at Monday = 0. Elapsed time is measured from the first labelled pickup, so it is
    negative for earlier unlabelled trips.
    """
    combined_df = load_both_splits(spark, data_dir)
    nearest_hour = epoch_hour_to_timestamp(nearest_epoch_hour(PICKUP_TIME)).alias(
        "pickup_datetime_group"
    )
    calendar_df = (
        CalendarFeatures(learn_from=IS_LABELLED_SQL)
        .fit(combined_df)
        .transform(combined_df)
    )
    return calendar_df.select(
        "split", "id", "pickup_date", *CALENDAR_FEATURES, "pickup_dt_bin", nearest_hour
    )


def trip_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, bearing, midpoint, coordinate bins and speed of each trip."""
    trips = add_geometry(load_table(spark, data_dir, "trips"))
    return trips.select(
        "id", *GEOMETRY_FEATURES, *COORDINATE_BINS, trip_speed().alias(SPEED)
    )


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project trip endpoints onto their principal axes and compute the distance along those axes.

    Tree models use axis-aligned splits, and distance along a street grid is more informative than
    straight-line distance.
    """
    trips = load_table(spark, data_dir, "trips")
    return CoordinatePCA().fit(trips).transform(trips).select("id", *PCA_FEATURES)


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trip endpoints in both splits to the nearest provided zone, with no distance limit."""
    zoned_df = load_provided_zones(spark, data_dir).transform(
        load_both_splits(spark, data_dir)
    )
    return zoned_df.select("split", "id", *ZONE_FEATURES)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and mean log duration for each value of six time and zone keys.

    These lookup tables give a model the typical traffic conditions for a trip's time and zones.
    """
    trips = load_table(spark, data_dir, "trips")
    keyed_df = (
        Pipeline(stages=build_group_key_stages(load_provided_zones(spark, data_dir)))
        .fit(trips)
        .transform(trips)
    )
    return compute_group_statistics(
        keyed_df, single_key_sets(MEAN_KEYS)
    ).withColumnRenamed("key_set", "key_name")


def supported_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and mean speed for cells, zone hours and zone pairs with more than 100 trips.

    The mean of a smaller group would be mostly noise. `key_value` is the comma-separated group key,
    with a cell identified by the trip midpoint in hundredths of a degree.
    """
    keyed_df = _with_fine_grained_keys(
        load_table(spark, data_dir, "trips"), load_provided_zones(spark, data_dir)
    )
    return compute_group_statistics(keyed_df, MIN_SUPPORT_KEY_SETS).drop(LOG_DURATION)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per split that get no statistic because their group lacks minimum support."""
    keyed_df = _with_fine_grained_keys(
        load_both_splits(spark, data_dir), load_provided_zones(spark, data_dir)
    )
    return compute_lookup_coverage(keyed_df, IS_LABELLED_SQL).withColumn(
        "missing_rate", expr("n_missing / n_trips")
    )


def encode_unlabelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each unlabelled trip with the 22 group statistics fitted on labelled trips.

    Groups that are unseen or below the minimum support produce nulls, not zeros.
    """
    stages = [
        *build_group_key_stages(load_provided_zones(spark, data_dir)),
        GroupStatistics(),
    ]
    encoder = Pipeline(stages=stages).fit(load_table(spark, data_dir, "trips"))
    encoded_df = encoder.transform(load_table(spark, data_dir, "unlabelled_trips"))
    return encoded_df.select("id", *GROUP_FEATURES)


def trailing_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citywide pickups in a trailing one-hour window for every trip in both splits.

    This is a proxy for traffic volume. The window includes the trip itself but excludes pickups
    exactly one hour earlier.
    """
    counts_df = traffic.with_trailing_count(load_both_splits(spark, data_dir))
    return counts_df.select("split", "id", traffic.TRAILING_COUNT_COLUMN)


def rolling_zone_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip counts per drop-off zone and their four-hour rolling mean.

    Hours with no trips are excluded from the mean. `shifted_hour`, two hours earlier, is the pickup
    hour whose trips are assigned that mean.
    """
    zoned_df = load_provided_zones(spark, data_dir).transform(
        load_table(spark, data_dir, "trips")
    )
    return traffic.smoothed_zone_counts(zoned_df).select(
        "dropoff_cluster",
        epoch_hour_to_timestamp(col("hour")).alias("hour_start"),
        "n_trips",
        "rolling_mean",
        epoch_hour_to_timestamp(col("lookup_hour")).alias("shifted_hour"),
    )


def zone_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed hourly inflow to the drop-off zone of every trip in both splits.

    The window runs from one hour before to two hours after the nearest pickup hour. The inflow is 0
    if no trips head to the zone in the last hour of the window.
    """
    zoned_df = load_provided_zones(spark, data_dir).transform(
        load_both_splits(spark, data_dir)
    )
    inflow_df = traffic.with_zone_inflow(zoned_df, traffic.build_inflow_table(zoned_df))
    return inflow_df.select("split", "id", "dropoff_cluster", traffic.INFLOW_COLUMN)


def unlabelled_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both traffic features for each unlabelled trip, using counts fitted on all trips."""
    zoned_df = load_provided_zones(spark, data_dir).transform(
        load_both_splits(spark, data_dir)
    )
    traffic_df = (
        TrafficContext().fit(zoned_df).transform(zoned_df.filter(col("split") == TEST))
    )
    return traffic_df.select("id", *TRAFFIC_FEATURES)


def _with_fine_grained_keys(trips: DataFrame, zone_model: ZoneModel) -> DataFrame:
    return zone_model.transform(add_geometry(trips.withColumns(calendar_columns())))
