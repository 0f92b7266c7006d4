"""Pipeline stages for the calendar, geometry, zone, group and traffic features of trips."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from kerbline.functions.clock import (
    HOUR_SECONDS,
    TIME_BIN_SECONDS,
    calendar_columns,
    elapsed_time_columns,
    epoch_seconds,
)
from kerbline.functions.geometry import LOCATION, Point, geometry_columns
from kerbline.functions.values import flag_as_int, mean_sql
from kerbline.operators import traffic
from kerbline.operators.frames import stack_points, trip_key_columns
from kerbline.operators.group_stats import (
    MEAN_KEYS,
    MIN_SUPPORT,
    MIN_SUPPORT_KEY_SETS,
    join_group_statistics,
    feature_names,
    compute_group_statistics,
    single_key_sets,
)
from kerbline.operators.kmeans import MAX_ITERATIONS, N_ZONES, fit_kmeans
from kerbline.operators.sampling import DEFAULT_SEED, sample_rows
from kerbline.operators.zones import Zoning
from kerbline.schema import COORDINATES, TRIP_ENDPOINTS, STORE_AND_FWD_FLAG, PICKUP_TIME
from kerbline.session import run_concurrently
from kerbline.sources.folders import materialize
from kerbline.stages.base import StageParam, Stage, TableFunction

KEY_SETS = {**single_key_sets(MEAN_KEYS), **MIN_SUPPORT_KEY_SETS}

CALENDAR_FEATURES = (
    "pickup_weekday",
    "pickup_hour_weekofyear",
    "pickup_hour",
    "pickup_minute",
    "pickup_dt",
    "pickup_week_hour",
)
PCA_FEATURES = (
    "pickup_pca0",
    "pickup_pca1",
    "dropoff_pca0",
    "dropoff_pca1",
    "pca_manhattan",
)
GEOMETRY_FEATURES = (
    "distance_haversine",
    "direction",
    "center_latitude",
    "center_longitude",
)
ZONE_FEATURES = ("pickup_cluster", "dropoff_cluster")
GROUP_FEATURES = tuple(
    name for key_set in KEY_SETS for name in feature_names(key_set).values()
)
TRAFFIC_FEATURES = (traffic.TRAILING_COUNT_COLUMN, traffic.INFLOW_COLUMN)
COORDINATE_BINS = (
    "pickup_lat_bin",
    "pickup_long_bin",
    "center_lat_bin",
    "center_long_bin",
)
DERIVED_FEATURES = (
    *CALENDAR_FEATURES,
    *PCA_FEATURES,
    *GEOMETRY_FEATURES,
    *ZONE_FEATURES,
    *GROUP_FEATURES,
    *TRAFFIC_FEATURES,
)
BIN_FEATURES = (*COORDINATE_BINS, "pickup_dt_bin")
# The 52 input features of the full duration model.
MODEL_FEATURES = (
    "passenger_count",
    *COORDINATES,
    STORE_AND_FWD_FLAG,
    *DERIVED_FEATURES,
    *BIN_FEATURES,
)

# Aggregate expressions for the moments that determine the principal axes of the points.
_MOMENT_EXPRS = (
    *map(mean_sql, LOCATION),
    "var_pop(latitude) - var_pop(longitude)",
    "covar_pop(latitude, longitude)",
)


def encode_flag(trips: DataFrame) -> DataFrame:
    """Encode the store-and-forward flag as 0 or 1."""
    return trips.withColumn(STORE_AND_FWD_FLAG, flag_as_int())


def add_geometry(trips: DataFrame) -> DataFrame:
    """Add distance, bearing, midpoint and coordinate bin columns."""
    return trips.withColumns(geometry_columns())


class CalendarFeaturesModel(Stage, Model):
    """Adds pickup calendar features and the time elapsed since the fitted origin."""

    origin = StageParam("the epoch second from which time is counted")
    bin_seconds = StageParam("the width of a time bin", TIME_BIN_SECONDS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {**calendar_columns(), **elapsed_time_columns(**vars(self.settings))}
        )


class CalendarFeatures(Stage, Estimator):
    """Fits the time origin as the earliest pickup time."""

    learn_from = StageParam("an SQL condition on the rows to learn from", "true")
    bin_seconds = StageParam("the width of a time bin", TIME_BIN_SECONDS)

    def _fit(self, dataset: DataFrame) -> CalendarFeaturesModel:
        min_pickup_df = dataset.filter(self.settings.learn_from).agg(
            F.min(epoch_seconds(PICKUP_TIME))
        )
        return CalendarFeaturesModel(
            origin=min_pickup_df.first()[0], bin_seconds=self.settings.bin_seconds
        )


class RotationModel(Stage, Model):
    """Adds the PCA projections of both centred endpoints and their Manhattan distance."""

    mean = StageParam("the mean latitude and longitude")
    axes = StageParam("two unit vectors, as latitude and longitude components")

    @classmethod
    def from_moments(cls, moments: Sequence[float | None]) -> "RotationModel":
        *mean, variance_diff, covariance = (moment or 0.0 for moment in moments)
        angle = math.atan2(2 * covariance, variance_diff) / 2
        cos, sin = math.cos(angle), math.sin(angle)
        return cls(
            mean=mean, axes=[[cos, sin], [sin, -cos] if sin > 0 else [-sin, cos]]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        pca_exprs = {}
        for endpoint in TRIP_ENDPOINTS:
            lat_offset, lon_offset = (
                f"({c} - {mean}D)"
                for c, mean in zip(Point.named(endpoint), settings.mean)
            )
            for i, (lat_weight, lon_weight) in enumerate(settings.axes):
                pca_exprs[f"{endpoint}_pca{i}"] = (
                    f"({lat_offset} * {lat_weight}D + {lon_offset} * {lon_weight}D)"
                )
        pca_exprs["pca_manhattan"] = " + ".join(
            f"abs({pca_exprs[f'dropoff_pca{n}']} - {pca_exprs[f'pickup_pca{n}']})"
            for n in (0, 1)
        )
        return dataset.withColumns(
            {name: F.expr(expr) for name, expr in pca_exprs.items()}
        )


class CoordinatePCA(Stage, Estimator):
    """Fits the principal axes of all trip endpoints, which give tree models better splits.

    Two-dimensional PCA has a closed-form solution from three moments. Both axes point northward.
    """

    def _fit(self, dataset: DataFrame) -> RotationModel:
        return RotationModel.from_moments(
            stack_points(dataset).selectExpr(*_MOMENT_EXPRS).first()
        )


class ZoneModel(Stage, Model):
    """Assigns each trip endpoint to its nearest zone."""

    centres = StageParam("zone id, latitude and longitude of each centre")

    @classmethod
    def from_table(cls, zone_centers: DataFrame) -> "ZoneModel":
        return cls(centres=Zoning.from_table(zone_centers).centres)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Zoning(self.settings.centres).assign(dataset)


class ZoneKMeans(Stage, Estimator):
    """Clusters all trip endpoints, or a sample of them, into zones with k-means."""

    k = StageParam("the number of zones", N_ZONES)
    sample_size = StageParam("how many points to learn from; all if None")
    seed = StageParam("the random seed", DEFAULT_SEED)
    max_passes = StageParam(
        "fitting fails if the centres still move after so many passes", MAX_ITERATIONS
    )

    def _fit(self, dataset: DataFrame) -> ZoneModel:
        settings = self.settings
        points = stack_points(dataset)
        if settings.sample_size is not None:
            points = sample_points(dataset, settings.sample_size, settings.seed)
        zones = fit_kmeans(points, settings.k, settings.seed, settings.max_passes)
        return ZoneModel(centres=[zone[:3] for zone in zones])


def sample_points(trips: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a materialized uniform sample of the trip endpoints that have both coordinates."""
    keys = trip_key_columns(trips)
    sampled = sample_rows(stack_points(trips, *keys), size, [*keys, "trip_end"], seed)
    return materialize(
        sampled.select("latitude", "longitude").hint("rebalance"), "points"
    )


class GroupStatisticsModel(Stage, Model):
    """Joins the 22 group statistics onto each trip by its group keys."""

    table_names = ("statistics",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return join_group_statistics(dataset, self.tables["statistics"], KEY_SETS)


class GroupStatistics(Stage, Estimator):
    """Computes mean speeds, mean log durations and counts by time, zone and grid cell."""

    learn_from = StageParam(
        "an SQL condition on the rows whose labels may be used", "true"
    )
    min_support = StageParam("a fine group needs more trips than this", MIN_SUPPORT)

    def _fit(self, dataset: DataFrame) -> GroupStatisticsModel:
        labelled = dataset.filter(self.settings.learn_from)
        statistics = compute_group_statistics(
            labelled, KEY_SETS, self.settings.min_support
        )
        return GroupStatisticsModel(
            {"statistics": materialize(statistics, "statistics")}
        )


class TrafficCounts(Stage, Transformer):
    """Adds two traffic counts computed over the input trips, which must have zones assigned.

    These are the pickups in the trailing hour and the trips per hour to the same drop-off zone.
    """

    seconds = StageParam("how far the count of pickups looks back", HOUR_SECONDS)
    hours = StageParam(
        "the hours over which a zone's count is smoothed", traffic.SMOOTHING_HOURS
    )
    look_ahead = StageParam(
        "how many of them lie after the pickup", traffic.LOOK_AHEAD_HOURS
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        with_counts, inflow = run_concurrently(
            dataset.sparkSession,
            lambda: traffic.with_trailing_count(dataset, settings.seconds),
            lambda: traffic.build_inflow_table(
                dataset, settings.hours, settings.look_ahead
            ),
        )
        return traffic.with_zone_inflow(with_counts, inflow)


class TrafficContextModel(Stage, Model):
    """Adds both traffic counts as computed at fit time, regardless of the other input rows.

    The trailing count is joined on the trip key, so it is null for trips not seen during fitting.
    """

    table_names = ("counts", "inflow")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = self.tables["counts"]
        with_counts = dataset.join(counts, trip_key_columns(counts), "left")
        return traffic.with_zone_inflow(with_counts, self.tables["inflow"])


class TrafficContext(Stage, Estimator):
    """Precomputes traffic counts for trips with zones assigned, to join onto a subset later."""

    def _fit(self, dataset: DataFrame) -> TrafficContextModel:
        pickups = dataset.select(*trip_key_columns(dataset), PICKUP_TIME)
        counts = traffic.with_trailing_count(pickups).drop(PICKUP_TIME)
        tables = {
            "counts": materialize(counts, "counts"),
            "inflow": traffic.build_inflow_table(dataset),
        }
        return TrafficContextModel(tables)


class JointTrafficCounts(Stage, Model):
    """Adds both traffic counts, computed over the union of the input and the saved `pickups`.

    An input trip with the same key and pickup time as a saved trip is counted only once.
    """

    table_names = ("pickups",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        saved_pickups = self.tables["pickups"]
        padding = f"INTERVAL {traffic.SMOOTHING_HOURS + traffic.LOOK_AHEAD_HOURS} HOURS"
        time_range = dataset.selectExpr(
            f"string(min({PICKUP_TIME}) - {padding})",
            f"string(max({PICKUP_TIME}) + {padding})",
        )
        start_time, end_time = (
            lit(bound).cast("timestamp_ntz") for bound in time_range.first()
        )
        join_keys = [*trip_key_columns(saved_pickups), PICKUP_TIME]
        history = saved_pickups.filter(col(PICKUP_TIME).between(start_time, end_time))
        # Materialize the anti join, as counting scans its input six times and would recompute it.
        history = materialize(
            history.join(dataset.select(join_keys), join_keys, "anti"), "pickups"
        )
        combined = dataset.withColumn("_is_given", lit(True)).unionByName(history, True)
        return TrafficCounts().transform(combined).filter("_is_given").drop("_is_given")


def with_traffic_history(pipeline: PipelineModel, trips: DataFrame) -> PipelineModel:
    """Return a fitted feature pipeline whose traffic counts also include its training trips."""
    zone_model, _, *remaining_stages = pipeline.stages
    pickups = zone_model.transform(trips).select(
        *trip_key_columns(trips), PICKUP_TIME, "dropoff_cluster"
    )
    return PipelineModel(
        [zone_model, JointTrafficCounts({"pickups": pickups}), *remaining_stages]
    )


def build_group_key_stages(
    zones: ZoneModel | ZoneKMeans, labelled_filter: str = "true"
) -> list[Stage]:
    """Return the stages that derive all grouping keys of the group statistics."""
    return [
        CalendarFeatures(learn_from=labelled_filter),
        TableFunction.of(add_geometry),
        zones,
    ]


def fit_features(
    trips: DataFrame,
    zones: ZoneModel | ZoneKMeans,
    labelled_filter: str = "true",
    statistics_filter: str | None = None,
) -> PipelineModel:
    """Fit the full feature pipeline.

    PCA axes and zones are fitted on all rows. The time origin is fitted on rows matching the SQL
    condition `labelled_filter`, as are the group statistics unless `statistics_filter` is given.
    """
    pipeline = fit_label_free_features(trips, zones, labelled_filter)
    statistics_model = _fit_statistics(
        trips, pipeline, statistics_filter or labelled_filter
    )
    return PipelineModel([*pipeline.stages, statistics_model])


def with_features(
    trips: DataFrame,
    zones: ZoneModel | ZoneKMeans,
    labelled_filter: str = "true",
    statistics_filter: str | None = None,
) -> DataFrame:
    """Fit the feature pipeline and transform the same trips, overlapping the jobs of both steps."""
    pipeline = fit_label_free_features(trips, zones, labelled_filter)
    statistics_model, features = run_concurrently(
        trips.sparkSession,
        lambda: _fit_statistics(trips, pipeline, statistics_filter or labelled_filter),
        lambda: pipeline.transform(trips),
    )
    return statistics_model.transform(features)


def fit_label_free_features(
    trips: DataFrame, zones: ZoneModel | ZoneKMeans, labelled_filter: str = "true"
) -> PipelineModel:
    """Fit the feature pipeline without the group statistics, the only stage that reads labels.

    Traffic counting is the only stage that shuffles trips, so it runs while rows are still narrow.
    """
    zone_model, (calendar_model, pca_model) = run_concurrently(
        trips.sparkSession,
        lambda: zones.fit(trips) if isinstance(zones, Estimator) else zones,
        lambda: _fit_calendar_and_pca(trips, labelled_filter),
    )
    stateless_stages = map(TableFunction.of, (add_geometry, encode_flag))
    return PipelineModel(
        [zone_model, TrafficCounts(), calendar_model, pca_model, *stateless_stages]
    )


def _fit_calendar_and_pca(
    trips: DataFrame, labelled_filter: str
) -> tuple[CalendarFeaturesModel, RotationModel]:
    """Fit the `CalendarFeatures` and `CoordinatePCA` models in a single scan."""
    pickup_seconds = when(F.expr(labelled_filter), epoch_seconds(PICKUP_TIME)).alias(
        "second"
    )
    endpoints = (
        when(
            point.is_complete(),
            struct(*(col(name).alias(alias) for name, alias in zip(point, LOCATION))),
        )
        for point in map(Point.named, TRIP_ENDPOINTS)
    )
    points = trips.select(pickup_seconds, inline(array(*endpoints)))
    origin, *moments = points.selectExpr("min(second)", *_MOMENT_EXPRS).first()
    return CalendarFeaturesModel(origin=origin), RotationModel.from_moments(moments)


def _fit_statistics(
    trips: DataFrame, pipeline: PipelineModel, statistics_filter: str
) -> Transformer:
    row_wise_pipeline = PipelineModel(
        [stage for stage in pipeline.stages if not isinstance(stage, TrafficCounts)]
    )
    return GroupStatistics(learn_from=statistics_filter).fit(
        row_wise_pipeline.transform(trips)
    )
