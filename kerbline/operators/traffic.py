"""Traffic volume features around each trip's pickup time, citywide and per drop-off zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from kerbline.functions.clock import (
    HOUR_SECONDS,
    epoch_seconds,
    epoch_hour,
    nearest_epoch_hour,
)
from kerbline.operators.frames import trip_key_columns
from kerbline.operators.joins import lookup_join
from kerbline.operators.ordering import KeyRanges
from kerbline.schema import PICKUP_TIME
from kerbline.session import run_concurrently
from kerbline.sources.folders import materialize

TRAILING_COUNT_COLUMN = "count_60min"
INFLOW_COLUMN = "dropoff_cluster_count"
SMOOTHING_HOURS = 4
LOOK_AHEAD_HOURS = 2

_MAX_TIME_SENTINEL = 2**62


def with_trailing_count(
    trips: DataFrame, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Add the number of pickups in the trailing `window_seconds`, including the trip's own.

    Ties within a second are broken by `id`, then by `split` if present. Each pickup increments a
    running total, and one exit event per second subtracts that second's pickups when they leave
    the window. This needs one sort of the trips and no join, however many share a timestamp.
    """
    pickup_seconds = epoch_seconds(PICKUP_TIME)
    # Exits use even ticks and sort first, which excludes pickups exactly `window_seconds` ago.
    entries = trips.withColumns(
        {
            "_tick": coalesce(2 * pickup_seconds + 1, lit(_MAX_TIME_SENTINEL)),
            "_step": pickup_seconds.isNotNull().cast("bigint"),
            "_is_trip": lit(True),
        }
    )
    exits = (
        trips.filter(col(PICKUP_TIME).isNotNull())
        .groupBy((2 * (pickup_seconds + window_seconds)).alias("_tick"))
        .agg((-count("*")).alias("_step"), lit(False).alias("_is_trip"))
    )
    ranges, materialized_exits = run_concurrently(
        trips.sparkSession,
        lambda: KeyRanges(entries, ["_tick", *trip_key_columns(trips)]),
        lambda: materialize(exits, "exits"),
    )
    events = entries.unionByName(materialized_exits, allowMissingColumns=True)
    return (
        ranges.running_total(events, col("_step"), "_total")
        .filter("_is_trip")
        .withColumn(TRAILING_COUNT_COLUMN, when(col("_step") > 0, col("_total")))
        .drop("_tick", "_step", "_is_trip", "_total")
    )


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Count `n_trips` per `dropoff_cluster` and pickup epoch `hour`, omitting empty groups."""
    # Filtering on the zone column directly would make Spark evaluate its expression twice.
    return (
        trips.filter(col(PICKUP_TIME).isNotNull())
        .groupBy("dropoff_cluster", epoch_hour(PICKUP_TIME).alias("hour"))
        .agg(count("dropoff_cluster").alias("n_trips"))
        .filter("n_trips > 0")
    )


def smoothed_zone_counts(
    trips: DataFrame,
    window_hours: int = SMOOTHING_HOURS,
    look_ahead_hours: int = LOOK_AHEAD_HOURS,
) -> DataFrame:
    """Return hourly counts with a `rolling_mean` over the last `window_hours`, ignoring empty hours.

    `lookup_hour` is the earlier hour whose trips are joined to that mean. The window runs over
    hourly aggregates, so busy zones do not cause skew.
    """
    window = (
        Window.partitionBy("dropoff_cluster")
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    return hourly_zone_counts(trips).withColumns(
        {
            "rolling_mean": avg("n_trips").over(window),
            "lookup_hour": col("hour") - look_ahead_hours,
        }
    )


def build_inflow_table(
    trips: DataFrame,
    window_hours: int = SMOOTHING_HOURS,
    look_ahead_hours: int = LOOK_AHEAD_HOURS,
) -> DataFrame:
    """Materialize a lookup table of smoothed hourly trip counts per drop-off zone."""
    counts = smoothed_zone_counts(trips, window_hours, look_ahead_hours)
    inflow = counts.select(
        "dropoff_cluster", "lookup_hour", col("rolling_mean").alias(INFLOW_COLUMN)
    )
    return materialize(inflow, "inflow")


def with_zone_inflow(trips: DataFrame, inflow: DataFrame) -> DataFrame:
    """Add the inflow of each trip's drop-off zone at the hour nearest its pickup, defaulting to 0."""
    join_keys = {
        "dropoff_cluster": col("dropoff_cluster"),
        "lookup_hour": nearest_epoch_hour(PICKUP_TIME),
    }
    return lookup_join(trips, inflow, join_keys).withColumn(
        INFLOW_COLUMN, coalesce(INFLOW_COLUMN, lit(0.0))
    )
