"""Batch jobs that apply the change feed of new and corrected trips to stored tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add

from kerbline.functions.clock import calendar_columns, epoch_seconds
from kerbline.operators.group_stats import (
    GROUP_KEY_COLUMNS,
    LOG_DURATION,
    SPEED,
    compute_group_totals,
    totals_to_means,
    single_key_sets,
    with_targets,
)
from kerbline.operators.incremental import RunningAggregate
from kerbline.operators.versions import (
    VERSION_COLUMNS,
    as_initial_versions,
    get_latest_versions,
    latest_with_outcomes,
    open_version_table,
)
from kerbline.schema import FEED_SCHEMA, PICKUP_TIME, TRIP_SCHEMA
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import overwrite_table
from kerbline.sources.tables import read_trips, table_path

TIME_KEYS = ("pickup_hour", "pickup_date", "pickup_week_hour")


def run_merge(
    spark: SparkSession, trips_path: str, feed_path: str, target_path: str
) -> DataFrame:
    """Upsert a feed into the table at `target_path`, initialising it from the trips if needed.

    Only the buckets that contain the feed's ids are read and rewritten, and they are committed
    atomically. The merge is idempotent: replaying the same messages changes no rows.
    """
    target = open_version_table(spark, target_path)
    if not target.exists():
        trips = as_initial_versions(read_trips(spark, trips_path, keep_unknown=False))
        target.load(trips.withColumn("outcome", lit("kept")))
    messages = read_trips(spark, feed_path, FEED_SCHEMA, keep_unknown=False)
    incoming = get_latest_versions(messages).withColumn("outcome", lit("inserted"))
    target.merge(incoming, latest_with_outcomes)
    return target.read().select(*TRIP_SCHEMA.names, "message_id", "outcome")


def merge_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full feed into the trip table and return the latest version of each trip.

    `outcome` indicates whether a trip was 'kept', 'updated' or 'inserted'.
    """
    trips_path = table_path(data_dir, "trips")
    feed_path = table_path(data_dir, "trip_feed")
    return run_merge(spark, trips_path, feed_path, new_scratch_path(spark, "merged"))


def run_refresh(
    spark: SparkSession,
    trips_path: str,
    feed_path: str,
    output_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the `means` table (speed and log duration by time key) from a feed.

    The trips are read on the first run only. Reapplying a message is a no-op, so the feed may
    overlap with earlier ones.
    """

    def load_initial_versions() -> DataFrame:
        return _select_contributions(
            as_initial_versions(read_trips(spark, trips_path, keep_unknown=False))
        )

    aggregate = RunningAggregate(
        spark,
        output_dir,
        load_initial_versions,
        _compute_time_key_totals,
        GROUP_KEY_COLUMNS,
    )
    messages = _select_contributions(
        read_trips(spark, feed_path, FEED_SCHEMA, keep_unknown=False)
    )
    for batch in split_by_received_time(messages, n_batches):
        aggregate.apply(batch)
    means = totals_to_means(aggregate.totals.read()).withColumnRenamed(
        "key_set", "key_name"
    )
    return overwrite_table(means, f"{output_dir}/means")


def refresh_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full feed in batches and return mean speed and log duration by time key."""
    trips_path = table_path(data_dir, "trips")
    feed_path = table_path(data_dir, "trip_feed")
    return run_refresh(spark, trips_path, feed_path, new_scratch_path(spark, "means"))


def split_by_received_time(messages: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the messages into batches covering equal-length `received_at` intervals."""
    received_seconds = epoch_seconds("received_at")
    min_seconds, max_seconds = messages.agg(
        F.min(received_seconds), F.max(received_seconds)
    ).first()
    if min_seconds is None:
        return []
    interval_seconds = (max_seconds - min_seconds) // n_batches + 1
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    boundaries = range(
        min_seconds, max_seconds + interval_seconds + 1, interval_seconds
    )
    intervals = pairwise(
        timestamp_add("SECOND", lit(boundary), epoch) for boundary in boundaries
    )
    received_at = col("received_at")
    return [
        messages.filter((received_at >= start) & (received_at < end))
        for start, end in intervals
    ]


def _select_contributions(versions: DataFrame) -> DataFrame:
    """Select the columns needed to retract a version from the running totals later."""
    return with_targets(versions).select(
        "id", *VERSION_COLUMNS, PICKUP_TIME, SPEED, LOG_DURATION
    )


def _compute_time_key_totals(changes: DataFrame) -> DataFrame:
    return compute_group_totals(
        changes.withColumns(calendar_columns()), single_key_sets(TIME_KEYS), "sign"
    )
