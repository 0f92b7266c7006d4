"""Streaming jobs over the trip feed, whose messages may be late, duplicated or out of order.

None of the jobs sets a watermark, so late messages are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.clock import epoch_hour, epoch_hour_to_timestamp
from kerbline.functions.geometry import DROPOFF
from kerbline.operators.checks import duration_mismatches
from kerbline.operators.incremental import RunningTotals
from kerbline.operators.versions import (
    latest_in_buckets,
    get_latest_versions,
    open_version_table,
)
from kerbline.operators.zones import Zoning
from kerbline.schema import FEED_SCHEMA, PICKUP_TIME
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import BATCH, BatchedTable
from kerbline.sources.tables import read_table, table_path
from kerbline.streaming.retractions import build_changelog
from kerbline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_foreach_batch,
    read_stream,
)

_ZONE_HOUR_KEYS = ["dropoff_cluster", "hour_start"]


def run_upserts(
    spark: SparkSession, feed_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each trip's latest message into a table, which is the stream's only state."""
    table = open_version_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(get_latest_versions(batch_df), latest_in_buckets, batch_id)

    run_foreach_batch(
        read_stream(spark, feed_path, FEED_SCHEMA, pace), upsert_batch, output_dir, pace
    )
    return table.read()


def run_duration_alerts(
    spark: SparkSession, feed_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append one alert per message whose duration does not match its timestamps.

    The deduplication state holds the id of every message that has raised an alert.
    """
    table = BatchedTable(spark, output_dir)
    mismatches = duration_mismatches(read_stream(spark, feed_path, FEED_SCHEMA, pace))
    alerts = mismatches.select("message_id", "id", "received_at", "difference")
    run_foreach_batch(
        alerts.dropDuplicates(["message_id"]),
        table.append,
        output_dir,
        pace,
        state_grows=True,
    )
    return table.read().drop(BATCH)


def run_zone_counts(
    spark: SparkSession,
    feed_path: str,
    zones_path: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly `totals` per drop-off zone. A correction retracts the trip's previous count.

    The state holds each trip's current zone and hour, so a batch looks up only its own ids.
    """
    zoning = Zoning.from_table(read_table(spark, zones_path))
    messages = read_stream(spark, feed_path, FEED_SCHEMA, pace)
    with_zone = zoning.assign(messages, {"dropoff_cluster": DROPOFF})
    with_hour = with_zone.withColumn(
        "hour_start", epoch_hour_to_timestamp(epoch_hour(PICKUP_TIME))
    )
    changes = build_changelog(with_hour, _ZONE_HOUR_KEYS).withColumnRenamed(
        "sign", "n_trips"
    )
    totals = RunningTotals(spark, f"{output_dir}/totals", _ZONE_HOUR_KEYS)
    run_foreach_batch(changes.dropna(), totals.add, output_dir, pace, state_grows=True)
    return totals.read()


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return the latest message for each trip."""
    return run_upserts(
        spark, table_path(data_dir, "trip_feed"), new_scratch_path(spark, "current")
    )


def stream_duration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return the duration alerts."""
    feed_path = table_path(data_dir, "trip_feed")
    return run_duration_alerts(spark, feed_path, new_scratch_path(spark, "alerts"))


def stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return trip counts per drop-off zone and pickup hour."""
    feed_path = table_path(data_dir, "trip_feed")
    zones_path = table_path(data_dir, "zone_centers")
    return run_zone_counts(
        spark, feed_path, zones_path, new_scratch_path(spark, "counts")
    )
