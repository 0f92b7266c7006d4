"""Deduplicate a message feed to the latest version of each trip."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    first,
    lit,
    row_number,
    when,
)

from kerbline.operators.joins import fits_broadcast
from kerbline.sources.stored import BUCKET, BucketedTable

VERSION_COLUMNS = ("received_at", "message_id")


def open_version_table(spark: SparkSession, path: str) -> BucketedTable:
    """Open the table that stores one version per trip, bucketed by id."""
    return BucketedTable(spark, path, col("id"), ["id"])


def get_latest_versions(messages: DataFrame, *partition_columns: str) -> DataFrame:
    """Return the latest row per id by `received_at`, then `message_id`. Nulls count as oldest.

    Spark keeps one row per id in each task before the shuffle, so hot ids are cheap. No shuffle is
    needed if the rows are already partitioned by `partition_columns`, which must be functionally
    dependent on the id.
    """
    newest_first = Window.partitionBy(*partition_columns, "id").orderBy(
        *map(desc_nulls_last, VERSION_COLUMNS)
    )
    ranked = messages.withColumn("_age", row_number().over(newest_first))
    return ranked.filter("_age = 1").drop("_age")


def latest_in_buckets(versions: DataFrame) -> DataFrame:
    """Deduplicate by id within each bucket. This is the merge function for a version table."""
    return get_latest_versions(versions, BUCKET)


def latest_with_outcomes(versions: DataFrame) -> DataFrame:
    """Deduplicate like `latest_in_buckets` while tracking each trip's upsert `outcome`.

    Initially loaded trips are marked 'kept' and incoming messages 'inserted'. The outcome becomes
    'updated' when a message replaces an initially loaded trip.
    """
    in_initial_load = expr(
        f"max(outcome != 'inserted') OVER (PARTITION BY {BUCKET}, id)"
    )
    is_update = in_initial_load & col("message_id").isNotNull()
    outcome = when(is_update, "updated").otherwise(col("outcome"))
    return latest_in_buckets(versions.withColumn("outcome", outcome))


def as_initial_versions(trips: DataFrame) -> DataFrame:
    """Add null version columns to match the message schema, so any real message supersedes a trip."""
    return trips.selectExpr(
        "CAST(NULL AS bigint) AS message_id",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "*",
    )


def compute_net_changes(stored_versions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a batch's changelog: `sign` 1 for new versions and -1 for the versions they replace.

    Messages that are older than a trip's stored version, or that duplicate it, produce no rows.
    """
    ids = messages.select("id").distinct()
    matched = stored_versions.join(
        broadcast(ids) if fits_broadcast(ids) else ids, "id", "semi"
    )
    incoming = get_latest_versions(messages).withColumn("sign", lit(1))
    combined = incoming.unionByName(matched.withColumn("sign", lit(-1)))
    newest_first = Window.partitionBy("id").orderBy(
        *map(desc_nulls_last, VERSION_COLUMNS), "sign"
    )
    with_latest_sign = combined.withColumn("_winner", first("sign").over(newest_first))
    return with_latest_sign.filter("_winner = 1").drop("_winner")
