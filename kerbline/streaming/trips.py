"""Streaming jobs over incoming trips: traffic metrics, scoring and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from kerbline.functions.clock import (
    calendar_columns,
    epoch_hour,
    epoch_hour_to_timestamp,
    week_hour,
)
from kerbline.functions.geometry import haversine_km
from kerbline.functions.values import trip_speed
from kerbline.learning.formulas import apply_formulas, newest_formula
from kerbline.operators.drift import DECIMALS, feature_moments, mean_gap, missing_gap
from kerbline.operators.frames import cached
from kerbline.operators.group_stats import SPEED
from kerbline.operators.joins import estimate_fixed_width_bytes, lookup_join
from kerbline.operators.traffic import TRAILING_COUNT_COLUMN, with_trailing_count
from kerbline.schema import PICKUP_TIME, TRIP_SCHEMA, UNLABELLED_SCHEMA
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.stored import BATCH, BatchedTable, BucketedTable, StoredTable
from kerbline.sources.tables import read_table, read_trips, table_path
from kerbline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_foreach_batch,
    read_stream,
)

MONITORED_FEATURES = ("passenger_count", "pickup_hour", "distance_haversine")


def run_trailing_counts(
    spark: SparkSession, trips_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each trip's trailing one-hour pickup count, updating it as late trips arrive.

    The table is bucketed by pickup hour. A batch recomputes only its own and the adjacent hours,
    and rewrites only the buckets in which a count has changed.
    """
    table = BucketedTable(
        spark, output_dir, epoch_hour(PICKUP_TIME), [PICKUP_TIME, "id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.load(with_trailing_count(batch_df), batch_id)
        elif table.is_new(batch_id):
            existing = _read_adjacent_hour_counts(table, batch_df).withColumnRenamed(
                TRAILING_COUNT_COLUMN, "before"
            )
            # Rows at the edge of the loaded hours are undercounted, so only write increased counts.
            count_increased = col(TRAILING_COUNT_COLUMN) > coalesce("before", lit(0))
            with (
                cached(
                    existing.unionByName(batch_df, allowMissingColumns=True)
                ) as combined,
                cached(
                    with_trailing_count(combined).filter(count_increased).drop("before")
                ) as updates,
            ):
                table.upsert(updates, "id", batch_id)

    pickups = read_stream(spark, trips_path, TRIP_SCHEMA, pace).select(
        "id", PICKUP_TIME
    )
    run_foreach_batch(
        pickups.filter(col(PICKUP_TIME).isNotNull()), upsert_batch, output_dir, pace
    )
    return table.read()


def run_speed_profile(
    spark: SparkSession, trips_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the mean speed per hour of the week. State is at most 168 rows, even with late data."""
    profile = (
        read_stream(spark, trips_path, TRIP_SCHEMA, pace)
        .filter(col(PICKUP_TIME).isNotNull())
        .groupBy(week_hour(PICKUP_TIME).alias("pickup_week_hour"))
        .agg(count("*").alias("n_trips"), avg(trip_speed()).alias(SPEED))
    )
    table = StoredTable(spark, output_dir)
    run_foreach_batch(profile, table.replace, output_dir, pace, mode="complete")
    return table.read()


def run_scoring(
    spark: SparkSession,
    trips_path: str,
    models_path: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a prediction per incoming trip, reloading the latest stored model for each batch."""
    table = BatchedTable(spark, output_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        formula = newest_formula(read_table(spark, models_path))
        if not formula:
            raise ValueError(f"{models_path} holds no model to score with.")
        table.append(apply_formulas(batch_df, formula), batch_id)

    run_foreach_batch(
        read_stream(spark, trips_path, UNLABELLED_SCHEMA, pace),
        score_batch,
        output_dir,
        pace,
    )
    return table.read().drop(BATCH)


def run_drift_monitor(
    spark: SparkSession,
    trips_path: str,
    baseline_path: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a daily `report` of feature drift between incoming trips and the labelled baseline.

    The `baseline` is computed and persisted on the first run, so restarts reuse the same one.
    """
    baseline = StoredTable(spark, f"{output_dir}/baseline")
    if not baseline.exists():
        labelled = read_trips(spark, baseline_path, keep_unknown=False)
        baseline.replace(_compute_moments(labelled, "train").drop("n_trips"))
    trips = read_stream(spark, trips_path, UNLABELLED_SCHEMA, pace)
    daily_moments = _compute_moments(
        trips.filter(col(PICKUP_TIME).isNotNull()), "test", "pickup_date"
    )
    report = StoredTable(spark, f"{output_dir}/report")

    def write_report(batch_df: DataFrame, batch_id: int) -> None:
        joined = batch_df.join(baseline.read(), "feature", "left")
        drift_columns = mean_gap().alias("mean_diff"), missing_gap().alias("nan_diff")
        report.replace(joined.select(*batch_df.columns, *drift_columns), batch_id)

    run_foreach_batch(daily_moments, write_report, output_dir, pace, mode="complete")
    return report.read()


def stream_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all labelled trips and return each trip's trailing one-hour pickup count."""
    return run_trailing_counts(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "counts")
    )


def stream_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all labelled trips and return the mean speed per hour of the week."""
    return run_speed_profile(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "speeds")
    )


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all unlabelled trips and return the latest stored model's predictions."""
    trips_path = table_path(data_dir, "unlabelled_trips")
    models_path = table_path(data_dir, "linear_models")
    return run_scoring(
        spark, trips_path, models_path, new_scratch_path(spark, "scores")
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all unlabelled trips and return the daily drift report."""
    trips_path = table_path(data_dir, "unlabelled_trips")
    baseline_path = table_path(data_dir, "trips")
    return run_drift_monitor(
        spark, trips_path, baseline_path, new_scratch_path(spark, "drift")
    )


def _read_adjacent_hour_counts(table: BucketedTable, batch_df: DataFrame) -> DataFrame:
    """Read the stored counts for the batch's pickup hours and the hour before and after each."""
    hour = epoch_hour(PICKUP_TIME)
    hours = (
        batch_df.select(hour.alias("hour"))
        .distinct()
        .select(explode(sequence(col("hour") - 1, col("hour") + 1)).alias("hour"))
        .distinct()
    )
    min_hour, max_hour, n_hours = hours.agg(
        F.min("hour"), F.max("hour"), count("*")
    ).first()
    start, end = (
        epoch_hour_to_timestamp(lit(bound).cast("bigint"))
        for bound in (min_hour, max_hour)
    )
    # A plain range predicate is pushed down to the Parquet scan, skipping the buckets' other hours.
    in_range = col(PICKUP_TIME).between(start, end + expr("INTERVAL 1 HOUR"))
    buckets = table.buckets_of(
        hours.select(epoch_hour_to_timestamp(col("hour")).alias(PICKUP_TIME))
    )
    counts = table.read_buckets(buckets).filter(in_range)
    return lookup_join(
        counts, hours, {"hour": hour}, "semi", estimate_fixed_width_bytes(n_hours, 1)
    )


def _compute_moments(trips: DataFrame, prefix: str, *group_keys: str) -> DataFrame:
    features = trips.withColumns(
        {**calendar_columns(), "distance_haversine": haversine_km()}
    )
    moments = feature_moments(features, MONITORED_FEATURES, *group_keys)
    return moments.withColumnsRenamed({name: f"{prefix}_{name}" for name in DECIMALS})
