"""Jobs that filter, sample, split, order and look up trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from kerbline.functions.clock import epoch_seconds
from kerbline.operators.ordering import with_row_number
from kerbline.operators.sampling import held_out, sample_rows
from kerbline.plans.exploration import MAX_PLAUSIBLE_DURATION_SECONDS
from kerbline.schema import LABEL, PICKUP_TIME
from kerbline.sources.tables import load_table

_NULLS_LAST_TIMESTAMP = 2**62


def filter_trips(
    spark: SparkSession,
    data_dir: str,
    before: str = "2016-01-02",
    under_seconds: int = 100_000,
) -> DataFrame:
    """Return trips that start before a cutoff and last under `under_seconds`, to plot over time."""
    is_before_cutoff = col(PICKUP_TIME) < lit(before).cast("timestamp_ntz")
    is_plausible = (col(LABEL) < MAX_PLAUSIBLE_DURATION_SECONDS).alias(
        f"under_{MAX_PLAUSIBLE_DURATION_SECONDS}"
    )
    trips = load_table(spark, data_dir, "trips").filter(
        is_before_cutoff & (col(LABEL) < under_seconds)
    )
    return trips.select("id", PICKUP_TIME, LABEL, is_plausible)


def sample_trips(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a deterministic uniform sample of exactly `size` trips, for plotting."""
    return sample_rows(load_table(spark, data_dir, "trips"), size)


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trips to 'train' or 'valid' using a reproducible random 80/20 split."""
    trips = load_table(spark, data_dir, "trips")
    subset = when(held_out(trips), "valid").otherwise("train")
    return trips.select("id", subset.alias("subset"), LABEL)


def trips_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all trips, ordered by pickup time (nulls last) and then id."""
    pickup_seconds = coalesce(epoch_seconds(PICKUP_TIME), lit(_NULLS_LAST_TIMESTAMP))
    trips = load_table(spark, data_dir, "trips").select(
        "id", PICKUP_TIME, pickup_seconds.alias("second")
    )
    return with_row_number(trips, ["second", "id"]).drop("second")


def first_trips(spark: SparkSession, data_dir: str, size: int = 100_000) -> DataFrame:
    """Return the pickup coordinates of the first `size` trips by id, for map previews."""
    numbered = with_row_number(load_table(spark, data_dir, "trips"), ["id"], first=size)
    return numbered.select("id", "row_no", "pickup_longitude", "pickup_latitude")


def trip_lookup(spark: SparkSession, data_dir: str, index: int = 10) -> DataFrame:
    """Return the drop-off point and pickup time of the trip at zero-based `index` in id order."""
    trips = load_table(spark, data_dir, "trips")
    projected = trips.select("id", "dropoff_latitude", "dropoff_longitude", PICKUP_TIME)
    trip = projected.orderBy("id").offset(index).limit(1)
    return trip.withColumn("pickup_epoch_ns", epoch_seconds(PICKUP_TIME) * 10**9)
