"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "trip_duration"
PICKUP_TIME = "pickup_datetime"
DROPOFF_TIME = "dropoff_datetime"
STORE_AND_FWD_FLAG = "store_and_fwd_flag"
TRIP_ENDPOINTS = ("pickup", "dropoff")
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Numeric columns recorded by the taxi meter.
RAW_NUMERIC_COLUMNS = ("passenger_count", *COORDINATES, LABEL)
# Features of the basic models, in the order in which outlier removal processes them.
BASIC_FEATURES = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "passenger_count",
    *COORDINATES,
    "distance",
)
FEATURE_AND_LABEL_COLUMNS = (*BASIC_FEATURES, LABEL)
# The basic features known at pickup. The drop-off time is excluded because it leaks the label.
PRE_TRIP_FEATURES = tuple(name for name in BASIC_FEATURES if name != DROPOFF_TIME)

TRIP_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor_id", LongType()),
        StructField(PICKUP_TIME, TimestampNTZType()),
        StructField(DROPOFF_TIME, TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        *(StructField(name, DoubleType()) for name in COORDINATES),
        StructField(STORE_AND_FWD_FLAG, StringType()),
        StructField(LABEL, LongType()),
    ]
)

UNLABELLED_SCHEMA = StructType(
    [field for field in TRIP_SCHEMA if field.name not in (DROPOFF_TIME, LABEL)]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRIP_SCHEMA,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

ZONE_SCHEMA = StructType(
    [
        StructField("zone_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

LINEAR_MODEL_SCHEMA = StructType(
    [
        StructField("model_id", LongType()),
        StructField("intercept", DoubleType()),
        *(StructField(f"w_{name}", DoubleType()) for name in PRE_TRIP_FEATURES),
    ]
)

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "unlabelled_trips": UNLABELLED_SCHEMA,
    "later_trips": StructType(
        [StructField("request_id", LongType()), *UNLABELLED_SCHEMA]
    ),
    "trip_feed": FEED_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "zone_centers": ZONE_SCHEMA,
    "linear_models": LINEAR_MODEL_SCHEMA,
}
