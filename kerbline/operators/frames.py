"""Helpers for reshaping DataFrames and moving small datasets between the driver and Spark."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.functions.clock import epoch_seconds
from kerbline.functions.geometry import LOCATION, haversine_km
from kerbline.functions.values import constant_array, number_sql
from kerbline.schema import (
    DROPOFF_TIME,
    TRIP_ENDPOINTS,
    FEATURE_AND_LABEL_COLUMNS,
    PICKUP_TIME,
)

TRAIN, TEST = "train", "test"

# Identifier and timestamp columns that appear in both splits but are not model features.
NON_FEATURE_COLUMNS = ("id", "pickup_date", "pickup_datetime", "pickup_datetime_group")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python worker job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small parameter table, raising ValueError if it has more than `max_rows` rows."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows} {description} are not supported.")
    return rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory or disk for the duration of a `with` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would use at most half of the cores."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * frame.rdd.getNumPartitions() <= parallelism
    return (
        frame.repartition(parallelism, *frame.columns) if is_underpartitioned else frame
    )


def union_splits(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union labelled and unlabelled trips, setting `split` to 'train' and 'test' respectively."""
    return labelled.withColumn("split", lit(TRAIN)).unionByName(
        unlabelled.withColumn("split", lit(TEST)), allowMissingColumns=True
    )


def trip_key_columns(trips: DataFrame) -> list[str]:
    """Return the key columns of a trip. `id` is unique only within a split."""
    return [name for name in ("id", "split") if name in trips.columns]


def common_feature_columns(labelled: DataFrame, unlabelled: DataFrame) -> list[str]:
    """Return the feature columns present in both DataFrames."""
    candidate_columns = set(unlabelled.columns).difference(NON_FEATURE_COLUMNS)
    return [name for name in labelled.columns if name in candidate_columns]


def select_trip_measures(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select numeric trip columns, with times as epoch seconds and `distance` added in km."""
    time_columns = [
        name for name in (PICKUP_TIME, DROPOFF_TIME) if name in trips.columns
    ]
    numeric = trips.withColumns(
        {
            **{name: epoch_seconds(name) for name in time_columns},
            "distance": haversine_km(),
        }
    )
    return numeric.select(
        "id",
        *(name for name in FEATURE_AND_LABEL_COLUMNS if name in numeric.columns),
        *passthrough_columns,
    )


def stack_points(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot trip endpoints into rows of `trip_end`, `latitude` and `longitude` in a single scan.

    Endpoints with a missing coordinate are dropped.
    """
    stack_args = ", ".join(
        f"'{end}', {end}_latitude, {end}_longitude" for end in TRIP_ENDPOINTS
    )
    points = trips.select(
        *passthrough_columns,
        expr(f"stack(2, {stack_args}) AS (trip_end, latitude, longitude)"),
    )
    return points.where(LOCATION.is_complete())


def sum_nonzero_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, keeping groups with at least one nonzero sum."""
    value_columns = [name for name in frame.columns if name not in keys]
    sums = frame.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in value_columns)
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in value_columns))


def columns_to_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, preserving order and nulls."""
    return array(*columns).cast("array<double>")


def array_to_columns(array_column: str, names: Sequence[str]) -> list[Column]:
    """Split an array column into named columns; the inverse of `columns_to_array`."""
    return [
        col(array_column)[position].alias(name) for position, name in enumerate(names)
    ]


def unpivot_values(
    frame: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot `columns` into rows of `position` and `value`, so one aggregate covers them all."""
    value_exprs = [number_sql(name) for name in columns]
    if len(value_exprs) == 1:
        return frame.selectExpr(
            *passthrough_columns, "0 AS position", f"{value_exprs[0]} AS value"
        )
    return frame.selectExpr(
        *passthrough_columns,
        f"posexplode(array({', '.join(value_exprs)})) AS (position, value)",
    )


def lookup_by_position(values: Sequence, element_type: str) -> Column:
    """Return the element of `values` at an unpivoted row's `position`."""
    return constant_array(values, element_type)[col("position")]
