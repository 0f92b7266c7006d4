"""Helpers for building small tables and comparing results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.schema import TABLE_SCHEMAS, TRIP_SCHEMA
from kerbline.sources.folders import OwnFolder

MONDAY = datetime(2016, 1, 4)


def make_trip(number: int, minutes: float = 0, **overrides) -> dict:
    """Build a synthetic ten-minute trip that starts `minutes` minutes after `MONDAY`."""
    pickup = MONDAY + timedelta(minutes=minutes)
    return {
        "id": f"id{number:05d}",
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=10),
        "passenger_count": 1,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.77,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
        **overrides,
    }


def make_message(number: int, received_minutes: float, payload: dict) -> dict:
    """Build a feed message that arrives `received_minutes` minutes after `MONDAY`."""
    return {
        "message_id": number,
        "received_at": MONDAY + timedelta(minutes=received_minutes),
        **payload,
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType = TRIP_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def column(table: DataFrame, name: str, order: str = "id") -> list:
    return [row[0] for row in table.orderBy(order).select(name).collect()]


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def sql_setting(spark: SparkSession, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def crash_before_commit(table: str = ""):
    """Inject and expect a job failure after a table's files are written but before the commit."""
    return _crash_at_commit(table, committed=False)


def crash_after_commit(table: str = ""):
    """Inject and expect a job failure immediately after a commit to a table."""
    return _crash_at_commit(table, committed=True)


def run_with_crash_after_each_commit(
    job: Callable[[], DataFrame],
) -> tuple[DataFrame, int]:
    """Crash and restart a job after each commit. Return its final result and the crash count."""
    publish_as, n_crashes = OwnFolder.publish_as, 0

    def publish_and_crash(folder: OwnFolder, target: str) -> None:
        publish_as(folder, target)
        raise OSError("stopped by the test")

    with patch.object(OwnFolder, "publish_as", publish_and_crash):
        while True:
            try:
                return job(), n_crashes
            except (OSError, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)
                n_crashes += 1


@contextmanager
def run_ahead(
    spark: SparkSession, data_dir: str, queries: list[Callable], width: int = 6
):
    """Yield a function that returns a query's result and prefetches the next few in `queries`.

    A query on a small table leaves most cores idle, so running several concurrently saves time.
    """
    futures = {}
    with ThreadPoolExecutor(width) as pool:

        def get_result(query: Callable) -> pa.Table:
            for upcoming in queries[queries.index(query) :][:width]:
                if upcoming not in futures:
                    futures[upcoming] = pool.submit(
                        lambda query_fn: query_fn(spark, data_dir).toArrow(), upcoming
                    )
            return futures[query].result()

        yield get_result


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-8,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


@contextmanager
def _crash_at_commit(table: str, committed: bool):
    publish_as = OwnFolder.publish_as

    def publish_or_crash(folder: OwnFolder, target: str) -> None:
        should_crash = f"{table}/_versions/" in target or f"{table}/batch=" in target
        if committed or not should_crash:
            publish_as(folder, target)
        if should_crash:
            raise OSError("stopped by the test")

    with (
        patch.object(OwnFolder, "publish_as", publish_or_crash),
        pytest.raises((OSError, StreamingQueryException), match="stopped by the test"),
    ):
        yield


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
