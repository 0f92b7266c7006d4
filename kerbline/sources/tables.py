"""Readers that load input tables with their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DoubleType, StructType

from kerbline.operators.frames import union_splits
from kerbline.operators.joins import lookup_join
from kerbline.schema import LINE_SCHEMA, TABLE_SCHEMAS, TRIP_SCHEMA
from kerbline.sources.csv_exports import Exports
from kerbline.sources.folders import read_leading_bytes, list_files, materialize
from kerbline.sources.stored import StoredTable

_PARQUET_MAGIC = b"PAR1"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from `data_dir`, stored as either a `StoredTable` or plain Parquet."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    table = StoredTable(spark, path)
    return (
        table.read().to(schema)
        if table.exists()
        else spark.read.schema(schema).parquet(path)
    )


def load_both_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of labelled and unlabelled trips, distinguished by the `split` column."""
    return union_splits(
        load_table(spark, data_dir, "trips"),
        load_table(spark, data_dir, "unlabelled_trips"),
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the `StoredTable` at `path`, falling back to plain Parquet."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List CSV exports like `list_files`. For a table of CSV lines, `size` is the line count."""
    if not is_table_path(spark, path):
        return list_files(spark, path)
    lines = read_table(spark, path)
    if not _is_lines_table(lines):
        raise ValueError(f"{path} holds neither CSV files nor a table of their lines.")
    line_counts = lines.groupBy("file_name").agg(count("*").alias("size"))
    return line_counts.selectExpr(
        "file_name AS path", "*", "timestamp(NULL) AS modified"
    )


def open_exports(spark: SparkSession, path: str, files_df: DataFrame) -> Exports:
    """Open a subset of the files from `list_exports`. It must be small enough to collect."""
    if is_table_path(spark, path):
        lines = read_table(spark, path)
        file_names = files_df.select("file_name")
        return Exports.from_lines(lookup_join(lines, file_names, ["file_name"], "semi"))
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files_df.collect()
    ]
    return Exports.from_files(spark, escaped_paths)


def read_trips(
    spark: SparkSession,
    path: str,
    schema: StructType = TRIP_SCHEMA,
    keep_unknown: bool = True,
) -> DataFrame:
    """Read trips from a table, CSV files or a table of CSV lines.

    Malformed CSV lines are dropped. The rest are materialized so that they are parsed only once.
    """
    if _is_text_path(spark, path):
        exports = Exports.from_files(spark, path)
    elif _is_lines_table(df := read_table(spark, path)):
        exports = Exports.from_lines(df)
    else:
        trips = conform_to_schema(df, schema)
        return trips if keep_unknown else trips.select(schema.names)
    output_schema = exports.with_unknown_columns(schema) if keep_unknown else schema
    return materialize(exports.trips(output_schema), "parsed")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema`, drop trip columns it omits, and pass other columns through.

    Missing columns are added as null. NaN is also converted to null, because Spark sorts it above
    every number and propagates it through sums.
    """
    if "id" not in df.columns:
        raise ValueError(f"A trip table needs an id column; this one has {df.columns}.")
    typed_cols = {}
    for field in schema:
        sql_expr = field.name if field.name in df.columns else "NULL"
        sql_expr = f"CAST({sql_expr} AS {field.dataType.simpleString()})"
        is_double = field.dataType == DoubleType()
        typed_cols[field.name] = expr(
            f"nanvl({sql_expr}, NULL)" if is_double else sql_expr
        )
    return df.withColumns(typed_cols).drop(
        *set(TRIP_SCHEMA.names).difference(schema.names)
    )


def is_table_path(spark: SparkSession, path: str) -> bool:
    return (
        StoredTable(spark, path).exists()
        or read_leading_bytes(spark, path, 4) == _PARQUET_MAGIC
    )


def _is_text_path(spark: SparkSession, path: str) -> bool:
    return not is_table_path(spark, path) and bool(read_leading_bytes(spark, path, 1))


def _is_lines_table(df: DataFrame) -> bool:
    return set(df.columns) == set(LINE_SCHEMA.names)
