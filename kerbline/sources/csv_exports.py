"""Parsing and validation of CSV exports with per-file headers and possibly malformed lines.

Spark's CSV reader assumes one column order for all files in a scan and does not report why a line
is malformed. This module reads each line as a row and joins it to its file's layout ID (a hash of
the header) and then to the layout itself. Files of any size and any mix of layouts can therefore
be validated and cast in a single parallel scan.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kerbline.functions.text import is_decimal, parse_as, split_fields, nullify_missing
from kerbline.operators.frames import collect_bounded
from kerbline.operators.joins import lookup_join, measure_bytes
from kerbline.schema import TRIP_SCHEMA
from kerbline.session import map_concurrently
from kerbline.sources.folders import materialize

ACCEPTED = "accepted"
BLANK = "blank"
MAX_COLUMNS = 10_000

_MALFORMED_REASON_SQL = f"""CASE
    WHEN line_text = '' THEN '{BLANK}'
    WHEN line_text = header_text THEN 'repeated_header'
    WHEN size(fields) != n_fields THEN 'field_count' END"""


class Exports:
    """A set of CSV files, held as a materialized header table and a DataFrame of data lines."""

    def __init__(self, header_lines: DataFrame, data_lines: DataFrame):
        headers = header_lines.select(
            "file_name",
            xxhash64("line_text").alias("layout"),
            col("line_text").alias("header_text"),
            split_fields("line_text").alias("names"),
        )
        self._headers = materialize(headers, "headers").withColumn(
            "n_fields", F.size("names")
        )
        self._lines = data_lines

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Exports":
        """Create an instance from a DataFrame of `file_name`, `line_no` and `line_text`."""
        return cls(lines.filter("line_no = 1"), lines.filter("line_no > 1"))

    @classmethod
    def from_files(cls, spark: SparkSession, path: str | list[str]) -> "Exports":
        """Read text files recursively under a path without materializing their contents.

        As a result, line numbers are arbitrary until `assign_line_numbers` is applied, and each
        header also appears among the data lines, where it is rejected as a repeated header.
        """
        lines = _read_lines_with_ids(spark, path)
        first_line = min_by("line_text", "line_no").alias("line_text")
        return cls(
            lines.filter("block = 0").groupBy("file_name").agg(first_line), lines
        )

    def checked(self, schema: StructType = TRIP_SCHEMA) -> DataFrame:
        """Return every data line with its validation `outcome` and typed values.

        The outcome is the first match among 'blank', 'repeated_header', 'field_count', 'no_id',
        'bad_value' and 'accepted'. Columns missing from a file are null.
        """
        return self._parsed(schema, *self._lines.columns).withColumnRenamed(
            "_outcome", "outcome"
        )

    def trips(self, schema: StructType = TRIP_SCHEMA) -> DataFrame:
        """Return the valid lines as a DataFrame with the given schema."""
        return self._parsed(schema).filter(f"_outcome = '{ACCEPTED}'").drop("_outcome")

    def with_unknown_columns(self, schema: StructType) -> StructType:
        """Extend `schema` with a string field for each header column not in it or `TRIP_SCHEMA`."""
        names_df = self._headers.select(explode("names").alias("name")).distinct()
        header_cols = {
            row.name for row in collect_bounded(names_df, MAX_COLUMNS, "column names")
        }
        unknown_cols = sorted(header_cols - {"", *TRIP_SCHEMA.names, *schema.names})
        return StructType(
            [*schema, *(StructField(name, StringType()) for name in unknown_cols)]
        )

    def outcomes(self) -> DataFrame:
        """Return the line count and first line number for each file and outcome."""
        return (
            self.checked()
            .groupBy("file_name", "outcome")
            .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        )

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) for each column of each file."""
        valid_fields = "if(line_text != '' AND size(fields) = n_fields, fields, NULL)"
        is_integer = parse_as("text", LongType()).isNotNull()
        type_rank = when(~is_decimal("text"), 2).when(is_integer, 0).otherwise(1)
        stats_df = (
            self._split_lines(self._layouts())
            .selectExpr("file_name", f"posexplode({valid_fields}) AS (place, field)")
            .withColumn("text", nullify_missing(col("field")))
            .groupBy("file_name", "place")
            .agg(
                count("text").alias("n_values"),
                F.max(when(col("text").isNotNull(), type_rank)).alias("width"),
            )
        )
        columns = self._headers.selectExpr(
            "file_name", "posexplode(names) AS (place, column_name)"
        )
        return columns.join(stats_df, ["file_name", "place"], "left").selectExpr(
            "file_name",
            "column_name",
            "place + 1 AS column_no",
            "coalesce(n_values, 0) AS n_values",
            "decode(width, 0, 'bigint', 1, 'double', 'string') AS inferred_type",
        )

    def _parsed(self, schema: StructType, *keep_cols: str) -> DataFrame:
        indices = transform(
            lit(schema.names), lambda name: array_position("names", name) - 1
        )
        layouts = self._layouts().withColumn("places", indices.cast("array<int>"))
        values = transform(
            "places", lambda index: nullify_missing(get("fields", index))
        )
        field_by_expr = {
            f"get(_texts, {index})": field for index, field in enumerate(schema)
        }
        typed_df = (
            self._split_lines(layouts)
            .select(
                *keep_cols,
                F.expr(_MALFORMED_REASON_SQL).alias("_fault"),
                values.alias("_texts"),
            )
            .withColumns(
                {
                    f.name: parse_as(expr, f.dataType)
                    for expr, f in field_by_expr.items()
                }
            )
        )
        bad_cast = " OR ".join(
            f"{expr} IS NOT NULL AND {field.name} IS NULL"
            for expr, field in field_by_expr.items()
            if field.dataType != StringType()
        )
        error = f"CASE WHEN id IS NULL THEN 'no_id' WHEN {bad_cast or 'false'} THEN 'bad_value' END"
        # The explode blocks predicate pushdown, so filtering on the outcome does not parse twice.
        outcome = F.expr(f"explode(array(coalesce(_fault, {error}, '{ACCEPTED}')))")
        return typed_df.withColumn("_outcome", outcome).drop("_fault", "_texts")

    def _layouts(self) -> DataFrame:
        return self._headers.drop("file_name").distinct()

    def _split_lines(self, layouts: DataFrame) -> DataFrame:
        lines = self._lines
        lookups = [self._headers["file_name", "layout"], layouts.drop("names")]
        sizes = map_concurrently(lines.sparkSession, measure_bytes, lookups)
        for join_key, lookup, size in zip(["file_name", "layout"], lookups, sizes):
            lines = lookup_join(lines, lookup, [join_key], lookup_bytes=size)
        return lines.withColumn("fields", split_fields("line_text"))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as rows of `file_name`, `line_no` (1-based) and `line_text`."""
    lines = materialize(_read_lines_with_ids(spark, path), "lines")
    return assign_line_numbers(lines, lines)


def assign_line_numbers(subset: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers to `subset`, using block sizes from materialized `all_lines`."""
    running_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        all_lines.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("line_no").alias("last_no"))
        .select("file_name", "block", (running_count - col("last_no")).alias("shift"))
    )
    joined_df = lookup_join(
        subset, materialize(offsets, "blocks"), ["file_name", "block"]
    )
    return joined_df.withColumn("line_no", F.expr("line_no + shift")).drop(
        "block", "shift"
    )


def _read_lines_with_ids(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines with IDs that are consecutive within a block. A large file spans many blocks."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line_text",
    )
