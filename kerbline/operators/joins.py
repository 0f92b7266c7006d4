"""Join a large, possibly skewed table to a lookup table with one row per key."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from kerbline.functions.values import constant_array, quoted

BROADCAST_BYTES = 64 * 2**20
# Only this many of the most frequent keys are salted. Any other key holds under 1% of the rows.
MAX_HOT_KEYS = 100

_ROW_BYTES, _FIELD_BYTES = 24, 8


def measure_bytes(table: DataFrame) -> int:
    """Estimate a table's size in bytes as the build side of a hash join.

    Supports scalar columns and arrays of numbers or structs.
    """
    return table.select(total_bytes_expr(table.schema)).first()[0]


def total_bytes_expr(schema: StructType) -> Column:
    """Return `measure_bytes` as an aggregate expression, so it can share an existing scan."""

    def variable_width_sql(field: StructField) -> str:
        if isinstance(field.dataType, StringType | BinaryType):
            return f"coalesce(octet_length(`{field.name}`), 0)"
        if isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            n_slots = (
                2 + len(element_type) if isinstance(element_type, StructType) else 1
            )
            return (
                f"coalesce(array_size(`{field.name}`), 0) * {n_slots * _FIELD_BYTES}L"
            )
        return "0"

    row_bytes_sql = " + ".join(
        [
            str(estimate_fixed_width_bytes(1, len(schema))),
            *map(variable_width_sql, schema),
        ]
    )
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


def estimate_fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    """Return the `measure_bytes` estimate for a table of numbers, dates and timestamps."""
    return n_rows * (_ROW_BYTES + _FIELD_BYTES * n_columns)


def fits_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Check whether a table is small enough to broadcast, scanning it unless `size` is given."""
    return (measure_bytes(table) if size is None else size) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `lookup` onto `rows` as a 'left', 'inner', 'semi' or 'anti' join.

    `keys` lists the lookup's join key columns, or maps each to the expression over `rows` that it
    must equal. A small lookup is broadcast. Otherwise both sides are shuffled, and each hot key is
    salted in proportion to its share of the rows.
    """
    if not isinstance(keys, Mapping):
        keys = {name: col(name) for name in keys}
    can_broadcast = fits_broadcast(lookup, lookup_bytes)
    lookup = lookup.withColumnsRenamed({name: f"_lookup_{name}" for name in keys})
    join_keys = {f"_lookup_{name}": expr for name, expr in keys.items()}
    if can_broadcast:
        lookup = broadcast(lookup)
    else:
        row_key = _hash_key(join_keys.values())
        lookup_key = _hash_key(map(col, join_keys))
        salt_counts = _hot_key_salt_counts(rows, row_key)
        n_row_salts, n_lookup_salts = (
            coalesce(try_element_at(salt_counts, key), lit(1))
            for key in (row_key, lookup_key)
        )
        exploded_salts = explode(sequence(lit(0), n_lookup_salts - 1))
        lookup = lookup.withColumn("_lookup_salt", exploded_salts).hint("merge")
        # Hash only the id when available, so Spark can still prune the other columns.
        salt_columns = ["id"] if "id" in rows.columns else map(quoted, rows.columns)
        join_keys["_lookup_salt"] = pmod(F.hash(*salt_columns), n_row_salts)
    condition = [col(name) == expr for name, expr in join_keys.items()]
    return rows.join(lookup, condition, how).drop(*join_keys)


def _hash_key(key_columns) -> Column:
    """Hash a join key as strings, so the result does not depend on integer width."""
    return xxhash64(*(column.cast("string") for column in key_columns))


def _hot_key_salt_counts(rows: DataFrame, key: Column) -> Column:
    """Map each key that exceeds an average shuffle partition to the number of salts it needs."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.select(key.alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    n_rows = top_counts.pop(None, 0)
    salt_counts = {
        key_hash: math.ceil(count / n_rows * n_partitions)
        for key_hash, count in top_counts.items()
    }
    entries = [
        {"key": key_hash, "salts": n_salts}
        for key_hash, n_salts in salt_counts.items()
        if n_salts > 1
    ]
    return map_from_entries(constant_array(entries, "struct<key:bigint,salts:int>"))
