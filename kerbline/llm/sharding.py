"""Deterministic shuffling and sharding using a Feistel permutation of the row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct
from pyspark.sql.types import IntegralType

from kerbline.functions.values import quoted
from kerbline.llm.words import mix64
from kerbline.operators.ordering import KeyRanges
from kerbline.session import distribute_package

N_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, stateless, invertible permutation of the integers in [0, `size`).

    A Feistel network permutes integers of an even bit width. Results of `size` or more are permuted
    again until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: Sequence[int]) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, indices: Sequence[int]) -> np.ndarray:
        return self._walk(indices, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, N_FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        indices = np.asarray(indices, np.int64).astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(f"Only the numbers from 0 up to {self.size} are permuted.")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            indices[pending] = (right << half_bits) | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `row_no`, `shard` and `slot` columns, all zero-based and contiguous.

    Rows are numbered by `order_by`, nulls first, and assigned to shards round-robin in permuted
    order. Shard sizes therefore differ by at most one row, the result is independent of the input
    partitioning, and `get_row_number` can look up the row in any slot without reading data.

    Rows that tie on `order_by`, such as duplicates, get consecutive numbers in arbitrary order.
    Other columns are not inspected and pass through, unless an added column has the same name.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    distribute_package(df.sparkSession)
    sort_keys = {}
    for i, name in enumerate(order_by):
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        value = df[name] if is_integer else df[name].cast("string")
        sort_keys[f"known_{i}"] = value.isNotNull().cast("int")
        sort_keys[f"value_{i}"] = coalesce(value, lit(0 if is_integer else ""))
    keyed = df.select(
        struct(*map(quoted, df.columns)).alias("row"),
        *(v.alias(k) for k, v in sort_keys.items()),
    )
    ranges = KeyRanges(keyed, list(sort_keys))
    permutation = FeistelPermutation(ranges.n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    numbered = ranges.number(keyed, "rank").select(
        "row", (col("rank") - 1).alias("row_no")
    )
    row = (
        col("row")
        .withField("row_no", col("row_no"))
        .withField("shard", (col("position") % n_shards).cast("int"))
        .withField("slot", expr(f"position DIV {n_shards}"))
    )
    permuted = numbered.withColumn("position", permute("row_no"))
    return permuted.select(row.alias("row")).select("row.*")


def get_row_number(
    shard: int, slot: int, n_rows: int, n_shards: int, seed: int = 0
) -> int:
    """Return the `row_no` that `assign_shards` places in a slot, e.g. to resume a training run."""
    return int(FeistelPermutation(n_rows, seed).backward([slot * n_shards + shard])[0])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    Rows are range-partitioned by shard and slot, so the task count is independent of the shard count.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
