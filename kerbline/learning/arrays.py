"""Conversions between Arrow columns and NumPy matrices, and element-wise array aggregation."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Every task emits a row for every key, so keys are salted when the task count exceeds this.
TASKS_PER_SALT = 1000
# Partial sums are collected without a shuffle if their total size is within this limit.
MAX_UNMERGED_BYTES = 32 * 2**20
BYTES_PER_REDUCER = 16 * 2**20


class ArraySumAggregator:
    """Sums the array column `sums` element-wise per key, using MLlib's `Summarizer`."""

    def __init__(self, keys: Sequence[str], n_tasks: int):
        self._keys = list(keys)
        self._n_salts = math.ceil(n_tasks / TASKS_PER_SALT)
        self._total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias(
            "sums"
        )

    def of(self, df: DataFrame) -> dict[tuple, np.ndarray]:
        """Collect the sums by key to the driver. The caller must bound their number and size."""
        if self._n_salts > 1:
            salted_df = df.withColumn("salt", spark_partition_id() % self._n_salts)
            df = salted_df.groupBy(*self._keys, "salt").agg(self._total)
        *keys, sums = df.groupBy(*self._keys).agg(self._total).toArrow().columns
        arrays = (array.values.to_numpy() for array in sums)
        return dict(zip(zip(*(key.to_pylist() for key in keys)), arrays))


class PackedSumAggregator:
    """Sums `sums`, a binary column of packed doubles, element-wise per integer key.

    As in `treeAggregate`, merge stages are added only when the volume of partial sums requires it.
    """

    def __init__(self, keys: Sequence[str], n_tasks: int):
        self._keys, self._n_tasks = list(keys), n_tasks
        self._n_salts = math.ceil(n_tasks / TASKS_PER_SALT)

    def of(self, df: DataFrame, n_bytes: int) -> dict[tuple, np.ndarray]:
        """Collect the sums by key to the driver. The caller must bound their size, `n_bytes`."""
        unmerged_bytes = self._n_tasks * n_bytes
        n_reducers = min(self._n_tasks, math.ceil(unmerged_bytes / BYTES_PER_REDUCER))
        if self._n_salts > 1:
            salted_df = df.withColumn("salt", spark_partition_id() % self._n_salts)
            df = _merge_partial_sums(salted_df, [*self._keys, "salt"], n_reducers).drop(
                "salt"
            )
        if self._n_salts > 1 or unmerged_bytes > MAX_UNMERGED_BYTES:
            df = _merge_partial_sums(df, self._keys, n_reducers)
        return _sum_by_key(df.toArrow().to_batches(), self._keys)


def to_binary_column(values: np.ndarray, starts: Sequence[int] = (0,)) -> pa.Array:
    """Pack an array into a binary column, slicing its first axis into rows at `starts`."""
    offsets = np.append(starts, len(values)) * (values.nbytes // len(values))
    buffer_arrays = offsets.astype(np.int64), np.ascontiguousarray(values).view(
        np.uint8
    )
    buffers = [None, *map(pa.py_buffer, buffer_arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def decode_binary_value(
    value: pa.BinaryScalar, dtype: np.dtype | type = np.float64
) -> np.ndarray:
    """Decode one `to_binary_column` value into a flat array, which must not be modified."""
    return np.frombuffer(value.as_buffer(), dtype)


def decode_binary_column(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode and concatenate `to_binary_column` values into a flat, read-only array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack double columns into an (n_columns, n_rows) matrix, with NaN for null."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def vectors_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert equal-length double arrays to an (array_length, n_rows) matrix, with NaN for null.

    Spark transfers a single array column much faster than one column per element.
    """
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), -1)
        .T.copy()
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert an (array_length, n_rows) matrix to an array column.

    Unsigned bin indices are reinterpreted as signed bytes, which Spark requires.
    """
    values = matrix.T.ravel()
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix)
    return pa.ListArray.from_arrays(
        offsets, values.view("i1") if values.dtype == "u1" else values
    )


def list_column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an array column back to a matrix. The inverse of `matrix_to_list_column`."""
    values = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])
    matrix = values.reshape(len(column), -1).T.copy()
    return matrix.view("u1") if matrix.dtype == "i1" else matrix


def _merge_partial_sums(
    df: DataFrame, keys: Sequence[str], n_reducers: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, sums in _sum_by_key(batches, keys).items():
            yield pa.record_batch(
                [*np.int32(key)[:, None], to_binary_column(sums)], [*keys, "sums"]
            )

    schema = ", ".join([*(f"{key} int" for key in keys), "sums binary"])
    return df.repartition(n_reducers, *keys).mapInArrow(merge_partition, schema)


def _sum_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> dict[tuple, np.ndarray]:
    totals = {}
    for batch in batches:
        for key, sums in zip(
            zip(*(batch[name].to_pylist() for name in keys)), batch["sums"]
        ):
            if key in totals:
                totals[key] += decode_binary_value(sums)
            else:
                totals[key] = decode_binary_value(sums).copy()
    return totals
