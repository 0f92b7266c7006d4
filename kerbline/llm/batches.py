"""Helpers that bound the memory usage of Python tasks whose rows contain full documents."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from kerbline.session import distribute_package

# Bytes of a batch to process at a time. Intermediate arrays are about 30 times larger.
SLICE_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at two slices, unless a limit is set."""
    distribute_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` of a text or list column."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_nested(values.type)
        lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
        byte_width = values.type.value_type.byte_width if is_list else 1
        row_bytes = lengths.fill_null(0).to_numpy().astype(np.int64) * byte_width
        starts = np.flatnonzero(
            np.diff((row_bytes.cumsum() - row_bytes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
