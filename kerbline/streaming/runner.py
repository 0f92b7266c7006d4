"""Helpers for reading tables as streams and running streaming queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.operators.frames import cached
from kerbline.sources.folders import FILE_COLUMNS, is_file, list_names
from kerbline.sources.stored import StoredTable


class Pace(NamedTuple):
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, such as '1 minute', the job processes all available files and stops;
    the next run resumes from the checkpoint. With one, it keeps polling for new files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()

# Keep unbounded state on executor disks in RocksDB, and upload only its changelog at checkpoints.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if StoredTable(spark, path).exists():
        raise ValueError(
            f"{path} is the stored output of a job, whose files get replaced, so it cannot be"
            " streamed. Write the rows of `open_table` to a folder and stream that."
        )
    return _load_stream(spark, path, "parquet", schema, trigger_config)


def stream_files(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Stream one metadata row per new file, as in `list_files`, without reading file contents."""
    files = _load_stream(
        spark,
        path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        trigger_config,
        recursiveFileLookup=True,
    )
    return files.selectExpr(*FILE_COLUMNS)


def run_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: Pace,
    mode: str = "append",
    state_grows: bool = False,
) -> None:
    """Call `write_batch` with each micro-batch and its id, checkpointing under `output_dir`.

    A restart may replay the last batch with the same id, so `write_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Computing a batch commits its state, so do it exactly once, whatever `write_batch` reads.
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, batch_id)

    spark = stream.sparkSession
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(spark) if state_grows else nullcontext():
        query = writer.start(checkpointLocation=f"{output_dir}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not list_names(spark, f"{output_dir}/_checkpoint/commits"):
        # An empty source triggers no batch, but readers still expect the output table to exist.
        write_batch(spark.createDataFrame([], stream.schema), -1)


def _load_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    trigger_config: Pace,
    **options,
) -> DataFrame:
    if is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob.
        path = re.sub(r"(\w)$", r"[\1]", path)
    # By default Spark ignores files that are more than a week older than the newest file.
    limits = {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(path, file_format, schema, **limits, **options)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB settings to queries started in the block, without overriding session config."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
