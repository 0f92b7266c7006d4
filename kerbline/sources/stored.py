"""Plain Parquet tables supporting full overwrites, per-bucket rewrites and batch appends."""

import math
import statistics
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from kerbline.functions.values import quoted
from kerbline.session import with_session_settings
from kerbline.sources.folders import OwnFolder, list_names, size_in_bytes
from kerbline.sources.pointer import Output, Version

BATCH, BUCKET = "batch", "bucket"
ROWS_PER_BUCKET = 2_000_000
# A table is rewritten with more buckets once its median sampled bucket exceeds this size.
MAX_BUCKET_BYTES = 512 * 2**20
# Keeping one writer open per output partition avoids the pre-write sort and the spill it causes.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


class StoredTable(Output):
    """A versioned table made up of the Parquet files in the current version's folders."""

    def read(self) -> DataFrame:
        return self._open(self.paths())

    def replace(
        self, rows: DataFrame, label: str | int = "", split_by: str | None = None
    ) -> None:
        """Overwrite the table with `rows`, optionally partitioned by the `split_by` column."""
        folder = self.new_folder()
        output_df = (
            with_session_settings(rows, _UNSORTED_WRITE_SETTINGS) if split_by else rows
        )
        output_df.write.parquet(folder.path, partitionBy=split_by)
        self.point_to(Version(label, [folder.name], rows.schema.jsonValue()))

    def _open(self, paths: Sequence[str | None]) -> DataFrame:
        schema = StructType.fromJson(self.current.schema)
        rows = self.spark.read.schema(schema).parquet(*filter(None, paths))
        # Restore the column order, since Spark moves the partition column to the end.
        return rows.selectExpr(*map(quoted, schema.names))


class BucketedTable(StoredTable):
    """A table hash-bucketed by `key`, with one folder per bucket and files sorted by `order`.

    Updates are copy-on-write: only buckets containing the batch's keys are read and rewritten. The
    next version references their new folders and the existing folders of all other buckets, so no
    merge is needed on read.

    If a batch would overfill the buckets, the whole table is rewritten with it into more buckets,
    so that a small table's bucket count does not limit the parallelism of a large batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Column,
        order: Sequence[str],
        min_buckets: int = 16,
    ):
        super().__init__(spark, path)
        self._key = key
        self._order = list(order)
        self._min_buckets = min_buckets

    def load(
        self, rows: DataFrame, label: str | int = "", n_buckets: int | None = None
    ) -> None:
        """Overwrite the table with `rows`. By default, `n_buckets` scales with the row count."""
        n_buckets = n_buckets or max(
            self._min_buckets, math.ceil(rows.count() / ROWS_PER_BUCKET)
        )
        bucketed_df = self._bucketed(rows, n_buckets).hint("rebalance", BUCKET)
        self._write(bucketed_df, [None] * n_buckets, label)

    def is_new(self, batch_id: int) -> bool:
        """Return whether a batch has yet to be applied. Only the latest batch may be replayed."""
        if self.exists() and batch_id < self.label:
            raise ValueError(
                f"{self.root} is past batch {batch_id}. Was its checkpoint lost?"
            )
        return batch_id != self.label

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the keys in `rows` hash to."""
        return sorted(self._count_by_bucket(rows))

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        paths = self.paths()
        return self._open([paths[bucket] for bucket in buckets])

    def merge(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | int = "",
    ) -> None:
        """Rewrite the affected buckets by applying `merge_fn` to their rows and the batch's.

        The input to `merge_fn` is partitioned by the `BUCKET` column. If `merge_fn` also groups by
        that column and retains it, the merge takes a single shuffle. The batch must already be
        merged internally, because the first one is written as is.
        """
        if not self.exists():
            self.load(batch, label)
            return
        affected_df, folders = self._make_room(batch)
        union_df = self._bucketed(affected_df.unionByName(batch), len(folders))
        n_tasks = min(
            folders.count(None),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        self._rewrite(
            merge_fn(union_df.repartitionById(max(n_tasks, 1), BUCKET)), folders, label
        )

    def upsert(self, batch: DataFrame, id_col: str, label: str | int = "") -> None:
        """Upsert a batch on `id_col`. Rows with the same ID must have the same bucket key.

        This requires a join, but unlike `merge` it can spread one key's rows over many tasks.
        """
        affected_df, folders = self._make_room(batch)
        rows = affected_df.join(batch, id_col, "anti").unionByName(batch)
        self._rewrite(
            self._bucketed(rows, len(folders)).hint("rebalance", BUCKET), folders, label
        )

    def _bucketed(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, pmod(xxhash64(self._key), n_buckets).cast("int"))

    def _count_by_bucket(self, rows: DataFrame) -> dict[int, int]:
        return dict(
            self._bucketed(rows, len(self.paths())).groupBy(BUCKET).count().collect()
        )

    def _make_room(self, batch: DataFrame) -> tuple[DataFrame, list[str | None]]:
        """Return the existing rows to rewrite and each bucket's folder (None if rewritten)."""
        counts = self._count_by_bucket(batch)
        folders = self.current.folders
        n_batch_buckets = sum(counts.values()) // ROWS_PER_BUCKET
        if n_batch_buckets >= len(folders):
            return self.read(), [None] * (len(folders) + n_batch_buckets)
        retained = [
            None if bucket in counts else folder
            for bucket, folder in enumerate(folders)
        ]
        return self.read_buckets(sorted(counts)), retained

    def _rewrite(
        self, rows: DataFrame, folders: list[str | None], label: str | int
    ) -> None:
        self._write(rows, folders, label)
        sizes = (
            size_in_bytes(self.spark, path) if path else 0 for path in self.paths()[:3]
        )
        if (size_ratio := statistics.median_low(sizes) / MAX_BUCKET_BYTES) > 1:
            self.load(self.read(), label, math.ceil(4 * size_ratio * len(folders)))

    def _write(
        self, rows: DataFrame, folders: list[str | None], label: str | int
    ) -> None:
        """Write rows that have a `BUCKET` column and commit them with the retained `folders`."""
        dest = self.new_folder()
        rows.sortWithinPartitions(BUCKET, *self._order).write.parquet(
            dest.path, partitionBy=BUCKET
        )
        for name in list_names(self.spark, dest.path):
            if name.startswith(f"{BUCKET}="):
                folders[int(name.partition("=")[2])] = f"{dest.name}/{name}"
        self.point_to(Version(label, folders, rows.drop(BUCKET).schema.jsonValue()))


class BatchedTable:
    """A Parquet table partitioned by `batch`, with atomic and idempotent appends.

    Each batch is written to a hidden staging folder and then renamed. Like Structured Streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._root = spark, path.rstrip("/")

    def batches(self) -> set[str]:
        name_parts = (
            name.partition("=") for name in list_names(self._spark, self._root)
        )
        return {batch_id for column, _, batch_id in name_parts if column == BATCH}

    def has(self, batch_id: str | int) -> bool:
        return bool(list_names(self._spark, self._folder(batch_id)))

    def append(self, rows: DataFrame, batch_id: str | int) -> None:
        """Append a batch unless it has already been written."""
        if not self.has(batch_id):
            staging_folder = OwnFolder(self._spark, self._root, "_staged")
            rows.write.parquet(staging_folder.path)
            staging_folder.publish_as(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all rows, including the `batch` partition column."""
        return self._spark.read.parquet(self._root)

    def read_batch(self, batch_id: str | int) -> DataFrame:
        return self._spark.read.parquet(self._folder(batch_id))

    def _folder(self, batch_id: str | int) -> str:
        return f"{self._root}/{BATCH}={batch_id}"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
