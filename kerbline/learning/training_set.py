"""Binned training data for tree models, and the per-row scores maintained during boosting.

The data is stored in two tables. The features are immutable, so they are written and cached once.
The scores, one value per row and model, are a narrow table that is rewritten periodically. Both are
partitioned and sorted by the same key, so a pass joins them without a shuffle or a sort. Both are
written to shared storage, from which Spark reloads cached partitions if an executor is lost.

Each row of either table holds a block of training rows, with every column packed as binary.
Training takes hundreds of passes, and this layout lets each pass copy a few large values instead of
converting many small ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from itertools import count, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, monotonically_increasing_id, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.learning.arrays import (
    to_binary_column,
    decode_binary_value,
    vectors_to_matrix,
)
from kerbline.learning.binning import BinEdges, to_bins
from kerbline.learning.splits import FOLD_COL, LabelStats, pool_label_stats
from kerbline.operators.frames import cached
from kerbline.session import with_session_settings, clone_session
from kerbline.sources.folders import OwnFolder, new_scratch_folder

PARTITION_BYTES = 96 * 2**20
# Below this many cells (rows x features x models), a task's startup cost exceeds its run time.
MIN_TASK_CELLS = 250_000
# The same threshold for aggregation-only tasks. More tasks would just take cores from other jobs.
LIGHT_TASK_CELLS = 3_000_000
BLOCK_ROWS = 60_000

_BLOCK_COL = "block"
_BLOCK_SCHEMA = (
    f"{FOLD_COL} int, {_BLOCK_COL} int, ticket binary, label binary, features binary"
)
# Binned rows are shuffled in packed chunks, each identified by the ID of its first row.
_PACKED_ROWS_SCHEMA = f"task int, {FOLD_COL} int, row long, rows binary"
_PACKING_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}
_PASS_CONF = {
    # All passes share the same simple plan, so adaptive query execution would only add latency.
    "spark.sql.adaptive.enabled": False,
    # Keep batches small: a batch of thousands of blocks would hold an entire partition.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**20,
    "spark.sql.inMemoryColumnarStorage.batchSize": 1,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
}
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


class Block(NamedTuple):
    """A block of training rows from a single partition and fold.

    `features` has shape (n_features, n_rows). `scores` has one array per model requested by the
    pass. `ticket` holds the per-row hashes used for sampling.
    """

    fold: int
    number: int
    ticket: np.ndarray | None
    label: np.ndarray
    features: np.ndarray
    scores: Mapping[int, np.ndarray]

    def chances(self, draw: int) -> np.ndarray:
        """Return a uniform value in [0, 1) per row, determined by its key and the seed `draw`."""
        return (
            (self.ticket.view("u8") * np.uint64(2 * draw + 1)) >> np.uint64(11)
        ) * 2.0**-53


class TrainingSet:
    """Training data built from a DataFrame of fold, row hash (`ticket`), label and feature columns.

    The features, named by `columns`, are binned using `edges`. If `has_scores` is set, each of the
    `n_models` models has a score per row, initialized to 0. Use it as a context manager to unpersist
    the cached data and delete the files on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        stats: dict[int, LabelStats],
        columns: Sequence[str],
        edges: BinEdges,
        n_models: int,
        has_scores: bool = True,
    ):
        spark = rows.sparkSession
        n_rows = pool_label_stats(stats, stats).n_rows
        self.spark = spark
        self.stats = stats
        self.columns = list(columns)
        self.edges = edges
        self._models = list(range(n_models)) if has_scores else []
        max_useful_tasks = n_rows * len(columns) * n_models // MIN_TASK_CELLS
        min_tasks = math.ceil(
            n_rows * (len(columns) + 8 * (3 + len(self._models))) / PARTITION_BYTES
        )
        self.n_cores = cores = spark.sparkContext.defaultParallelism
        # Tasks have similar durations, so a small final wave would leave most cores idle.
        full_wave_tasks = math.ceil(min_tasks / cores) * cores
        self.n_tasks = (
            full_wave_tasks
            if min_tasks > cores
            else max(min_tasks, min(max_useful_tasks, cores))
        )
        self._passes = clone_session(spark, _PASS_CONF)
        self._stored: dict[str, tuple[OwnFolder, DataFrame]] = {}

        row_id = monotonically_increasing_id().alias("row")
        features = array(*rows.columns[3:])
        df = with_session_settings(rows, _PACKING_CONF)
        df = df.select(FOLD_COL, row_id, "ticket", "label", features.alias("features"))
        assigned_df = df.withColumn("task", pmod(F.hash(FOLD_COL, "row"), self.n_tasks))
        chunks_df = assigned_df.mapInArrow(
            partial(_bin_and_pack_rows, edges=list(map(np.array, edges))),
            _PACKED_ROWS_SCHEMA,
        )
        partitioned_df = chunks_df.repartitionById(
            self.n_tasks, "task"
        ).sortWithinPartitions(FOLD_COL, "row")
        pack_fn = partial(_pack_blocks, n_tasks=self.n_tasks, n_features=len(edges))
        blocks_df = partitioned_df.mapInArrow(pack_fn, _BLOCK_SCHEMA)
        self.rows = self._features = self._store(blocks_df, "features")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        while self._stored:
            _release_storage(*self._stored.popitem()[1])

    @property
    def n_bytes(self) -> int:
        """Total size in bytes of the row hashes, labels, features and scores."""
        n_rows = pool_label_stats(self.stats, self.stats).n_rows
        return n_rows * (len(self.columns) + 8 * (2 + len(self._models)))

    def lines(self, columns: Sequence[str]) -> np.ndarray:
        """Return the indices of `columns` in a block's feature matrix."""
        return np.array([self.columns.index(name) for name in columns])

    def narrowed(self, folds: set[int], models: set[int], tickets: bool) -> Self:
        """Return a view pruned to the given folds and models' scores, with row hashes if `tickets`."""
        view, df = copy(self), self.rows
        view._models = [model for model in self._models if model in models]
        if not folds >= self.stats.keys():
            df = df.where(f"{FOLD_COL} IN ({', '.join(map(str, sorted(folds)))})")
        if view._models != self._models and "scores" in self.rows.columns:
            model_indices = map(self._models.index, view._models)
            slice_exprs = (
                f", substring(scores, {n} * length(label) + 1, length(label))"
                for n in model_indices
            )
            df = df.withColumn("scores", expr(f"concat(X''{''.join(slice_exprs)})"))
        view.rows = df if tickets else df.drop("ticket")
        return view

    def coalesced(self, n_cells: int) -> Self:
        """Return a view coalesced for passes that aggregate only `n_cells` (rows x features)."""
        view = copy(self)
        coalesce_factor = round(LIGHT_TASK_CELLS * self.n_tasks / n_cells)
        if coalesce_factor > 1:
            view.n_tasks = math.ceil(self.n_tasks / coalesce_factor)
            view.rows = self.rows.coalesce(view.n_tasks)
        return view

    @contextmanager
    def derived(
        self,
        transform_fn: Callable[[Block], Iterable[Block]],
        stats: dict[int, LabelStats],
    ) -> Iterator[Self]:
        """Yield a cached view, without scores, of the blocks `transform_fn` produces from each block.

        Lost partitions are recomputed, so the scores must not change while the view is in use.
        """

        def transform_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                for fold, block_id, row_hash, label, features, _ in transform_fn(block):
                    yield _encode_block(
                        fold, block_id, ticket=row_hash, label=label, features=features
                    )

        with cached(self.emit(transform_blocks, _BLOCK_SCHEMA)) as derived_df:
            view = copy(self)
            view.rows, view.stats, view._models = derived_df, stats, []
            yield view

    def emit(
        self,
        map_fn: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `map_fn` to each partition's blocks in one pass and return the resulting rows."""
        models = self._models
        return self.rows.mapInArrow(
            lambda batches: map_fn(_decode_blocks(batches, models)), schema
        )

    def emit_with(
        self,
        other_df: DataFrame,
        map_fn: Callable[[Block, pa.Table], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with `other_df` on `block` and apply `map_fn` to each, in one pass."""
        models = self._models
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_group(block_table: pa.Table, other_table: pa.Table) -> pa.Table:
            [block] = _decode_blocks(block_table.to_batches(), models)
            return pa.Table.from_batches(map_fn(block, other_table), arrow_schema)

        partitioned_df = other_df.repartitionById(self.n_tasks, _BLOCK_COL)
        return (
            self.rows.groupBy(_BLOCK_COL)
            .cogroup(partitioned_df.groupBy(_BLOCK_COL))
            .applyInArrow(process_group, schema)
        )

    def update_scores(
        self, score_fns: Mapping[int, Callable[[Block], np.ndarray]]
    ) -> None:
        """Replace the scores table with new scores for only the models in `score_fns`.

        The features table is unchanged and stays cached.
        """

        def score_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                score_matrix = np.stack(
                    [score_fn(block) for score_fn in score_fns.values()]
                )
                yield _encode_block(block.fold, block.number, scores=score_matrix)

        scores_df = self.emit(
            score_blocks, f"{FOLD_COL} int, {_BLOCK_COL} int, scores binary"
        )
        stored_df = self._store(scores_df, "scores").drop(FOLD_COL)
        self.rows, self._models = self._features.join(
            stored_df.hint("merge"), _BLOCK_COL
        ), list(score_fns)

    def _store(self, table: DataFrame, name: str) -> DataFrame:
        folder = new_scratch_folder(self._passes, name)
        table.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
        if name in self._stored:
            _release_storage(*self._stored[name])
        stored_df = self._passes.read.schema(table.schema).parquet(folder.path)
        cached_df = (
            stored_df.repartitionById(self.n_tasks, _BLOCK_COL)
            .sortWithinPartitions(_BLOCK_COL)
            .persist()
        )
        self._stored[name] = folder, cached_df
        return cached_df


def _release_storage(folder: OwnFolder, table: DataFrame) -> None:
    table.unpersist()
    folder.remove()


def _binned_row_dtype(n_features: int) -> np.dtype:
    return np.dtype(
        [("ticket", "<i8"), ("label", "<f8"), ("features", "u1", (n_features,))]
    )


def _bin_and_pack_rows(
    batches: Iterator[pa.RecordBatch], edges: BinEdges
) -> Iterator[pa.RecordBatch]:
    """Bin the rows of each batch and pack them into one chunk per task and fold."""
    for batch in filter(len, batches):
        rows = np.empty(len(batch), _binned_row_dtype(len(edges)))
        rows["ticket"], rows["label"] = (
            batch["ticket"].to_numpy(),
            batch["label"].to_numpy(),
        )
        rows["features"] = to_bins(vectors_to_matrix(batch["features"]), edges).T
        order = np.lexsort([batch[name].to_numpy() for name in (FOLD_COL, "task")])
        keys = {
            name: batch[name].to_numpy().take(order)
            for name in ("task", FOLD_COL, "row")
        }
        starts = np.flatnonzero(
            np.diff(keys["task"], prepend=-1) | np.diff(keys[FOLD_COL], prepend=0)
        )
        chunk_keys = {name: key[starts] for name, key in keys.items()}
        yield pa.record_batch(
            {**chunk_keys, "rows": to_binary_column(rows.take(order), starts)}
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], n_tasks: int, n_features: int
) -> Iterator[pa.RecordBatch]:
    """Repack a partition's chunks into blocks whose IDs, modulo `n_tasks`, equal the partition ID."""
    block_ids = count(TaskContext.get().partitionId(), n_tasks)
    row_dtype = _binned_row_dtype(n_features)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for fold, fold_chunks in groupby(chunks, key=lambda chunk: chunk[FOLD_COL]):
        for block_bytes in _rechunk_bytes(
            (chunk["rows"] for chunk in fold_chunks), BLOCK_ROWS * row_dtype.itemsize
        ):
            rows = np.frombuffer(block_bytes, row_dtype)
            yield _encode_block(
                fold,
                next(block_ids),
                **{name: rows[name].T for name in row_dtype.names},
            )


def _rechunk_bytes(chunks: Iterable[bytes], size: int) -> Iterator[bytearray]:
    """Yield the input in chunks of `size` bytes. The last chunk may be shorter."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= size:
            yield buffer[:size]
            del buffer[:size]
    if buffer:
        yield buffer


def _encode_block(fold: int, number: int, **columns: np.ndarray) -> pa.RecordBatch:
    packed = {name: to_binary_column(values) for name, values in columns.items()}
    return pa.record_batch(
        {FOLD_COL: np.int32([fold]), _BLOCK_COL: np.int32([number]), **packed}
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], models: Sequence[int]
) -> Iterator[Block]:
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            label = decode_binary_value(row["label"])
            n_rows = len(label)
            scores = (
                decode_binary_value(row["scores"])
                if "scores" in row
                else np.zeros(n_rows)
            )
            score_matrix = np.broadcast_to(
                scores.reshape(-1, n_rows), (len(models), n_rows)
            )
            yield Block(
                row[FOLD_COL].as_py(),
                row[_BLOCK_COL].as_py(),
                (
                    decode_binary_value(row["ticket"], np.int64)
                    if "ticket" in row
                    else None
                ),
                label,
                decode_binary_value(row["features"], np.uint8).reshape(-1, n_rows),
                dict(zip(models, score_matrix)),
            )
