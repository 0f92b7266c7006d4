"""Distributed subtree training from a DataFrame of rows keyed by frontier (unexpanded) node.

One shuffle sends the rows of each small frontier node to a task that grows its entire subtree. A
node too large for one task is split once using a histogram aggregated by Spark, and its rows are
routed to its children. Per-process memory does not grow with the table size. A large group of
identical rows cannot be split, so it becomes a leaf and is never shuffled to a single task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from kerbline.learning import nodes, trees
from kerbline.learning.arrays import (
    to_binary_column,
    list_column_to_matrix,
    decode_binary_column,
)
from kerbline.learning.training_set import Block, TrainingSet
from kerbline.learning.trees import TreeParams
from kerbline.operators.joins import lookup_join
from kerbline.sources.folders import materialize, new_scratch_folder

MAX_BRANCH_ROWS = 100_000
MAX_SUBTREE_TASKS = 2**16
# Each task grows its subtrees sequentially.
ROWS_PER_TASK = 500_000

# `tree` and `start` identify a row's frontier node, `depth` is that node's depth, and `load` is
# the total weight of its rows. `lot` is the partition key. The initial frontier nodes have
# consecutive `lot` values so that they are distributed evenly across tasks.
ROW_SCHEMA = (
    "tree int, start long, depth int, load double, lot int,"
    " ticket long, weight double, total double, bins array<tinyint>"
)
# A subtree's prediction for one row, identified by the row's position within its block.
VOTE_DTYPE = np.dtype([("position", "<i4"), ("value", "<f8")])

_VOTE_SCHEMA = "block int, tree int, votes binary"
_SUBTREE_KEYS = ["tree", "start", "depth"]
# Rows of the same frontier node are packed into one binary value for the shuffle.
_PACKED_ROWS_SCHEMA = "tree int, start long, depth int, lot int, rows binary"
_ROUTE_SCHEMA = "position int, starts array<long>, loads array<double>"


def grow(
    training_set: TrainingSet,
    generate_rows: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    tree_params: Sequence[TreeParams],
    loads: Sequence[float],
) -> DataFrame:
    """Grow the subtree under each frontier node and return the resulting `nodes` table.

    `loads` holds each frontier node's total row weight, and `tree_params` has one entry per tree.
    `generate_rows` maps blocks to the rows that reach frontier nodes, in `ROW_SCHEMA`.
    """
    spark = training_set.spark
    n_tasks = _n_tasks(training_set, loads)
    if subtrees_fit_in_tasks(loads):
        packed_df = training_set.emit(
            lambda blocks: _pack_rows_by_subtree(generate_rows(blocks)),
            _PACKED_ROWS_SCHEMA,
        )
        return _grow_full_subtrees(packed_df, tree_params, 1, min(len(loads), n_tasks))

    rows = training_set.emit(generate_rows, ROW_SCHEMA)
    fits_in_task = col("load") <= MAX_BRANCH_ROWS
    fragments = []
    folders = []
    while True:
        folders.append(new_scratch_folder(spark, "buds"))
        rows.write.parquet(folders[-1].path)
        for stale_folder in folders[-2:-1]:
            stale_folder.remove()
        rows = spark.read.schema(ROW_SCHEMA).parquet(folders[-1].path)
        tier = len(folders)
        packed_df = rows.filter(fits_in_task).mapInArrow(
            _pack_rows_by_subtree, _PACKED_ROWS_SCHEMA
        )
        subtrees_df = materialize(
            _grow_full_subtrees(packed_df, tree_params, tier, n_tasks), "branches"
        )
        splits_df = materialize(
            _split_one_level(rows.filter(~fits_in_task), tree_params, tier), "splits"
        )
        fragments += subtrees_df, splits_df.select(subtrees_df.columns)
        routes_df = splits_df.filter("node = 0 AND array_max(loads) > 0").select(
            "tree", "start", "position", "cut", "nulls_upper", "starts", "loads"
        )
        if routes_df.isEmpty():
            folders[-1].remove()
            return reduce(DataFrame.union, fragments)
        rows = _route_rows_to_children(rows.filter(~fits_in_task), routes_df)


def subtrees_fit_in_tasks(loads: Sequence[float]) -> bool:
    """Return whether every subtree is small enough to be grown in a single task."""
    return all(load <= MAX_BRANCH_ROWS for load in loads)


def make_row_locators(block: Block) -> np.ndarray:
    """Encode each row's block number and position, so `votes` can map predictions back to it."""
    return (block.number << 32) + np.arange(len(block.label))


def votes(
    training_set: TrainingSet,
    generate_rows: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    tree_params: Sequence[TreeParams],
    loads: Sequence[float],
) -> DataFrame:
    """Like `grow` for subtrees that fit in one task, but return predictions instead of nodes.

    Predictions are made for zero-weight rows, whose `ticket` must come from `make_row_locators`.
    They are packed into a `votes` column keyed by `block` and `tree`.
    """

    def grow_and_predict(key: tuple, group: pa.Table) -> pa.Table:
        tree_id, params, rows = _unpack_subtree_rows(key, group, tree_params)
        is_holdout = rows["weight"] == 0
        subtree = _grow_subtree_from_rows(rows.compress(~is_holdout), params)
        holdout = rows.compress(is_holdout)
        predictions = np.empty(len(holdout), VOTE_DTYPE)
        block_ids = (holdout["ticket"] >> 32).astype(np.int32)
        predictions["position"] = holdout["ticket"] & 0xFFFFFFFF
        predictions["value"] = trees.predict(subtree, holdout["bins"].T.copy())
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        packed = (
            to_binary_column(predictions, starts)
            if len(predictions)
            else pa.array([], pa.binary())
        )
        tree_ids = np.full(len(starts), tree_id, np.int32)
        return pa.table({"block": block_ids[starts], "tree": tree_ids, "votes": packed})

    packed_df = training_set.emit(
        lambda blocks: _pack_rows_by_subtree(generate_rows(blocks)), _PACKED_ROWS_SCHEMA
    )
    n_tasks = min(len(loads), _n_tasks(training_set, loads))
    return _group_by_subtree(packed_df, n_tasks).applyInArrow(
        grow_and_predict, _VOTE_SCHEMA
    )


def _n_tasks(training_set: TrainingSet, loads: Sequence[float]) -> int:
    """Choose an explicit partition count for growing subtrees.

    The data is small relative to its compute cost, so Spark must not coalesce partitions by size.
    """
    return min(
        MAX_SUBTREE_TASKS, max(training_set.n_cores, int(sum(loads)) // ROWS_PER_TASK)
    )


def _packed_row_dtype(n_features: int) -> np.dtype:
    scalar_fields = [("ticket", "<i8"), ("weight", "<f8"), ("total", "<f8")]
    return np.dtype([*scalar_fields, ("bins", "u1", (n_features,))])


def _pack_rows_by_subtree(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack the rows of each batch into one binary value per frontier node."""
    for batch in filter(len, batches):
        bins = list_column_to_matrix(pa.chunked_array([batch["bins"]]))
        rows = np.empty(len(batch), _packed_row_dtype(len(bins)))
        rows["bins"] = bins.T
        for name in ("ticket", "weight", "total"):
            rows[name] = batch[name].to_numpy()
        # 16-bit keys sort fastest. Key collisions only spread a node over more packed values.
        order = batch["lot"].to_numpy().astype(np.uint16).argsort(kind="stable")
        keys = {
            name: batch[name].to_numpy().take(order) for name in (*_SUBTREE_KEYS, "lot")
        }
        key_changed = np.any([key[1:] != key[:-1] for key in keys.values()], axis=0)
        starts = np.flatnonzero(np.append(True, key_changed))
        group_keys = {name: key[starts] for name, key in keys.items()}
        yield pa.record_batch(
            {**group_keys, "rows": to_binary_column(rows.take(order), starts)}
        )


def _grow_full_subtrees(
    packed_df: DataFrame, tree_params: Sequence[TreeParams], tier: int, n_tasks: int
) -> DataFrame:
    def grow_subtree(key: tuple, group: pa.Table) -> pa.Table:
        tree_id, params, rows = _unpack_subtree_rows(key, group, tree_params)
        subtree = _grow_subtree_from_rows(rows, params)
        subtree["feature"] = tree_params[tree_id].features[subtree["feature"]]
        subtree["start"] += group["start"][0].as_py()
        return nodes.fragment_to_arrow(tree_id, tier, subtree)

    return _group_by_subtree(packed_df, n_tasks).applyInArrow(
        grow_subtree, nodes.SCHEMA
    )


def _group_by_subtree(packed_df: DataFrame, n_tasks: int) -> GroupedData:
    return packed_df.repartitionById(n_tasks, "lot").groupBy(*_SUBTREE_KEYS, "lot")


def _unpack_subtree_rows(
    key: tuple, group: pa.Table, tree_params: Sequence[TreeParams]
) -> tuple[int, TreeParams, np.ndarray]:
    """Return the tree id, subtree parameters (with local feature indices) and unpacked rows."""
    tree_id, _, depth, _ = (part.as_py() for part in key)
    params = tree_params[tree_id]
    params = params._replace(
        features=np.arange(len(params.features)), max_depth=params.max_depth - depth
    )
    rows = decode_binary_column(group["rows"], _packed_row_dtype(len(params.features)))
    # Shuffle order is nondeterministic, so sort to make floating-point sums reproducible.
    rows = rows.take(rows["ticket"].argsort())
    if (rows["ticket"][1:] == rows["ticket"][:-1]).any():
        rows = rows.take(np.lexsort((rows["total"], rows["ticket"])))
    return tree_id, params, rows


def _grow_subtree_from_rows(rows: np.ndarray, params: TreeParams) -> np.ndarray:
    bins, weight, total = (rows[name].T.copy() for name in ("bins", "weight", "total"))
    return trees.grow_subtree(bins, weight, total, params)


def _split_one_level(
    rows: DataFrame, tree_params: Sequence[TreeParams], tier: int
) -> DataFrame:
    """Split each frontier node once, returning its tree fragment with `_ROUTE_SCHEMA` columns.

    Children that are leaves have a load of zero.
    """

    def split_node(key: tuple, histogram: pa.Table) -> pa.Table:
        tree_id, start, depth = (part.as_py() for part in key)
        params = tree_params[tree_id]
        sorted_hist = histogram.sort_by([(n, "ascending") for n in ("line", "bin")])
        feature_idx, bins, *sums = (
            sorted_hist[n].to_numpy() for n in ("line", "bin", "weight", "total")
        )
        sparse_hist = trees.SparseHistogram(
            (feature_idx.astype(np.int64) << params.bits) + bins, *sums
        )
        [best_split] = splits = trees.find_best_splits(sparse_hist, params)
        stump, splittable, _ = trees.extend(
            trees.make_leaves(np.zeros(1)), np.zeros(1, int), splits, params
        )
        stump["start"] += start
        stump["is_bud"][splittable] = depth + 1 < params.max_depth
        route = {
            "position": np.int32(best_split["feature"]),
            "starts": stump["start"][-2:],
            "loads": best_split["weight"] * stump["is_bud"][-2:],
        }
        fragment = nodes.fragment_to_arrow(tree_id, tier, stump)
        for name, value in route.items():
            fragment = fragment.append_column(name, pa.array([value] * len(stump)))
        return fragment

    exploded_df = rows.select(
        *_SUBTREE_KEYS, "weight", "total", posexplode("bins").alias("line", "bin")
    )
    histograms_df = exploded_df.groupBy(
        *_SUBTREE_KEYS, "line", expr("bin & 255 AS bin")
    ).agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
    return histograms_df.groupBy(_SUBTREE_KEYS).applyInArrow(
        split_node, f"{nodes.SCHEMA}, {_ROUTE_SCHEMA}"
    )


def _route_rows_to_children(rows: DataFrame, routes_df: DataFrame) -> DataFrame:
    child_idx = expr(
        "int(IF(bins[position] = 0, nulls_upper, (bins[position] & 255) > cut))"
    )
    routed_df = lookup_join(rows, routes_df, ["tree", "start"], "inner").withColumns(
        {
            "start": col("starts")[child_idx],
            "depth": col("depth") + 1,
            "load": col("loads")[child_idx],
        }
    )
    return (
        routed_df.withColumn("lot", F.hash(*_SUBTREE_KEYS))
        .select(rows.columns)
        .filter("load > 0")
    )
