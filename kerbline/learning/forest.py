"""Fully grown regression trees and random forests.

A fully grown tree has about as many leaves as there are training rows. MLlib builds and stores it
in one process; here it is a table of nodes, grown in parallel and joined to the rows being scored.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbline.functions.values import constant_array
from kerbline.learning.arrays import (
    to_binary_column,
    columns_to_matrix,
    decode_binary_column,
)
from kerbline.learning.binning import to_bins
from kerbline.learning.branches import subtrees_fit_in_tasks
from kerbline.learning.growth import (
    TopTree,
    get_subtree_loads,
    grow_subtrees,
    grow_top_trees,
)
from kerbline.learning.histograms import HistogramAggregator, TreePlan, every_row_once
from kerbline.learning.metrics import PREDICTION_COL, mean_loss
from kerbline.learning.nodes import (
    PACKED_NODES_SCHEMA,
    unpack_fragment,
    assemble_trees,
    top_trees_to_dataframe,
    parcels,
)
from kerbline.learning.regressor import CandidateParams
from kerbline.learning.splits import (
    FOLD_COL,
    FULL_DATA_SPLIT,
    Split,
    pool_label_stats,
    with_single_fold,
)
from kerbline.learning.training_set import Block, TrainingSet
from kerbline.learning.tree_models import TreeModel, TreeRegressor
from kerbline.learning.trees import NODE_DTYPE, TreeParams, find_leaves
from kerbline.learning.votes import forest_losses
from kerbline.operators.joins import lookup_join
from kerbline.session import distribute_package, with_session_settings
from kerbline.sources.folders import materialize
from kerbline.stages.base import StageParam

LEAF_ID_COL = "leaf_id"
FOREST_COL = "_forest"
MAX_BROADCAST_BYTES = 128 * 2**20
MAX_SCORED_ROWS = 500_000
# Number of per-tree predictions that a task averages at a time.
VOTES_PER_CHUNK = 1_000_000
# Target rows plus nodes per shuffle partition when scoring. Only ever raises the partition count.
ROWS_PER_PARTITION = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BINS_COL = "_bins"
_CHUNK_KEYS = [FOREST_COL, "chunk"]
# Packed rows of one chunk in one tree, either pending at frontier node `start` or already at a leaf.
_ROUTED_SCHEMA = f"{FOREST_COL} int, chunk int, tree int, start long, is_bud boolean, size long, cases binary"
_LEAF_RESULT_DTYPE = np.dtype([("position", "<i4"), ("start", "<i8"), ("value", "<f8")])
# A row's count in a bootstrap sample of a large table is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])


class ForestModel(TreeModel):
    """Adds `prediction`, the mean over all trees, and `leaf_id`, the row's leaf in the first tree.

    A leaf's id is the number of that tree's training rows in the leaves to its left.
    """

    n_trees = StageParam("the number of trees")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset.withColumn(FOREST_COL, lit(0))).drop(FOREST_COL)

    def score(self, rows: DataFrame) -> DataFrame:
        """Score each row with the forest given by `FOREST_COL`; the node table may hold several."""
        distribute_package(rows.sparkSession)
        n_nodes, n_tiers = (
            self.tables["trees"].selectExpr("count(*)", "max(tier)").first()
        )
        if n_nodes * NODE_DTYPE.itemsize <= MAX_BROADCAST_BYTES:
            return self._score_in_place(rows)
        edges = self.settings.edges

        @arrow_udf("binary")
        def encode_features(*features: pa.Array) -> pa.Array:
            return _encode_bins(to_bins(columns_to_matrix(features), edges))

        n_partitions = math.ceil((rows.count() + n_nodes) / ROWS_PER_PARTITION)
        if n_partitions > int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)):
            rows = with_session_settings(rows, {_SHUFFLE_PARTITIONS_KEY: n_partitions})
        # Deduplicate by forest and bins: such rows share a prediction regardless of their ids.
        binned_df = rows.withColumn(_BINS_COL, encode_features(*self._inputs()))
        distinct_df = materialize(
            binned_df.select(col(FOREST_COL).cast("int"), _BINS_COL).distinct(), "cases"
        )
        scores_df = materialize(self._score_by_branch(distinct_df, n_tiers), "scores")
        return lookup_join(binned_df, scores_df, [FOREST_COL, _BINS_COL]).drop(
            _BINS_COL
        )

    def _score_in_place(self, rows: DataFrame) -> DataFrame:
        trees_bc = rows.sparkSession.sparkContext.broadcast(
            assemble_trees(self.tables["trees"].toArrow())
        )
        edges = self.settings.edges
        n_trees = self.settings.n_trees

        @arrow_udf(f"{PREDICTION_COL} double, {LEAF_ID_COL} bigint")
        def score(forest_ids: pa.Array, *features: pa.Array) -> pa.Array:
            total = np.zeros(len(forest_ids))
            leaf_ids = np.zeros(len(forest_ids), np.int64)
            bins = to_bins(columns_to_matrix(features), edges)
            for tree_id, row_idx, leaf_idx in _traverse_trees(
                trees_bc.value, n_trees, forest_ids.to_numpy(), bins
            ):
                total[row_idx] += trees_bc.value[tree_id]["value"][leaf_idx]
                if tree_id % n_trees == 0:
                    leaf_ids[row_idx] = trees_bc.value[tree_id]["start"][leaf_idx]
            return pa.StructArray.from_arrays(
                [total / n_trees, leaf_ids], [PREDICTION_COL, LEAF_ID_COL]
            )

        scored_df = rows.withColumn("_score", score(FOREST_COL, *self._inputs()))
        return scored_df.select("*", "_score.*").drop("_score")

    def _score_by_branch(self, cases: DataFrame, n_tiers: int) -> DataFrame:
        """Route distinct binned rows through the top trees, then shuffle them to their subtrees.

        The top trees are broadcast, since their size budget does not depend on the row count. Rows
        are shuffled in packed batches, then regrouped by their original hash chunk for averaging.
        """
        nodes_df = self.tables["trees"]
        n_trees = self.settings.n_trees
        top_trees = assemble_trees(nodes_df.where("tier = 0").toArrow())
        top_trees_bc = cases.sparkSession.sparkContext.broadcast(top_trees)
        pending_dtype = np.dtype(
            [("position", "<i4"), ("bins", "u1", (len(self.settings.edges),))]
        )

        def route_top_trees(key: tuple, chunk: pa.Table) -> pa.Table:
            forest_id, chunk_id = (part.as_py() for part in key)
            pending = np.empty(len(chunk), pending_dtype)
            pending["position"] = np.arange(len(chunk))
            pending["bins"] = _decode_bins(chunk.sort_by(_BINS_COL)[_BINS_COL].chunks).T
            tree_ids = range(forest_id * n_trees, (forest_id + 1) * n_trees)
            tables = (
                _pack_routed_rows(
                    (forest_id, chunk_id, tree_id), pending, top_trees_bc.value[tree_id]
                )
                for tree_id in tree_ids
            )
            return pa.concat_tables(tables)

        def route_subtree(routed: pa.Table, packed_nodes: pa.Table) -> pa.Table:
            routed = routed.drop_columns("slice")
            if not len(routed):
                return routed
            source_keys = [routed[name].to_numpy() for name in (*_CHUNK_KEYS, "tree")]
            pending = decode_binary_column(routed["cases"], pending_dtype)
            return _pack_routed_rows(
                source_keys,
                pending,
                unpack_fragment(packed_nodes),
                routed["size"].to_numpy(),
            )

        def average_predictions(chunk: pa.Table, predictions: pa.Table) -> pa.Table:
            total = np.zeros(len(chunk))
            leaf_ids = np.zeros(len(chunk), np.int64)
            # Sum in tree order so that the result does not depend on shuffle order.
            for tree_id in np.unique(predictions["tree"]).tolist():
                packed_results = predictions["cases"].filter(
                    predictions["tree"].to_numpy() == tree_id
                )
                leaf_results = decode_binary_column(packed_results, _LEAF_RESULT_DTYPE)
                total[leaf_results["position"]] += leaf_results["value"]
                if tree_id % n_trees == 0:
                    leaf_ids[leaf_results["position"]] = leaf_results["start"]
            scored = chunk.sort_by(_BINS_COL).select([FOREST_COL, _BINS_COL])
            scored = scored.append_column(PREDICTION_COL, pa.array(total / n_trees))
            return scored.append_column(LEAF_ID_COL, pa.array(leaf_ids))

        max_forest_rows = (
            cases.groupBy(FOREST_COL).count().agg(F.max("count")).first()[0] or 1
        )
        n_chunks = math.ceil(
            max_forest_rows / min(MAX_SCORED_ROWS / 2, VOTES_PER_CHUNK / n_trees)
        )
        chunks = cases.withColumn(
            "chunk", pmod(xxhash64(_BINS_COL), n_chunks).cast("int")
        )
        # Packed batches are small but costly to process, so AQE must not coalesce these partitions.
        n_tasks = int(cases.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
        chunks = chunks.repartition(n_tasks, *_CHUNK_KEYS).groupBy(_CHUNK_KEYS)
        routed_df = chunks.applyInArrow(route_top_trees, _ROUTED_SCHEMA)
        finished_dfs = []
        for tier in range(1, n_tiers + 1):
            routed_df = materialize(routed_df, "routed")
            finished_dfs.append(routed_df.where("NOT is_bud"))
            packed_df = nodes_df.where(f"tier = {tier}").mapInArrow(
                parcels, PACKED_NODES_SCHEMA
            )
            cogrouped = _cogroup_with_subtrees(routed_df.where("is_bud"), packed_df)
            routed_df = cogrouped.applyInArrow(route_subtree, _ROUTED_SCHEMA)
        grouped_predictions = reduce(DataFrame.union, finished_dfs, routed_df).groupBy(
            _CHUNK_KEYS
        )
        schema = f"{FOREST_COL} int, {_BINS_COL} binary, {PREDICTION_COL} double, {LEAF_ID_COL} bigint"
        return chunks.cogroup(grouped_predictions).applyInArrow(
            average_predictions, schema
        )


class RandomForest(TreeRegressor):
    """Averages trees grown on bootstrap samples, considering all features at every split."""

    n_trees = StageParam("the number of trees", 10)
    bootstrap = StageParam("whether each tree learns from its own resample", True)
    max_depth = StageParam("the greatest depth of a tree", 64)
    min_leaf_rows = StageParam("the fewest sampled rows in a leaf", 1)
    max_bins = StageParam(TreeRegressor.max_bins.doc, 256)

    tunable = frozenset({"max_depth", "min_leaf_rows", "bootstrap"})
    keeps_scores = False

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return self._grow(with_single_fold(dataset), [FULL_DATA_SPLIT], [{}])

    def held_out_predictions(
        self,
        data: DataFrame,
        splits: Sequence[Split],
        candidates: Sequence[CandidateParams] = ({},),
    ) -> DataFrame:
        """Return out-of-fold predictions, one per held-out row and `candidate` index."""
        return _predict_held_out(
            self._grow(data, splits, candidates), data, splits, candidates
        )

    def held_out_errors(
        self,
        data: DataFrame,
        splits: Sequence[Split],
        candidates: Sequence[CandidateParams],
        scores: Sequence[str],
    ) -> np.ndarray:
        with self._crowns(data, splits, candidates) as (training, top_trees):
            if subtrees_fit_in_tasks(get_subtree_loads(top_trees)):
                held_out = [split.held_out for split in splits] * len(candidates)
                losses = forest_losses(training, top_trees, held_out, scores)
                return losses.reshape(len(candidates), len(splits), -1)
            model = self._completed(training, top_trees)
        losses = (
            mean_loss(s, col(PREDICTION_COL), col(self.settings.label)) for s in scores
        )
        grouped = _predict_held_out(model, data, splits, candidates).groupBy(
            "candidate", FOLD_COL
        )
        errors = {
            row[:2]: np.array(row[2:], float) for row in grouped.agg(*losses).collect()
        }
        return np.array(
            [[errors[i, s.held_out] for s in splits] for i in range(len(candidates))]
        )

    def _grow(
        self,
        data: DataFrame,
        splits: Sequence[Split],
        candidates: Sequence[CandidateParams],
    ) -> ForestModel:
        """Train one forest per candidate and split, stored in that order in a single node table."""
        with self._crowns(data, splits, candidates) as partial_fit:
            return self._completed(*partial_fit)

    @contextmanager
    def _crowns(
        self,
        data: DataFrame,
        splits: Sequence[Split],
        candidates: Sequence[CandidateParams],
    ) -> Iterator[tuple[TrainingSet, list[TopTree]]]:
        settings = self.settings
        tree_seeds = (
            np.random.default_rng(settings.seed)
            .integers(2**63, size=settings.n_trees)
            .tolist()
        )
        with self._binned(
            data, splits, len(candidates) * len(splits) * len(tree_seeds)
        ) as training:
            feature_indices = {
                split: training.lines(split.columns(settings.features))
                for split in splits
            }
            plans = [
                TreePlan(
                    split.train,
                    TreeParams(
                        feature_indices[split],
                        self._bits,
                        params.max_depth,
                        params.min_leaf_rows,
                    ),
                    (
                        partial(_bootstrap_sample, draw=tree_seed)
                        if params.bootstrap
                        else every_row_once
                    ),
                    prior=pool_label_stats(training.stats, split.train).mean,
                    draws=params.bootstrap,
                )
                for params in map(self._variant, candidates)
                for split in splits
                for tree_seed in tree_seeds
            ]
            yield training, grow_top_trees(HistogramAggregator(training), plans)

    def _completed(
        self, training: TrainingSet, top_trees: Sequence[TopTree]
    ) -> ForestModel:
        nodes_df = top_trees_to_dataframe(
            training.spark, [top_tree.nodes for top_tree in top_trees]
        )
        if any(top_tree.buds for top_tree in top_trees):
            nodes_df = materialize(
                nodes_df.union(grow_subtrees(training, top_trees)), "trees"
            )
        model_params = {"features": training.columns, "n_trees": self.settings.n_trees}
        return ForestModel({"trees": nodes_df}, edges=training.edges, **model_params)


class RegressionTree(RandomForest):
    """A single tree trained on all rows. Each leaf predicts the mean of its training labels."""

    n_trees = StageParam(RandomForest.n_trees.doc, 1)
    bootstrap = StageParam(RandomForest.bootstrap.doc, False)


def _predict_held_out(
    model: ForestModel,
    data: DataFrame,
    splits: Sequence[Split],
    candidates: Sequence[CandidateParams],
) -> DataFrame:
    forests_by_fold = [[] for _ in range(max(split.held_out for split in splits) + 1)]
    for forest_id in range(len(candidates) * len(splits)):
        forests_by_fold[splits[forest_id % len(splits)].held_out].append(forest_id)
    forest_ids = explode(get(constant_array(forests_by_fold, "array<int>"), FOLD_COL))
    scored_df = model.score(data.withColumn(FOREST_COL, forest_ids))
    return scored_df.withColumn("candidate", floor(col(FOREST_COL) / len(splits))).drop(
        FOREST_COL
    )


def _bootstrap_sample(block: Block, draw: int) -> tuple[np.ndarray, np.ndarray]:
    uniforms = block.chances(draw)
    counts = sum((uniforms >= threshold).view(np.uint8) for threshold in _POISSON_CDF)
    return block.label, counts.astype(float)


def _traverse_trees(
    trees: list[np.ndarray], n_trees: int, forest_ids: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tree's id, the indices of the rows assigned to its forest, and their leaves."""
    for forest_id in np.unique(forest_ids).tolist():
        row_idx = np.flatnonzero(forest_ids == forest_id)
        forest_bins = bins.take(row_idx, axis=1)
        for tree_id in range(forest_id * n_trees, (forest_id + 1) * n_trees):
            yield tree_id, row_idx, find_leaves(trees[tree_id], forest_bins)


def _pack_routed_rows(
    source_keys: Sequence,
    cases: np.ndarray,
    fragment: np.ndarray,
    sizes: np.ndarray | None = None,
) -> pa.Table:
    """Route rows through a tree fragment and pack them into batches by source and destination.

    `source_keys` holds the forest, chunk and tree ids: once for all rows, or per run of `sizes` rows.
    """
    source_keys = np.array(source_keys, np.int32).reshape(3, -1)
    source_idx = np.repeat(
        np.arange(source_keys.shape[1]), len(cases) if sizes is None else sizes
    )
    leaf_idx = find_leaves(fragment, cases["bins"].T.copy()).astype(np.intp)
    frontier_mask = fragment["is_bud"][leaf_idx]
    tables = []
    for is_frontier in np.unique(frontier_mask).tolist():
        row_idx = np.flatnonzero(frontier_mask == is_frontier)
        if is_frontier:
            row_idx = row_idx[
                leaf_idx[row_idx]
                .astype(np.min_scalar_type(len(fragment)))
                .argsort(kind="stable")
            ]
            payload = cases.take(row_idx)
            subtree_roots = fragment["start"][leaf_idx[row_idx]]
        else:
            payload = np.empty(len(row_idx), _LEAF_RESULT_DTYPE)
            subtree_roots = np.zeros(len(row_idx), np.int64)
            payload["position"] = cases["position"][row_idx]
            for name in ("start", "value"):
                payload[name] = fragment[name][leaf_idx[row_idx]]
        offsets = np.flatnonzero(
            np.diff(source_idx[row_idx], prepend=-1) | np.diff(subtree_roots, prepend=0)
        )
        columns = {
            **dict(
                zip(
                    (*_CHUNK_KEYS, "tree"),
                    source_keys.take(source_idx[row_idx[offsets]], axis=1),
                )
            ),
            "start": subtree_roots[offsets],
            "is_bud": np.full(len(offsets), is_frontier),
            "size": np.diff(offsets, append=len(row_idx)),
            "cases": to_binary_column(payload, offsets),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _cogroup_with_subtrees(
    routed_df: DataFrame, fragments_df: DataFrame
) -> PandasCogroupedOps:
    """Cogroup rows with their subtree, salting skewed keys and replicating the subtree per salt."""
    join_keys = ["tree", "start"]
    salt_counts_df = routed_df.groupBy(join_keys).agg(
        ceil(F.sum("size") / MAX_SCORED_ROWS).alias("slices")
    )
    skewed_df = materialize(salt_counts_df.where("slices > 1"), "slices")
    n_salts = coalesce("slices", lit(1))
    salt = pmod("chunk", n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    salted_df = lookup_join(routed_df, skewed_df, join_keys).withColumn("slice", salt)
    replicas = fragments_df.join(
        skewed_df.withColumnRenamed("start", "root"), ["tree", "root"], "left"
    )
    replicas = replicas.withColumn("slice", explode(all_salts)).groupBy(
        "tree", "root", "slice"
    )
    return salted_df.drop("slices").groupBy(*join_keys, "slice").cogroup(replicas)


def _encode_bins(bins: np.ndarray) -> pa.Array:
    width, n_rows = bins.shape
    buffers = [None, pa.py_buffer(bins.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), n_rows, buffers).cast(pa.binary())


def _decode_bins(chunks: list[pa.Array]) -> np.ndarray:
    packed = pa.concat_arrays(chunks)
    flat = np.frombuffer(packed.buffers()[2], np.uint8, packed.total_values_length)
    return flat.reshape(len(packed), -1).T.copy()
