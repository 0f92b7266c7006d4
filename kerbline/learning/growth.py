"""Concurrent growth of many trees on a distributed training set (after Panda et al., 2009).

The upper levels of each tree, its top tree, are grown from histograms. A pass aggregates only the
lower-weight sibling; the other's histogram is derived by subtraction from the parent's. A small
node is cheaper to shuffle as rows than as histograms, so it is left as a frontier node (`is_bud`).
So is every open node once the top trees, which all tasks need, exceed their size budget. The
`branches` module grows the subtrees below the frontier from a table of rows. A tree with far fewer
leaves than rows is grown entirely from histograms and shuffles no rows.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, chain, islice, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.learning import branches, nodes, trees
from kerbline.learning.arrays import matrix_to_list_column
from kerbline.learning.forecast import SplitForecast
from kerbline.learning.histograms import (
    HistogramResult,
    HistogramRequest,
    HistogramAggregator,
    TreePlan,
    subtract_histogram,
)
from kerbline.learning.splits import pool_label_stats
from kerbline.learning.training_set import Block, TrainingSet
from kerbline.learning.trees import NO_CUT, Path
from kerbline.session import MAX_THREADS

# To keep cores busy, a subtree gets at most this fraction of the table, unless its rows x levels
# is small enough for one task to grow it in the time of a histogram pass.
MAX_SUBTREE_FRACTION = 0.25
SMALL_SUBTREE_ROW_LEVELS = 1_000_000
# A shuffle costs about as much as this many histogram passes.
MIN_SUBTREE_LEVELS = 4
# Above this many rows per possible leaf, a large table is bigger than all its tree's histograms.
ROWS_PER_LEAF = 400
# Beyond this depth, a level has more histograms than fit in a few passes.
MAX_TOP_TREE_DEPTH = 12
# Budgets shared by all top trees: node storage, and histogram cells per pass.
CROWN_BYTES = 8 * 2**20
MAX_CELLS_PER_PASS = 2**22
# Minimum node count at which the splits of different trees are chosen in parallel threads.
MIN_THREADED_NODES = 16


class TopTree:
    """The upper levels of a growing tree. `buds` maps each frontier node to its depth and weight."""

    def __init__(
        self, plan: TreePlan, n_rows: int, n_trees: int, forecast: SplitForecast | None
    ):
        self.plan = plan
        self.nodes = trees.make_leaves(np.array([plan.prior]))
        self.buds: dict[int, tuple[int, float]] = {}
        self._n_rows, self._forecast = n_rows, forecast
        is_large = n_rows > max(
            branches.MAX_BRANCH_ROWS, ROWS_PER_LEAF << plan.rules.max_depth
        )
        self._is_all_crown = is_large and plan.rules.max_depth <= MAX_TOP_TREE_DEPTH
        self._max_bytes = CROWN_BYTES / n_trees
        self._max_paths = max(
            1, MAX_CELLS_PER_PASS // (n_trees * plan.rules.cells_per_node)
        )
        # Nodes still to be split: path -> (node index, path of the sibling pair's lower-weight node).
        self._open: dict[Path, tuple[int, Path]] = {(): (0, ())}
        self._parents: dict[Path, np.ndarray] = {}

    @property
    def is_growing(self) -> bool:
        return bool(self._open)

    def request(self) -> HistogramRequest:
        """Request the deepest nodes first, so few parent histograms are kept if a pass is full."""
        paths = (smaller_path for _, smaller_path in reversed(self._open.values()))
        stale_measures = ()
        if self._forecast:
            paths = chain(paths, *map(self._forecast.likely_paths, self._open))
            stale_measures = self._forecast.stale_measures
        return HistogramRequest(
            self.plan,
            list(islice(dict.fromkeys(paths), self._max_paths)),
            stale_measures,
        )

    def grow(self, result: HistogramResult) -> None:
        """Split the open nodes, and then their descendants, while histograms are available."""
        if self._forecast:
            self._forecast.refresh(result.pairs)
        histograms = self._parents | result.nodes
        while True:
            for path in filter(None, self._open.keys() - histograms.keys()):
                if (sibling := trees.sibling_path(path)) in histograms:
                    histograms[path] = subtract_histogram(
                        histograms[path[:-1]], histograms[sibling]
                    )
            ready = {
                path: histograms[path] for path in self._open if path in histograms
            }
            if not ready:
                break
            self._split(ready)
        self._parents = {path[:-1]: histograms[path[:-1]] for path in self._open}

    def _split(self, histograms: dict[Path, np.ndarray]) -> None:
        params, paths = self.plan.rules, list(histograms)
        parents = np.array([self._open.pop(path)[0] for path in paths])
        cells = trees.to_sparse_histogram(np.stack(list(histograms.values()), axis=1))
        if not len(cells.key):
            return
        splits = trees.find_best_splits(cells, params)
        is_over_budget = 2 * self.nodes.nbytes > self._max_bytes
        self.nodes, splittable, _ = trees.extend(self.nodes, parents, splits, params)
        splittable = set(splittable.tolist())
        splits = splits[splits["cut"] != NO_CUT]
        parents = parents[splits["slot"]]
        left_children = parents + self.nodes["step"][parents]
        conditions = (
            params.features[splits["feature"]],
            splits["cut"],
            splits["nulls_upper"],
        )
        fields = splits["slot"], left_children, splits["weight"], *conditions
        for slot, left_child, weights, *condition in zip(
            *(field.tolist() for field in fields)
        ):
            children = [
                (*paths[slot], (*condition, is_right)) for is_right in (False, True)
            ]
            for node, (path, weight) in enumerate(zip(children, weights), left_child):
                if node not in splittable or len(path) == params.max_depth:
                    continue
                if self._is_bud(params.max_depth - len(path), weight, is_over_budget):
                    self.nodes["is_bud"][node], self.buds[node] = True, (
                        len(path),
                        weight,
                    )
                else:
                    self._open[path] = node, children[weights[1] < weights[0]]

    def _is_bud(self, levels_left: int, weight: float, is_over_budget: bool) -> bool:
        """Return whether a node becomes a frontier node. Requires weights that are row counts."""
        row_limit = max(
            MAX_SUBTREE_FRACTION * self._n_rows, SMALL_SUBTREE_ROW_LEVELS / levels_left
        )
        is_small = weight <= min(branches.MAX_BRANCH_ROWS, row_limit)
        should_shuffle = (
            is_small and levels_left >= MIN_SUBTREE_LEVELS and not self._is_all_crown
        )
        return self.plan.counts_rows and (is_over_budget or should_shuffle)


def grow_trees(
    aggregator: HistogramAggregator,
    plans: Sequence[TreePlan],
    forecasts: Sequence[SplitForecast | None] = (),
) -> list[np.ndarray]:
    """Grow complete trees and collect them to the driver. The depth limit must keep them small."""
    top_trees = grow_top_trees(aggregator, plans, forecasts)
    top_nodes = [top_tree.nodes for top_tree in top_trees]
    if not any(top_tree.buds for top_tree in top_trees):
        return top_nodes
    subtree_nodes = grow_subtrees(aggregator.training, top_trees).toArrow()
    return nodes.assemble_trees(
        pa.concat_tables([nodes.top_trees_to_arrow(top_nodes), subtree_nodes])
    )


def grow_top_trees(
    aggregator: HistogramAggregator,
    plans: Sequence[TreePlan],
    forecasts: Sequence[SplitForecast | None] = (),
) -> list[TopTree]:
    """Grow all trees in shared passes, until every open node is a leaf or a frontier node."""
    top_trees = [
        TopTree(
            plan,
            pool_label_stats(aggregator.training.stats, plan.folds).n_rows,
            len(plans),
            forecast,
        )
        for plan, forecast in zip_longest(plans, forecasts)
    ]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        while growing := {
            i: top_tree for i, top_tree in enumerate(top_trees) if top_tree.is_growing
        }:
            results = aggregator.answer(
                {i: top_tree.request() for i, top_tree in growing.items()}
            )
            use_threads = (
                max(len(result.nodes) for result in results.values())
                >= MIN_THREADED_NODES
            )
            map_fn = pool.map if use_threads else map
            list(map_fn(TopTree.grow, growing.values(), map(results.get, growing)))
    return top_trees


def grow_subtrees(training: TrainingSet, top_trees: Sequence[TopTree]) -> DataFrame:
    """Grow the subtrees below the frontier nodes and return their node table."""
    tree_params = [top_tree.plan.rules for top_tree in top_trees]
    return branches.grow(
        training,
        _make_subtree_row_mapper(top_trees),
        tree_params,
        get_subtree_loads(top_trees),
    )


def compute_subtree_votes(
    training: TrainingSet, top_trees: Sequence[TopTree], held_out: Sequence[int]
) -> DataFrame:
    """Grow the subtrees of small frontier nodes and predict each tree's `held_out` fold."""
    tree_params = [top_tree.plan.rules for top_tree in top_trees]
    return branches.votes(
        training,
        _make_subtree_row_mapper(top_trees, held_out),
        tree_params,
        get_subtree_loads(top_trees),
    )


def get_subtree_loads(top_trees: Sequence[TopTree]) -> list[float]:
    return [load for top_tree in top_trees for _, load in top_tree.buds.values()]


def _make_subtree_row_mapper(
    top_trees: Sequence[TopTree], held_out: Sequence[int] = ()
) -> Callable[[Iterator[Block]], Iterator[pa.RecordBatch]]:
    offsets = accumulate((len(top_tree.buds) for top_tree in top_trees), initial=0)
    frontiers = [
        _FrontierInfo(tree_id, top_tree.plan, top_tree.nodes, top_tree.buds, offset)
        for tree_id, (top_tree, offset) in enumerate(zip(top_trees, offsets))
        if top_tree.buds
    ]

    def emit_subtree_rows(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for frontier in frontiers:
                if block.fold in frontier.plan.folds:
                    yield frontier.rows(block)
                if held_out and block.fold == held_out[frontier.number]:
                    yield frontier.rows_to_predict(block)

    return emit_subtree_rows


class _FrontierInfo(NamedTuple):
    """The top tree state that tasks need. Its frontier nodes are numbered from `first_bud`."""

    number: int
    plan: TreePlan
    tree: np.ndarray
    buds: dict[int, tuple[int, float]]
    first_bud: int

    def rows(self, block: Block) -> pa.RecordBatch:
        """Return the block's sampled rows that reach a frontier node."""
        target, weight = self.plan.weigh(block)
        return self._in_buds(block, target, weight, weight > 0)

    def rows_to_predict(self, block: Block) -> pa.RecordBatch:
        """Return all of the block's rows that reach a frontier node, with zero target and weight."""
        zeros = np.zeros(len(block.label))
        row_locators = branches.make_row_locators(block)
        return self._in_buds(block._replace(ticket=row_locators), zeros, zeros, True)

    def _in_buds(
        self,
        block: Block,
        target: np.ndarray,
        weight: np.ndarray,
        row_mask: np.ndarray | bool,
    ) -> pa.RecordBatch:
        frontier_idx, (depth, load) = (
            np.fromiter(self.buds, int),
            np.array(list(self.buds.values())).T,
        )
        slot = trees.slots(self.tree, frontier_idx).take(
            trees.find_leaves(self.tree, block.features)
        )
        row_idx = np.flatnonzero((slot >= 0) & row_mask)
        slot = slot[row_idx]
        return pa.record_batch(
            {
                "tree": np.full(len(row_idx), self.number, np.int32),
                "start": self.tree["start"][frontier_idx][slot],
                "depth": depth.astype(np.int32)[slot],
                "load": load[slot],
                "lot": (self.first_bud + slot).astype(np.int32),
                "ticket": block.ticket[row_idx],
                "weight": weight[row_idx],
                "total": (weight * target)[row_idx],
                "bins": matrix_to_list_column(
                    block.features[self.plan.rules.features].take(row_idx, axis=1)
                ),
            }
        )
