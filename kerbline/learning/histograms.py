"""One pass of tree growth: tasks compute partial histograms, and Spark sums them.

A histogram holds the total weight and weighted target of a node's rows, per feature and bin. Nodes
are identified by their path from the root, so a pass can also aggregate nodes that do not exist yet.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from kerbline.learning.arrays import PackedSumAggregator, to_binary_column
from kerbline.learning.training_set import Block, TrainingSet
from kerbline.learning.trees import Path, TreeParams, find_leaves, make_leaves

# After subtraction, a cell weight below this fraction of the parent's is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
_HISTOGRAM_SCHEMA = StructType(
    [
        StructField("tree", IntegerType()),
        StructField("histogram", IntegerType()),
        StructField("sums", BinaryType()),
    ]
)


class TreePlan(NamedTuple):
    """Training specification for one tree. `weigh` returns a block's per-row targets and weights.

    `counts_rows` indicates that the weights are integer row counts. `prior` is the prediction when
    all weights are zero. Blocks passed to `weigh` include the scores of `model`, and the per-row
    sampling keys (`ticket`) if `draws` is set.
    """

    folds: frozenset[int]
    rules: TreeParams
    weigh: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    counts_rows: bool = True
    prior: float = 0.0
    model: int | None = None
    draws: bool = True


class HistogramRequest(NamedTuple):
    """The node histograms, and optionally pairwise histograms, that one tree needs from a pass.

    Pairwise histograms cover all rows, grouped by the bins of each feature pair. `pair_measures`
    selects their measures: weight (0), weighted target (1) or both.
    """

    plan: TreePlan
    paths: list[Path]
    pair_measures: tuple[int, ...] = ()

    @property
    def n_bytes(self) -> int:
        """The size of the result in bytes."""
        params = self.plan.rules
        n_pair_sums = len(self.pair_measures) * params.n_pairs * 4**params.bits
        return 8 * (2 * len(self.paths) * params.cells_per_node + n_pair_sums)


class HistogramResult(NamedTuple):
    """Node histograms by measure, feature and bin; pairwise sums by measure, feature pair and bins."""

    nodes: dict[Path, np.ndarray]
    pairs: dict[int, np.ndarray]


class HistogramAggregator:
    """Computes the histograms requested by any number of trees in one pass over a training set."""

    def __init__(self, training: TrainingSet):
        self.training = training
        self._sums = PackedSumAggregator(["tree", "histogram"], training.n_tasks)

    def answer(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, HistogramResult]:
        args_by_tree = {
            tree_id: (plan, _build_routers(paths), len(paths), pair_measures)
            for tree_id, (plan, paths, pair_measures) in requests.items()
        }

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(lambda: defaultdict(float))
            for block in blocks:
                for tree_id, args in args_by_tree.items():
                    for histogram_id, partial_sum in enumerate(_tally(block, *args)):
                        sums[tree_id][histogram_id] += partial_sum
            while sums:
                tree_id, histograms = sums.popitem()
                offsets = np.cumsum([0, *map(len, histograms.values())])[:-1]
                packed = to_binary_column(
                    np.concatenate(list(histograms.values())), offsets
                )
                keys = np.full(len(histograms), tree_id, np.int32), np.int32(
                    list(histograms)
                )
                yield pa.record_batch([*keys, packed], _HISTOGRAM_SCHEMA.names)

        n_bytes = sum(request.n_bytes for request in requests.values())
        subset = select_training_subset(
            self.training, [request.plan for request in requests.values()]
        )
        sums = self._sums.of(
            subset.emit(aggregate_partition, _HISTOGRAM_SCHEMA), n_bytes
        )
        return {
            tree_id: _build_result(tree_id, request, sums)
            for tree_id, request in requests.items()
        }


def every_row_once(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.label, np.ones(len(block.label))


def select_training_subset(
    training: TrainingSet, plans: Sequence[TreePlan]
) -> TrainingSet:
    """Restrict a training set to the folds and columns that the given plans need."""
    return training.narrowed(
        folds={fold for plan in plans for fold in plan.folds},
        models={plan.model for plan in plans},
        tickets=any(plan.draws for plan in plans),
    )


def subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Derive the histogram of a child's sibling by subtraction, to avoid aggregating its rows."""
    sibling = parent - child
    return sibling * (sibling[0] > np.minimum(_ROUNDING_TOLERANCE * parent[0], 0.5))


class _NodeRouter(NamedTuple):
    """A tree whose leaves include requested nodes, with each node's index in the request, or -1."""

    tree: np.ndarray
    slots: np.ndarray


def _build_routers(paths: Sequence[Path]) -> list[_NodeRouter]:
    """Build routing trees that cover all paths. One is enough unless requested nodes overlap."""
    routers, pending = [], list(enumerate(paths))
    while pending:
        nodes = [(0, pending)]
        pending = []
        splits = []
        slots = {}
        for node_idx, (depth, entries) in enumerate(nodes):
            if not entries:
                continue
            slot, first_path = entries[0]
            if len(first_path) == depth:
                slots[node_idx] = slot
                pending += entries[1:]
                continue
            condition = first_path[depth][:-1]
            children = {((*condition, is_right),): [] for is_right in (False, True)}
            for entry in entries:
                children.get(entry[1][depth : depth + 1], pending).append(entry)
            splits.append((node_idx, len(nodes) - node_idx, *condition))
            nodes += [(depth + 1, child_entries) for child_entries in children.values()]
        router = _NodeRouter(make_leaves(np.zeros(len(nodes))), np.full(len(nodes), -1))
        router.slots[list(slots)] = list(slots.values())
        parents, *fields = np.array(splits, int).reshape(-1, 5).T
        for name, values in zip(("step", "feature", "cut", "nulls_upper"), fields):
            router.tree[name][parents] = values
        routers.append(router)
    return routers


def _tally(
    block: Block,
    plan: TreePlan,
    routers: list[_NodeRouter],
    n_paths: int,
    pair_measures: tuple,
) -> Iterator[np.ndarray]:
    """Yield a block's partial sums: per feature (by node, bin and measure), then per feature pair."""
    if block.fold not in plan.folds:
        return
    params, (target, weight) = plan.rules, plan.weigh(block)
    is_sampled, routed = weight != 0, []
    for tree, slots in routers:
        slot = slots.take(find_leaves(tree, block.features))
        row_mask = is_sampled & (slot >= 0)
        row_idx = slice(None) if row_mask.all() else np.flatnonzero(row_mask)
        # Pack both measures into a complex number to accumulate them in a single operation.
        values = weight[row_idx].astype(complex)
        np.multiply(values.real, target[row_idx], out=values.imag)
        routed.append((row_idx, slot[row_idx] << params.bits, values))
    feature_bins = [block.features[feature] for feature in params.features]
    for bins in feature_bins:
        sums = np.zeros(n_paths << params.bits, complex)
        for row_idx, cell_offsets, values in routed:
            selected_bins = bins if isinstance(row_idx, slice) else bins.take(row_idx)
            np.add.at(sums, cell_offsets + selected_bins, values)
        yield sums.view(float)
    for measure in pair_measures:
        values = weight * target if measure else weight
        for bins_a, bins_b in combinations(feature_bins, 2):
            cell_idx = (bins_a.astype(np.intp) << params.bits) + bins_b
            yield np.bincount(cell_idx, values, 4**params.bits)


def _build_result(
    tree_id: int, request: HistogramRequest, sums: Mapping[tuple, np.ndarray]
) -> HistogramResult:
    params = request.plan.rules
    n_paths = len(request.paths)
    n_bins = 1 << params.bits
    n_features = len(params.features)
    nodes = np.zeros((n_paths, 2, n_features, n_bins))
    for feature_idx in range(n_features):
        if (tree_id, feature_idx) in sums:
            nodes[:, :, feature_idx] = (
                sums[tree_id, feature_idx].reshape(n_paths, n_bins, 2).swapaxes(1, 2)
            )
    if request.plan.counts_rows:
        nodes[:, 0] = nodes[:, 0].round()
    shape = len(request.pair_measures), params.n_pairs, n_bins, n_bins
    pairs = np.reshape(
        [sums[tree_id, n_features + i] for i in range(shape[0] * shape[1])], shape
    )
    return HistogramResult(
        dict(zip(request.paths, nodes)), dict(zip(request.pair_measures, pairs))
    )
