"""Task-local routines for squared-error trees: row routing, histogram building and split finding.

Features are bin indices with shape (n_features, n_rows). A tree is an array of nodes in which
children come after their parent: the left child is at offset `step`, and the right child follows
it. A row goes right if its bin exceeds `cut`. Bin 0 holds missing values, which go right when
`nulls_upper` is 1.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

NO_CUT = 255

NODE_DTYPE = np.dtype(
    [
        ("value", "<f8"),
        # Total weight of the training rows in all leaves to the left. Uniquely identifies a leaf.
        ("start", "<i8"),
        # Loss reduction from the node's split.
        ("gain", "<f4"),
        ("step", "<i4"),
        ("feature", "<u2"),
        ("cut", "u1"),
        ("nulls_upper", "u1"),
        # Whether this leaf is a placeholder for a separate subtree with the same `start`.
        ("is_bud", "?"),
    ],
    align=True,
)
# The best split for the open node at index `slot`, with each child's weight and target sum.
SPLIT_DTYPE = np.dtype(
    [(name, "i8") for name in ("slot", "feature", "cut", "nulls_upper")]
    + [("gain", "f8"), ("weight", "f8", 2), ("total", "f8", 2)]
)

# The path from the root to a node: (feature, cut, nulls_upper, is_right) for each split.
Path = tuple[tuple[int, int, int, bool], ...]

_ROUNDING_TOLERANCE = 1e-13
# For this many leading nodes, vectorized uint8 scans of all rows are faster than per-row traversal.
_SWEPT_NODES = 128


class SparseHistogram(NamedTuple):
    """Weight and target sums per (open node, feature, bin) cell; `key` encodes all three."""

    key: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class TreeParams(NamedTuple):
    """Parameters for growing one tree. Bin indices are less than `2 ** bits`."""

    features: np.ndarray
    bits: int
    max_depth: int
    min_leaf: float = 1.0
    l2: float = 0.0

    @property
    def cells_per_node(self) -> int:
        return len(self.features) << self.bits

    @property
    def n_pairs(self) -> int:
        return math.comb(len(self.features), 2)


def make_leaves(values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["cut"], nodes["value"] = NO_CUT, values
    return nodes


def goes_right(
    bins: np.ndarray, cut: np.ndarray, nulls_right: np.ndarray
) -> np.ndarray:
    """Return whether each row goes to the right child.

    Subtracting 1 from a uint8 wraps bin 0 (missing) to 255 and preserves the order of other bins.
    """
    return bins - nulls_right > cut - nulls_right


def find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    n_rows = bins.shape[1]
    top_nodes = tree[:_SWEPT_NODES]
    node = np.zeros(n_rows, np.uint8)
    splits = zip(
        *(
            top_nodes[name].tolist()
            for name in ("step", "feature", "cut", "nulls_upper")
        )
    )
    for node_idx, (step, feature, cut, nulls_right) in enumerate(splits):
        if step and node_idx + step + 1 < _SWEPT_NODES:
            feature_bins = bins[feature]
            offset = (
                goes_right(feature_bins, cut, 1) if nulls_right else feature_bins > cut
            ).view(np.uint8)
            offset += step
            offset *= (node == node_idx).view(np.uint8)
            node += offset
    if len(tree) <= _SWEPT_NODES:
        return node
    feature_offsets = tree["feature"] * np.intp(n_rows)
    steps, cuts, null_flags = (
        tree[name].copy() for name in ("step", "cut", "nulls_upper")
    )
    node = node.astype(np.intp)
    rows = np.flatnonzero(steps.take(node) != 0)
    current = node.take(rows)
    while len(rows):
        for _ in range(4):
            if not (step := steps.take(current)).any():
                break
            split_bins = bins.take(feature_offsets.take(current) + rows)
            step += goes_right(split_bins, cuts.take(current), null_flags.take(current))
            current += step
        node[rows] = current
        active = np.flatnonzero(steps.take(current) != 0)
        current = current.take(active)
        rows = rows.take(active)
    return node


def predict(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return tree["value"].take(find_leaves(tree, bins))


def slots(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each tree node's position in `nodes`, or -1 if it is absent."""
    position = np.full(len(tree), -1)
    position[nodes] = np.arange(len(nodes))
    return position


def build_sparse_histogram(
    bins: np.ndarray,
    slot: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    params: TreeParams,
) -> SparseHistogram:
    """Aggregate rows into non-empty histogram cells. `bins` holds only the tree's features."""
    if (int(slot.max()) + 1) << params.bits <= 2 * len(slot):
        histograms = _aggregate_dense(bins, slot, weight, total, params.bits)
    else:
        histograms = _aggregate_sorted(bins, slot, weight, total, params.bits)
    return SparseHistogram(*map(np.concatenate, zip(*histograms)))


def to_sparse_histogram(histograms: np.ndarray) -> SparseHistogram:
    """Return the non-empty cells of a dense array indexed by statistic, node, feature and bin."""
    weight, total = histograms.reshape(2, -1)
    key = np.flatnonzero(weight > 0)
    return SparseHistogram(key, weight[key], total[key])


def find_best_splits(histogram: SparseHistogram, params: TreeParams) -> np.ndarray:
    """Return each node's lowest squared-error split, with `NO_CUT` if no valid split reduces it.

    Missing values go to the child that fits them better or, if the node has none, to the child with
    more weight.
    """
    return _select_splits(histogram, params, _argmax_per_slot)


def find_top_splits(histogram: np.ndarray, params: TreeParams, k: int) -> np.ndarray:
    """Return up to `k` of the best splits for a single node."""
    sparse_histogram = to_sparse_histogram(histogram)
    if not len(sparse_histogram.key):
        return np.zeros(0, SPLIT_DTYPE)
    splits = _select_splits(
        sparse_histogram, params, lambda _, score: np.argsort(-score, kind="stable")[:k]
    )
    return splits[splits["cut"] != NO_CUT]


def child_paths(path: Path, split: np.void, params: TreeParams) -> list[Path]:
    """Return the paths of a node's left and right children."""
    condition = (
        int(params.features[split["feature"]]),
        int(split["cut"]),
        int(split["nulls_upper"]),
    )
    return [(*path, (*condition, is_right)) for is_right in (False, True)]


def sibling_path(path: Path) -> Path:
    *condition, is_right = path[-1]
    return (*path[:-1], (*condition, not is_right))


def extend(
    tree: np.ndarray, open_nodes: np.ndarray, splits: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply splits and return the tree, the new nodes with enough weight to split, and their weights."""
    unsplit = splits.compress(splits["cut"] == NO_CUT)
    applied = splits.compress(splits["cut"] != NO_CUT)
    weight = applied["weight"].ravel()
    parents = open_nodes[applied["slot"]]
    children = len(tree) + np.arange(len(weight))
    new_leaves = make_leaves(applied["total"].ravel() / (weight + params.l2))
    # Concatenate as bytes so that nodes are copied in bulk instead of field by field.
    tree = np.concatenate([tree.view(np.uint8), new_leaves.view(np.uint8)]).view(
        NODE_DTYPE
    )
    for name in ("cut", "nulls_upper", "gain"):
        tree[name][parents] = applied[name]
    tree["feature"][parents] = params.features[applied["feature"]]
    tree["step"][parents] = children[::2] - parents
    tree["start"][children] = np.repeat(tree["start"][parents], 2)
    tree["start"][children[1::2]] += weight[::2].astype(int)
    means = unsplit["total"][:, 0] / (unsplit["weight"][:, 0] + params.l2)
    tree["value"][open_nodes[unsplit["slot"]]] = means
    is_splittable = weight >= 2 * params.min_leaf
    return tree, children[is_splittable], weight[is_splittable]


def grow_subtree(
    bins: np.ndarray, weight: np.ndarray, total: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Grow a node's subtree in memory from all of that node's rows."""
    local_params = params._replace(features=np.arange(len(bins)))
    tree = make_leaves(np.zeros(1))
    open_nodes = np.zeros(1, int)
    slot = np.zeros(len(weight), int)
    for _ in range(params.max_depth):
        node = open_nodes[slot]
        splits = find_best_splits(
            build_sparse_histogram(bins, slot, weight, total, local_params),
            local_params,
        )
        tree, open_nodes, _ = extend(tree, open_nodes, splits, local_params)
        if not len(open_nodes):
            break
        split_bins = bins.take(
            tree["feature"][node] * np.intp(len(node)) + np.arange(len(node))
        )
        is_right = goes_right(split_bins, tree["cut"][node], tree["nulls_upper"][node])
        slot = slots(tree, open_nodes)[node + tree["step"][node] + is_right]
        rows = np.flatnonzero(slot >= 0)
        bins = bins.take(rows, axis=1)
        slot = slot[rows]
        weight = weight[rows]
        total = total[rows]
    tree["feature"] = params.features[tree["feature"]]
    return tree


def attach_subtrees(
    top_tree: np.ndarray, subtrees: dict[int, np.ndarray]
) -> np.ndarray:
    """Return one tree in which each subtree replaces the placeholder leaf with the same `start`."""
    placeholders = np.flatnonzero(top_tree["is_bud"])
    placeholder_by_start = dict(
        zip(top_tree["start"][placeholders].tolist(), placeholders.tolist())
    )
    tree = np.concatenate([top_tree, *(subtree[1:] for subtree in subtrees.values())])
    end = len(top_tree)
    for start, subtree in subtrees.items():
        node = placeholder_by_start[start]
        tree[node] = subtree[0]
        if len(subtree) > 1:
            tree["step"][node] = end - node
        end += len(subtree) - 1
    return tree


def _select_splits(
    histogram: SparseHistogram,
    params: TreeParams,
    select_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Score all candidate splits and return those chosen by `select_fn(slot, score)`."""
    key = histogram.key
    bin_mask = (1 << params.bits) - 1
    group_key = key >> params.bits
    is_first = np.append(True, group_key[1:] != group_key[:-1])
    starts = np.flatnonzero(is_first)
    group_idx = is_first.astype(np.intp).cumsum() - 1
    ends = np.append(starts[1:], len(key)) - 1
    # Try a split after each cell, then again with its (node, feature) group's nulls sent right.
    has_nulls = key[starts] & bin_mask == 0
    null_right_cells = np.flatnonzero(
        has_nulls.take(group_idx[1:]) & ~(is_first[:-1] | is_first[1:])
    )

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        cumulative = values.cumsum()
        sums = np.empty((2, len(key) + len(null_right_cells)))
        group_offsets = np.append(0.0, cumulative.take(ends))
        np.subtract(cumulative, group_offsets.take(group_idx), out=sums[0, : len(key)])
        np.subtract(
            group_offsets[1:].take(group_idx), cumulative, out=sums[1, : len(key)]
        )
        sums[:, len(key) :] = sums[:, null_right_cells] + values[
            starts[group_idx[null_right_cells]]
        ] * [[-1], [1]]
        return sums

    def score_child(child_weight: np.ndarray, child_total: np.ndarray) -> np.ndarray:
        divisor = np.maximum(child_weight, params.min_leaf)
        if params.l2:
            divisor += params.l2
        return np.divide(np.square(child_total), divisor, out=divisor)

    weight = compute_child_sums(histogram.weight)
    total = compute_child_sums(histogram.total)
    score = score_child(weight[0], total[0]) + score_child(weight[1], total[1])
    # A group's last cell is the no-split baseline, which a split must beat by more than rounding error.
    baseline = score[ends] * (1 + _ROUNDING_TOLERANCE) + np.finfo(float).tiny
    score *= (weight[0] >= params.min_leaf) & (weight[1] >= params.min_leaf)
    score[ends] = baseline
    slot = (
        np.append(group_key, group_key[null_right_cells])
        if len(null_right_cells)
        else group_key
    ) // len(params.features)
    best = select_fn(slot, score)
    cell, nulls_right, (left_weight, right_weight) = (
        best.copy(),
        best >= len(key),
        weight[:, best],
    )
    cell[nulls_right] = null_right_cells[best[nulls_right] - len(key)]
    splits = np.zeros(len(best), SPLIT_DTYPE)
    splits["slot"], splits["feature"] = slot[best], group_key[cell] % len(
        params.features
    )
    splits["weight"], splits["total"] = weight[:, best].T, total[:, best].T
    left_bin = key[cell] & bin_mask
    right_bin = key[np.minimum(cell + 1, len(key) - 1)] & bin_mask
    splits["cut"] = np.where(right_weight > 0, (left_bin + right_bin - 1) // 2, NO_CUT)
    splits["nulls_upper"] = np.where(
        has_nulls[group_idx[cell]], nulls_right, right_weight > left_weight
    )
    splits["gain"] = score[best] - baseline[group_idx[cell]]
    return splits


def _argmax_per_slot(slot: np.ndarray, score: np.ndarray) -> np.ndarray:
    local_slot = slot - slot.min()
    max_score = np.zeros(local_slot.max() + 1)
    np.maximum.at(max_score, local_slot, score)
    max_indices = np.flatnonzero(score == max_score[local_slot])
    return max_indices[np.unique(local_slot[max_indices], return_index=True)[1]]


def _aggregate_dense(
    bins: np.ndarray, slot: np.ndarray, weight: np.ndarray, total: np.ndarray, bits: int
) -> Iterator[SparseHistogram]:
    base = slot << bits
    for feature_idx, feature_bins in enumerate(bins):
        key = base + feature_bins
        weights = np.bincount(key, weight)
        non_empty = np.flatnonzero(weights > 0)
        group_offset = (non_empty >> bits) * (len(bins) - 1) + feature_idx
        yield SparseHistogram(
            non_empty + (group_offset << bits),
            weights[non_empty],
            np.bincount(key, total)[non_empty],
        )


def _aggregate_sorted(
    bins: np.ndarray, slot: np.ndarray, weight: np.ndarray, total: np.ndarray, bits: int
) -> Iterator[SparseHistogram]:
    """Aggregate by sorting. The row index in each key's low bits makes the fastest sort stable."""
    row_bits = len(slot).bit_length()
    base = (slot * len(bins) << bits + row_bits) + np.arange(len(slot))
    is_new_key = np.ones(len(slot), bool)
    for feature_idx, feature_bins in enumerate(bins):
        key = np.left_shift(feature_bins, row_bits, dtype=np.int64)
        key += base
        key.sort()
        order = key & (1 << row_bits) - 1
        key >>= row_bits
        np.not_equal(key[1:], key[:-1], out=is_new_key[1:])
        cell = is_new_key.astype(np.intp).cumsum()
        sums = (np.bincount(cell, values.take(order))[1:] for values in (weight, total))
        yield SparseHistogram(key.compress(is_new_key) + (feature_idx << bits), *sums)
