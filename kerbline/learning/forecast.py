"""Speculative splits for a boosted tree's first two levels, so that one pass can build three.

Those levels depend only on the pairwise feature histograms, which change little with each new tree.
The histograms are therefore recomputed periodically and adjusted for the trees added in between.
Each pass aggregates the children of the predicted splits as well as the nodes it requires. This is
optimistic tree construction (Gehrke et al., 1999) without sampling: every split is still chosen
from exact histograms over all rows, so a misprediction costs an extra pass but never changes a tree.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np

from kerbline.learning import trees
from kerbline.learning.trees import Path, TreeParams

# Number of candidate splits for the root, and for each of its candidate children.
N_SPECULATIVE_SPLITS = (3, 4)
# Recompute the pairwise histograms when the learning rates since the last refresh sum to this.
MAX_DRIFT = 0.25
# Maximum number of pairwise histogram cells across all trees that share a pass.
MAX_PAIR_CELLS = 2**19


def can_forecast_splits(params: TreeParams, n_trees: int) -> bool:
    """Return whether split forecasting applies and fits the cell budget for `n_trees` at once."""
    return (
        params.max_depth > 1
        and 0 < n_trees * params.n_pairs * 4**params.bits <= MAX_PAIR_CELLS
    )


class SplitForecast:
    """Pairwise histograms of counts and residuals, for trees trained on the same rows."""

    def __init__(self, params: TreeParams):
        self._rules, self._drift = params, math.inf
        shape = len(params.features), 1 << params.bits
        # Axes: statistic (count or residual), first feature, its bin, second feature, its bin.
        self._pairs = np.zeros((2, *shape, *shape), np.float32)

    @property
    def stale_measures(self) -> tuple[int, ...]:
        """Indices of the statistics to recompute in the next pass. Counts are only computed once."""
        return (
            (0, 1)
            if self._drift == math.inf
            else (1,) if self._drift >= MAX_DRIFT else ()
        )

    def refresh(self, pair_sums: Mapping[int, np.ndarray]) -> None:
        n_features = len(self._rules.features)
        first, second = np.triu_indices(n_features, 1)
        for stat_idx, sums in pair_sums.items():
            histogram, self._drift = self._pairs[stat_idx], 0.0
            histogram[first, :, second], histogram[second, :, first] = (
                sums,
                sums.swapaxes(1, 2),
            )
            for feature_idx in range(n_features):
                histogram[feature_idx, :, feature_idx] = np.diag(
                    histogram[feature_idx, :, feature_idx - 1].sum(axis=1)
                )

    def subtract(self, tree: np.ndarray, learning_rate: float) -> None:
        """Subtract a tree's expected predictions from the residuals in each histogram cell."""
        self._pairs[1] -= self._pairs[0] * self._expected(tree, 0)
        self._drift += learning_rate

    def likely_paths(self, path: Path) -> Iterator[Path]:
        """Yield the path to the smaller child of each likely split, recursing into both children."""
        if len(path) >= min(len(N_SPECULATIVE_SPLITS), self._rules.max_depth - 1):
            return
        feature_idx, bin_mask = 0, slice(None)
        if path:
            *condition, is_right = path[0]
            feature_idx, goes_right = self._sides(*condition)
            bin_mask = goes_right == is_right
        histogram = self._pairs[:, feature_idx][:, bin_mask].sum(axis=1, dtype=float)
        for split in trees.find_top_splits(
            histogram, self._rules, N_SPECULATIVE_SPLITS[len(path)]
        ):
            children = trees.child_paths(path, split, self._rules)
            yield children[split["weight"].argmin()]
            for child in children:
                yield from self.likely_paths(child)

    def _sides(
        self, feature: int, threshold: int, nulls_right: int
    ) -> tuple[int, np.ndarray]:
        """Return the split feature's histogram index and a mask of the bins that go right."""
        bins = np.arange(1 << self._rules.bits).astype(np.uint8)
        feature_idx = self._rules.features.tolist().index(feature)
        return feature_idx, trees.goes_right(bins, threshold, nulls_right)

    def _expected(self, tree: np.ndarray, node_idx: int) -> np.ndarray | float:
        """Estimate a subtree's mean prediction per histogram cell.

        Assumes that each pair of features is conditionally independent given the side of a split.
        """
        node = tree[node_idx]
        if not node["step"]:
            return float(node["value"])
        feature_idx, goes_right = self._sides(
            *node[["feature", "cut", "nulls_upper"]].tolist()
        )
        child_counts = (
            self._pairs[0, feature_idx][mask].sum(axis=0)
            for mask in (~goes_right, goes_right)
        )
        n_left, n_right = (
            np.multiply.outer(n, n / max(n.sum(), 1)) for n in child_counts
        )
        left, right = (
            self._expected(tree, node_idx + node["step"] + side) for side in (0, 1)
        )
        return left + (right - left) * (n_right / (n_left + n_right + 1e-30))
