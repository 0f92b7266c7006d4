"""Tests for per-task histogram aggregation of a subtree's rows."""

import numpy as np
import pytest

from kerbline.learning import trees


@pytest.mark.parametrize("n_nodes", [1, 3, 400])
def test_sparse_histogram_sums_rows_in_order_for_any_node_count(n_nodes):
    rng = np.random.default_rng(3)
    bins = rng.choice(np.uint8([0, 1, 255]), (2, 1024))
    node_indices = rng.integers(0, n_nodes, 1024)
    weight = rng.integers(1, 4, 1024).astype(float)
    total = rng.normal(size=1024)
    expected = np.zeros((2, n_nodes, 2, 256))
    for feature, row in np.ndindex(bins.shape):
        expected[:, node_indices[row], feature, bins[feature, row]] += (
            weight[row],
            total[row],
        )
    histogram = trees.build_sparse_histogram(
        bins, node_indices, weight, total, trees.TreeParams(np.arange(2), 8, 1)
    )
    actual = zip(histogram.key, histogram.weight, histogram.total)
    assert sorted(actual) == list(zip(*trees.to_sparse_histogram(expected)))
    assert all(column.flags.c_contiguous for column in histogram)
