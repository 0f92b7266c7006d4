"""Feature bin edges for tree models, computed from all rows and independent of partitioning.

Each pass builds a histogram per feature. Cells that are too coarse are subdivided for the next
pass, until the bin edges can be placed between cells. Only counts, minima and maxima are
aggregated, so there is no floating-point rounding error.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from kerbline.learning.arrays import vectors_to_matrix
from kerbline.session import distribute_package

# Budget of new histogram cells per feature in each pass.
CELLS_PER_REFINEMENT = 4096
# A cell needs no refinement if it has one distinct value or at most this fraction of a bin's rows.
MAX_CELL_BIN_FRACTION = 0.5
# Count several Arrow batches together, since one batch has barely more values than there are cells.
BATCHES_PER_COUNT = 10

BinEdges = Sequence[Sequence[float]]

_CELL_DTYPE = np.dtype(
    [("number", "i8"), ("count", "i8"), ("low", "f8"), ("high", "f8")]
)
_CELL_SCHEMA = "position long, number long, count long, low double, high double"
_LOG_SPACED_CUTS = 2.0 ** np.linspace(-24, 40, CELLS_PER_REFINEMENT // 2)


def to_bins(features: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Map values to 1-based bin indices. Missing values get bin 0 so a split can isolate them."""
    bins = np.empty(features.shape, np.uint8)
    for feature_bins, values, feature_edges in zip(bins, features, edges):
        feature_bins[:] = np.where(
            np.isnan(values), 0, np.searchsorted(feature_edges, values) + 1
        )
    return bins


def compute_bin_edges(features_df: DataFrame, n_bins: int) -> BinEdges:
    """Compute the edges of at most `n_bins` bins for each double column.

    If there are enough bins, each distinct value gets its own. Otherwise, values frequent enough
    to fill two bins get their own, and the remaining rows go into equal-frequency bins.
    """
    names = features_df.columns
    cuts = dict.fromkeys(
        names, np.concatenate([-_LOG_SPACED_CUTS[::-1], [0], _LOG_SPACED_CUTS])
    )
    cells = {}
    while cuts:
        new_cells = _count_cells(features_df, cuts)
        cells |= new_cells
        refined_cuts = {
            name: _refine_cuts(col_cells, n_bins)
            for name, col_cells in new_cells.items()
        }
        cuts = {
            name: col_cuts
            for name, col_cuts in refined_cuts.items()
            if col_cuts is not None
        }
    return [
        _edges_from_cells(cells[name], n_bins).tolist() if name in cells else []
        for name in names
    ]


def _count_cells(
    features_df: DataFrame, cuts: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each column's non-empty histogram cells in a single pass.

    Cells include their upper cut point. Columns with only missing values are omitted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (vectors_to_matrix(batch[0]) for batch in filter(len, batches))
        for matrix_group in batched(matrices, BATCHES_PER_COUNT):
            for position, col_cuts in enumerate(cuts.values()):
                values = np.sort(
                    np.concatenate([matrix[position] for matrix in matrix_group])
                )
                values = values[: values.searchsorted(np.nan)]
                if len(values):
                    yield _build_cell_batch(position, values, col_cuts)

    distribute_package(features_df.sparkSession)
    names = list(cuts)
    totals = (
        features_df.select(array(*names).alias("values"))
        .mapInArrow(count_partition, _CELL_SCHEMA)
        .groupBy("position", "number")
        .agg(
            F.sum("count").alias("count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .toArrow()
        .sort_by("number")
    )
    cells = np.empty(len(totals), _CELL_DTYPE)
    positions = totals["position"].to_numpy()
    for name in _CELL_DTYPE.names:
        cells[name] = totals[name].to_numpy()
    return {
        names[position]: cells[positions == position]
        for position in np.unique(positions)
    }


def _build_cell_batch(
    position: int, values: np.ndarray, cuts: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with one row per non-empty cell from a column's sorted `values`."""
    cell_indices = cuts.searchsorted(values)
    starts = np.flatnonzero(np.diff(cell_indices, prepend=-1))
    ends = np.append(starts[1:], len(values))
    return pa.record_batch(
        {
            "position": np.full(len(starts), position),
            "number": cell_indices[starts],
            "count": ends - starts,
            "low": values[starts],
            "high": values[ends - 1],
        }
    )


def _refine_cuts(cells: np.ndarray, n_bins: int) -> np.ndarray | None:
    """Return cut points that subdivide coarse cells and keep the rest, or None if none is coarse."""
    max_count = (
        MAX_CELL_BIN_FRACTION * cells["count"].sum() / n_bins
        if len(cells) > n_bins
        else 0
    )
    coarse = cells[(cells["low"] < cells["high"]) & (cells["count"] > max_count)]
    if not len(coarse):
        return None
    n_cuts = 2 + CELLS_PER_REFINEMENT * coarse["count"] // coarse["count"].sum()
    lows = np.nan_to_num(coarse["low"])
    highs = np.nan_to_num(coarse["high"])
    inner_cuts = map(np.linspace, lows, highs, n_cuts)
    return np.unique(np.concatenate([cells["high"], coarse["low"], *inner_cuts]))


def _edges_from_cells(cells: np.ndarray, n_bins: int) -> np.ndarray:
    """Select bin edges from the midpoints between adjacent cells."""
    lower = cells["high"][:-1]
    upper = cells["low"][1:]
    counts = cells["count"]
    midpoints = np.nan_to_num(lower) / 2 + np.nan_to_num(upper) / 2
    candidate_edges = np.where(midpoints < upper, midpoints, lower)
    if len(cells) <= n_bins:
        return candidate_edges
    is_frequent = counts > 2 * counts.sum() / (n_bins - 1)
    is_forced_edge = is_frequent[:-1] | is_frequent[1:]
    other_counts = np.where(is_frequent, 0, counts)
    bins = (
        (other_counts.cumsum() - other_counts / 2)
        / other_counts.sum()
        * (n_bins - is_forced_edge.sum())
    )
    return candidate_edges[is_forced_edge | (np.diff(np.floor(bins)) > 0)]
