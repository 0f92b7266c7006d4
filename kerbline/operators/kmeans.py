"""Fit zone centres to points with k-means.

MLlib's k-means scans all points dozens of times. In two dimensions, clustering a grid summary of
the points gives nearly final centres, which converge after a couple of exact Lloyd iterations over
the full data. The result does not depend on how the points are partitioned.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from kerbline.functions.geometry import BINS_PER_DEGREE, LOCATION, coordinate_bin
from kerbline.functions.values import array_literal_sql
from kerbline.operators.sampling import DEFAULT_SEED, ticket
from kerbline.operators.zones import GridAxis, Zoning

N_ZONES = 100
SUMMARY_GRID_CELLS = 128
MAX_DENSE_CELLS = 1000
SEEDING_TRIALS = 6
MAX_ITERATIONS = 100
# Converged once an update would reduce the sum of squared distances by at most this fraction.
TOLERANCE = 0.005

_POINT_COLUMNS = list(LOCATION)


class Zone(NamedTuple):
    """A cluster centre with its point count and within-cluster sum of squared distances."""

    zone_id: int
    latitude: float
    longitude: float
    n_points: int
    sum_sq: float


def fit_kmeans(
    points: DataFrame,
    k: int = N_ZONES,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Zone]:
    """Fit `k` distinct centres, or one per distinct point if fewer, sorted by coordinates."""
    centres = _init_centres(points, k, seed)
    if not len(centres):
        return []
    for iteration in range(max_iterations):
        centres = np.unique(centres, axis=0)
        cluster_stats = _compute_cluster_stats(points, centres)
        zones = [
            Zone(
                zone.Index,
                *centres[zone.Index].tolist(),
                int(zone.n),
                float(zone.sum_sq),
            )
            for zone in cluster_stats.itertuples()
        ]
        shift = cluster_stats[["north", "east"]].to_numpy().round(9)
        cost_reduction = cluster_stats.n.to_numpy() @ np.square(shift).sum(axis=1)
        if iteration and cost_reduction <= TOLERANCE * cluster_stats.sum_sq.sum():
            return zones
        centres = centres + shift
    raise RuntimeError(f"The zones have not settled in {max_iterations} passes.")


def _compute_cluster_stats(points: DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Compute each cluster's size, mean offset and sum of squared distances in one Lloyd pass."""
    zoning = Zoning([(zone_id, *centre) for zone_id, centre in enumerate(centres)])
    latitudes, longitudes = (
        array_literal_sql(axis.tolist(), "double") for axis in centres.T
    )
    offsets = zoning.assign(points, {"zone": LOCATION}).selectExpr(
        "zone",
        f"latitude - {latitudes}[zone] AS north",
        f"longitude - {longitudes}[zone] AS east",
    )
    stats_df = offsets.groupBy("zone").agg(
        count("*").alias("n"),
        avg("north").alias("north"),
        avg("east").alias("east"),
        expr("sum(north * north + east * east) AS sum_sq"),
    )
    stats_pdf = stats_df.toArrow().to_pandas().set_index("zone")
    return stats_pdf.reindex(range(len(centres)), fill_value=0)


def _init_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    coords, weights = _aggregate_to_grid(points)
    if len(coords) <= k:
        coords, weights = _most_frequent_points(
            points, max(SUMMARY_GRID_CELLS**2, 2 * k), seed
        )
    if len(coords) <= k:
        return coords
    return _run_local_kmeans(
        coords,
        weights,
        _kmeans_plus_plus(coords, weights, k, np.random.default_rng(seed)),
    )


def _most_frequent_points(
    points: DataFrame, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent points and their counts, for when the grid is too coarse."""
    point_counts = (
        points.groupBy(_POINT_COLUMNS)
        .count()
        .orderBy(desc("count"), ticket(_POINT_COLUMNS, seed), *_POINT_COLUMNS)
    )
    summary = point_counts.limit(limit).toArrow().to_pandas()
    return summary[_POINT_COLUMNS].to_numpy(), summary["count"].to_numpy(dtype=float)


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each cell in a grid that is finest in dense areas."""
    dense_bins = points.groupBy(
        *(coordinate_bin(name).alias(name) for name in _POINT_COLUMNS)
    ).count()
    dense_bins = (
        dense_bins.orderBy(desc("count"), *_POINT_COLUMNS)
        .limit(MAX_DENSE_CELLS)
        .toArrow()
        .to_pandas()
    )
    if dense_bins.empty:
        return np.empty((0, 2)), np.empty(0)
    cell_columns = []
    for name in _POINT_COLUMNS:
        lower, median, upper = np.quantile(
            dense_bins[name],
            [0.1, 0.5, 0.9],
            weights=dense_bins["count"],
            method="inverted_cdf",
        ).tolist()
        axis = GridAxis(
            median, max(upper - lower, 1 / BINS_PER_DEGREE), SUMMARY_GRID_CELLS
        )
        cell_columns.append(expr(axis.cell_sql(name)).alias(f"{name}_cell"))
    means = (F.round(avg(name), 7).alias(name) for name in _POINT_COLUMNS)
    summary = (
        points.groupBy(*cell_columns)
        .agg(*means, count("*").alias("n"))
        .toArrow()
        .to_pandas()
    )
    summary = summary.groupby(_POINT_COLUMNS, as_index=False).n.sum()
    return summary[_POINT_COLUMNS].to_numpy(), summary.n.to_numpy(dtype=float)


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(coords[:, :1] - centres[:, 0]) + np.square(
        coords[:, 1:] - centres[:, 1]
    )


def _kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centres from weighted points with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [int(weights.argmax())]
    min_sq_distances = _squared_distances(coords, coords[centre_indices])[:, 0]
    while len(centre_indices) < k:
        cost = weights * min_sq_distances
        candidates = rng.choice(len(coords), SEEDING_TRIALS, p=cost / cost.sum())
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_distances(coords, coords[candidates])
        )
        best = (weights @ candidate_sq_distances).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[:, best]
    return coords[centre_indices]


def _run_local_kmeans(
    coords: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        labels = _squared_distances(coords, centres).argmin(axis=1)
        cluster_weights = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, weights * c, len(centres)) for c in coords.T]
        )
        new_centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
