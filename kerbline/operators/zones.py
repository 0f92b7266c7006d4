"""Nearest-centre zone assignment for geographic points."""

from collections.abc import Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from kerbline.functions.geometry import DROPOFF, PICKUP, Point
from kerbline.functions.values import array_literal_sql
from kerbline.operators.frames import collect_bounded
from kerbline.schema import ZONE_SCHEMA

TRIP_ZONES = {"pickup_cluster": PICKUP, "dropoff_cluster": DROPOFF}

MAX_ZONES = 20_000
GRID_CELLS = 48
# Tolerance in squared degrees. A centre is pruned from a cell only if another centre is closer
# by more than this throughout the cell.
ROUNDING_MARGIN = 1e-9


class GridAxis(NamedTuple):
    """An unbounded grid axis: cells are narrow within `reach` of `middle` and widen beyond it."""

    middle: float
    reach: float
    n_cells: int

    def cell_sql(self, column: str) -> str:
        offset = f"({column} - {self.middle}D)"
        normalised = f"{offset} / (abs({offset}) + {self.reach}D)"
        return (
            f"least(floor(({normalised} + 1) * {self.n_cells} / 2), {self.n_cells - 1})"
        )

    def edges(self) -> np.ndarray:
        normalised = np.linspace(-1, 1, self.n_cells + 1)
        return self.middle + self.reach * normalised / np.maximum(
            1 - np.abs(normalised), 1e-12
        )


class Zoning:
    """Nearest-neighbour lookup over zone centres that needs no join or shuffle.

    Distance is Euclidean in raw degrees and ties go to the lowest zone id. A grid index stores the
    candidate centres for each cell, so a point typically needs two or three distance calculations,
    and none if its cell lies within one zone.
    """

    def __init__(self, centres: Sequence[Sequence]):
        """`centres` holds (zone id, latitude, longitude) triples."""
        self.centres = sorted(
            (int(zone), float(lat), float(lon)) for zone, lat, lon in centres
        )

    @classmethod
    def from_table(cls, zone_centers: DataFrame) -> "Zoning":
        return cls(
            collect_bounded(zone_centers.select(ZONE_SCHEMA.names), MAX_ZONES, "zones")
        )

    def assign(
        self, df: DataFrame, points: Mapping[str, Point] = TRIP_ZONES
    ) -> DataFrame:
        """Add a zone id column for each entry in `points`; null if either coordinate is null."""
        if not self.centres:
            return df.withColumns(dict.fromkeys(points, lit(None).cast("bigint")))
        centre_coords = np.array([centre[1:] for centre in self.centres])
        lat_axis, lon_axis = (_fit_grid_axis(values) for values in centre_coords.T)
        grid_index_sql = array_literal_sql(
            _candidate_centres_by_cell(centre_coords, lat_axis, lon_axis), "array<int>"
        )
        candidate_cols = {
            f"_near_{name}": expr(
                f"{grid_index_sql}[{lat_axis.cell_sql(latitude)} * {GRID_CELLS}"
                f" + {lon_axis.cell_sql(longitude)}]"
            )
            for name, (latitude, longitude) in points.items()
        }
        zone_cols = {
            name: self._nearest(point, f"_near_{name}")
            for name, point in points.items()
        }
        return (
            df.withColumns(candidate_cols).withColumns(zone_cols).drop(*candidate_cols)
        )

    def _nearest(self, point: Point, candidates_col: str) -> Column:
        """Build an expression for the zone id of the nearest candidate centre.

        Lists of up to three candidates are unrolled because Spark interprets lambda expressions
        instead of generating code for them.
        """
        zone_ids, latitudes, longitudes = (
            array_literal_sql(values, data_type)
            for values, data_type in zip(
                zip(*self.centres), ("bigint", "double", "double")
            )
        )

        def distance_struct_sql(centre_index: str) -> str:
            delta_lat = f"{point.latitude} - {latitudes}[{centre_index}]"
            delta_lon = f"{point.longitude} - {longitudes}[{centre_index}]"
            return f"struct(pow({delta_lat}, 2) + pow({delta_lon}, 2) AS distance, {centre_index} AS place)"

        unrolled_sql = ", ".join(
            distance_struct_sql(f"element_at({candidates_col}, {index})")
            for index in (1, 2, -1)
        )
        return expr(
            f"""{zone_ids}[CASE
            WHEN {point.latitude} IS NULL OR {point.longitude} IS NULL THEN NULL
            WHEN size({candidates_col}) = 1 THEN {candidates_col}[0]
            WHEN size({candidates_col}) <= 3 THEN least({unrolled_sql}).place
            ELSE array_min(transform({candidates_col}, place -> {distance_struct_sql("place")})).place END]"""
        )


def _fit_grid_axis(values: np.ndarray) -> GridAxis:
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    return GridAxis(median, max(q3 - q1, 1e-6), GRID_CELLS)


def _candidate_centres_by_cell(
    centre_coords: np.ndarray, lat_axis: GridAxis, lon_axis: GridAxis
) -> list[list[int]]:
    """Return the indices of each cell's candidate nearest centres, with cells in row-major order.

    The difference between the squared distances to two centres is linear in the point, so a centre
    can be pruned if another is closer at all four corners of the cell. Each centre is compared only
    with the centres nearest to those corners.
    """
    latitudes, longitudes = centre_coords.T
    # Squared distances from each edge, omitting the edge**2 term that is the same for all centres.
    lat_terms = latitudes * (latitudes - 2 * lat_axis.edges()[:, None])
    lon_terms = longitudes * (longitudes - 2 * lon_axis.edges()[:, None])
    candidates = []
    for row_terms in pairwise(lat_terms):
        corner_dists = np.stack(
            [y + x for y, x in product(row_terms, (lon_terms[:-1], lon_terms[1:]))]
        )
        is_candidate = np.ones(corner_dists.shape[1:], bool)
        for nearest_idx in corner_dists.argmin(axis=2):
            dist_diffs = (
                corner_dists
                - corner_dists[:, np.arange(len(nearest_idx)), nearest_idx, None]
            )
            is_candidate &= dist_diffs.min(axis=0) <= ROUNDING_MARGIN
        candidates += [np.flatnonzero(cell_mask).tolist() for cell_mask in is_candidate]
    return candidates
