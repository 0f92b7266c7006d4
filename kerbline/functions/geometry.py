"""Distance, bearing and grid cell expressions for coordinates in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

EARTH_RADIUS_KM = 6371
BINS_PER_DEGREE = 100


class Point(NamedTuple):
    """A pair of latitude and longitude column names."""

    latitude: str
    longitude: str

    @classmethod
    def named(cls, prefix: str) -> "Point":
        return cls(f"{prefix}_latitude", f"{prefix}_longitude")

    def is_complete(self) -> Column:
        return expr(f"{self.latitude} IS NOT NULL AND {self.longitude} IS NOT NULL")


PICKUP = Point.named("pickup")
DROPOFF = Point.named("dropoff")
# Coordinate columns for tables with one point per row.
LOCATION = Point("latitude", "longitude")


class BoundingBox(NamedTuple):
    """A longitude/latitude rectangle with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, point: Point) -> Column:
        in_longitude_range = col(point.longitude).between(self.west, self.east)
        return in_longitude_range & col(point.latitude).between(self.south, self.north)


# Extent of the city shown on maps.
CITY_BOUNDS = BoundingBox(west=-74.03, east=-73.75, south=40.63, north=40.85)


def haversine_km(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return the great-circle distance in kilometres, assuming a spherical Earth."""
    lat_term, lon_term = (
        f"pow(sin(radians({b} - {a}) / 2), 2)" for a, b in zip(start, end)
    )
    cos_product = f"cos(radians({start.latitude})) * cos(radians({end.latitude}))"
    half_angle = f"asin(sqrt({lat_term} + {cos_product} * {lon_term}))"
    # For antipodal points, rounding error can push the asin argument just above 1, giving NaN.
    return expr(f"2 * {EARTH_RADIUS_KM} * nanvl({half_angle}, pi() / 2)")


def bearing_degrees(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return the initial bearing in [-180, 180]: 0 for north or identical points, 90 for east."""
    start_lat = f"radians({start.latitude})"
    end_lat = f"radians({end.latitude})"
    delta_lon = f"radians({end.longitude} - {start.longitude})"
    east = f"sin({delta_lon}) * cos({end_lat})"
    north = f"cos({start_lat}) * sin({end_lat}) - sin({start_lat}) * cos({end_lat}) * cos({delta_lon})"
    return expr(f"degrees(atan2({east}, {north}))")


def displacement(start: Point = PICKUP, end: Point = DROPOFF) -> tuple[Column, Column]:
    """Return `start` minus `end` as latitude and longitude deltas."""
    delta_lat, delta_lon = (expr(f"{a} - {b}") for a, b in zip(start, end))
    return delta_lat, delta_lon


def squared_distance_degrees(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return the squared Euclidean distance in unprojected degrees."""
    delta_lat, delta_lon = displacement(start, end)
    return delta_lat * delta_lat + delta_lon * delta_lon


def coordinate_bin_index(coordinate_sql: str) -> Column:
    """Return the index of the 0.01-degree bin nearest to a SQL expression (half to even)."""
    return expr(f"try_cast(rint(({coordinate_sql}) * {BINS_PER_DEGREE}) AS int)")


def coordinate_bin(coordinate_sql: str) -> Column:
    """Round a SQL expression to the nearest 0.01 degree (half to even)."""
    return expr(f"rint(({coordinate_sql}) * {BINS_PER_DEGREE}) / {BINS_PER_DEGREE}")


def geometry_columns() -> dict[str, Column]:
    """Return a trip's distance, bearing, midpoint and coordinate bin columns."""
    center_latitude, center_longitude = (
        f"({a} + {b}) / 2" for a, b in zip(PICKUP, DROPOFF)
    )
    return {
        "distance_haversine": haversine_km(),
        "direction": bearing_degrees(),
        "center_latitude": expr(center_latitude),
        "center_longitude": expr(center_longitude),
        "pickup_lat_bin": coordinate_bin(PICKUP.latitude),
        "pickup_long_bin": coordinate_bin(PICKUP.longitude),
        "center_lat_bin": coordinate_bin(center_latitude),
        "center_long_bin": coordinate_bin(center_longitude),
    }
