"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that the coordinates are in range and are not the placeholder (0, 0)."""
    in_range = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return in_range & ((F.col(lat) != 0) | (F.col(lon) != 0))


def grid_cell_index(degrees: str, cells_per_degree: int) -> Column:
    """Return the grid row index of a latitude or the grid column index of a longitude."""
    return F.floor(F.col(degrees).cast("double") * cells_per_degree).cast("int")


def point(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def length(components: list[Column]) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(sum(component * component for component in components))


def great_circle_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two Cartesian points."""
    chord = length([point_a[axis] - point_b[axis] for axis in "xyz"])
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
