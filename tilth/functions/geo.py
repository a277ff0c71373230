"""Geospatial helpers for coordinates, grid cells and distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from tilth.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
WEATHER_CELLS_PER_DEGREE = 4


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are in range. NaN is invalid."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def has_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that the coordinates are valid and not (0, 0), which a GPS receiver reports when it has no fix."""
    return is_valid_coordinate(lat, lon) & (
        (as_column(lat) != 0) | (as_column(lon) != 0)
    )


def grid_cell_columns(
    cells_per_degree: int | Column = WEATHER_CELLS_PER_DEGREE,
) -> dict[str, Column]:
    """Derive ``cell_lat`` and ``cell_lon`` from ``lat`` and ``lon`` for ``withColumns``. Null for invalid coordinates."""
    return {
        f"cell_{axis}": when(is_valid_coordinate(), floor(col(axis) * cells_per_degree))
        for axis in ("lat", "lon")
    }


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert coordinates to an (x, y, z) struct in km, avoiding special cases at the poles and the antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return struct(
        (cos(lat) * cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat) * sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat) * EARTH_RADIUS_KM).alias("z"),
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length, both in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in km between two structs with ``lat`` and ``lon`` fields."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["lat"]))
        * cos(radians(b["lat"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)
