"""Geospatial column expressions.

Distances use Earth-centred Cartesian coordinates in kilometres, which avoids special cases at the
antimeridian and the poles. Chord distance orders pairs exactly as great-circle distance does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def coordinates(array: Column | str) -> list[Column]:
    """Extract the first three elements as ``lon``, ``lat`` and ``depth``; null where missing."""
    return [
        F.get(array, index).alias(name)
        for index, name in enumerate(("lon", "lat", "depth"))
    ]


def has_valid_coordinates() -> Column:
    """Check that ``lon`` and ``lat`` are in range. Never true if either is null."""
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def grid_cell(degrees: Column | float = 1.0) -> list[Column]:
    """Return the grid indices ``cell_x`` and ``cell_y`` for ``lon`` and ``lat``."""
    return [
        F.floor(F.col("lon") / degrees).cast("int").alias("cell_x"),
        F.floor(F.col("lat") / degrees).cast("int").alias("cell_y"),
    ]


def cartesian(radius: float = EARTH_RADIUS_KM) -> dict[str, Column]:
    """Convert ``lon`` and ``lat`` to Cartesian ``x``, ``y`` and ``z`` on a sphere."""
    lon, lat = F.radians("lon"), F.radians("lat")
    return {
        "x": F.cos(lat) * F.cos(lon) * radius,
        "y": F.cos(lat) * F.sin(lon) * radius,
        "z": F.sin(lat) * radius,
    }


def chord_km(arc_km: Column) -> Column:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    half_angle = F.least(arc_km / (2 * EARTH_RADIUS_KM), F.pi() / 2)
    return F.sin(half_angle) * (2 * EARTH_RADIUS_KM)


def distance_km(other: Column) -> Column:
    """Return the great-circle distance from the row's ``x``, ``y`` and ``z`` to a point struct."""
    dx, dy, dz = (F.col(axis) - other[axis] for axis in AXES)
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_KM)
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
