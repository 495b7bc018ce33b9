"""Spherical geometry helpers. Points are given as latitude and longitude columns, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, degrees, expr, floor, hypot, struct, when

EARTH_RADIUS_KM = 6371.0

# A sum of unit vectors with a norm below this threshold is treated as zero.
MIN_VECTOR_NORM = 1e-9


def has_position() -> Column:
    """True if `lat` and `lon` are both finite. Spark sorts NaN above infinity, so it fails too."""
    is_finite = "{0} > double('-inf') and {0} < double('inf')".format
    return expr(f"{is_finite('lat')} and {is_finite('lon')}")


def has_valid_coordinates() -> Column:
    """True if `lat` is in [-90, 90] and `lon` is in [-180, 180]."""
    return expr("lat >= -90 and lat <= 90 and lon >= -180 and lon <= 180")


def has_plausible_position() -> Column:
    """True for valid coordinates other than (0, 0), which devices report without a GPS fix."""
    return has_valid_coordinates() & expr("lat != 0 or lon != 0")


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance: null if a coordinate is null, never NaN for finite angles."""
    half_dlat = f"(radians({other_lat}) - radians({lat})) / 2"
    half_dlon = f"(radians({other_lon}) - radians({lon})) / 2"
    cos_lat_product = f"cos(radians({lat})) * cos(radians({other_lat}))"
    haversine = (
        f"pow(sin({half_dlat}), 2) + {cos_lat_product} * pow(sin({half_dlon}), 2)"
    )
    arc_km = f"asin(sqrt(least(greatest({haversine}, 0), 1))) * {2 * EARTH_RADIUS_KM}D"
    return expr(f"if(isnull({half_dlat} + {half_dlon}), null, {arc_km})")


def to_cartesian(
    radius: float = 1.0, lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Convert to Cartesian `x`, `y` and `z`, avoiding edge cases at the poles and antimeridian."""
    xy_radius = f"cos(radians({lat})) * {radius}D"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"sin(radians({lat})) * {radius}D"),
    }


def mean_position() -> Column:
    """Aggregate positions into a spherical centroid struct (`lat`, `lon`) by summing unit vectors.

    The result is null if the vectors cancel out, leaving the direction undefined.
    """
    x, y, z = map(F.sum, to_cartesian().values())
    xy_radius = hypot(x, y)
    centroid = struct(
        degrees(atan2(z, xy_radius)).alias("lat"), degrees(atan2(y, x)).alias("lon")
    )
    return when(hypot(xy_radius, z) >= MIN_VECTOR_NORM, centroid)


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the floored grid indices `cell_y` and `cell_x` of a valid position."""
    return [
        floor(col(coord_col) * cells_per_degree).try_cast("int").alias(cell_col)
        for coord_col, cell_col in (("lat", "cell_y"), ("lon", "cell_x"))
    ]
