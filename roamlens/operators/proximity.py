"""Fixed-radius neighbour search and distance joins.

Points are bucketed into a 3D grid of cubes, so the poles and the antimeridian need no special
handling. Each point is compared only against the cubes that intersect its search sphere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from roamlens.functions.geo import (
    EARTH_RADIUS_KM,
    to_cartesian,
    arc_to_chord_km,
    distance_km,
)
from roamlens.operators.skew import Lookup, block_join, spread
from roamlens.scratch import materialize

# A cube with more points than this is considered dense and is aggregated by subcube.
CROWD = 256

_AXES = ("x", "y", "z")
_SUBDIVISIONS_PER_AXIS = 4
_EPSILON_KM = 1e-9


def with_cartesian_coords(points: DataFrame) -> DataFrame:
    """Add the Earth-centred Cartesian coordinates `x`, `y` and `z`, in km."""
    return points.withColumns(to_cartesian(EARTH_RADIUS_KM))


def cube_id_expr(side_km: float) -> Column:
    """Return the id of the grid cube containing the point (`x`, `y`, `z`)."""
    return xxhash64(*(floor(col(axis) / side_km) for axis in _AXES))


def explode_nearby_cubes(
    points: DataFrame, side_km: float, radius_km: float
) -> DataFrame:
    """Explode each Cartesian point into one row per `cube` that intersects its search sphere."""
    padded_radius = radius_km + _EPSILON_KM
    squared_distance = lit(0.0)
    for axis in _AXES:
        value, index = col(axis), col(f"_{axis}")
        indices = sequence(
            floor((value - padded_radius) / side_km),
            floor((value + padded_radius) / side_km),
        )
        points = points.withColumn(f"_{axis}", explode(indices))
        squared_distance += F.pow(
            _distance_to_interval(value, index * side_km, (index + 1) * side_km), 2
        )
    indices = [f"_{axis}" for axis in _AXES]
    return (
        points.filter(squared_distance <= padded_radius**2)
        .withColumn("cube", xxhash64(*indices))
        .drop(*indices)
    )


def _distance_to_interval(value: Column, low: Column, high: Column) -> Column:
    return greatest(low - value, value - high, lit(0.0))


def around(points: DataFrame, centres: DataFrame, radius_km: float) -> DataFrame:
    """Prefilter to points within the radius of any centre. May include nearby false positives."""
    side_km = 2 * radius_km
    cubes = (
        explode_nearby_cubes(with_cartesian_coords(centres), side_km, radius_km)
        .select("cube")
        .distinct()
    )
    bucketed = with_cartesian_coords(points).withColumn("cube", cube_id_expr(side_km))
    return Lookup(cubes, "cube").join(bucketed, "semi").select(*points.columns)


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join left and right points that match on the `on` columns and are within the radius.

    The result has the `on` columns, `left` and `right` structs with the remaining columns, and
    `distance_km`. The number of comparisons is within a constant factor of the number of close
    pairs.
    """
    side_km = 2 * radius_km
    join_keys = [*on, "cube"]
    probes = explode_nearby_cubes(with_cartesian_coords(left), side_km, radius_km)
    bucketed = with_cartesian_coords(right).withColumn("cube", cube_id_expr(side_km))

    def nest_columns(points: DataFrame, source: DataFrame, side: str) -> DataFrame:
        payload = struct(*source.drop(*on).columns)
        coords = struct(*_AXES)
        return points.select(
            *join_keys, payload.alias(side), coords.alias(f"{side}_at")
        )

    pairs = block_join(
        nest_columns(probes, left, "left"),
        nest_columns(bucketed, right, "right"),
        join_keys,
    )
    # Prefilter on chord distance, which rejects most candidates without trigonometry.
    deltas = (f"(left_at.{axis} - right_at.{axis})" for axis in _AXES)
    squared_chord = expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
    in_range = squared_chord <= (radius_km + _EPSILON_KM) ** 2
    distance = when(
        in_range, distance_km("left.lat", "left.lon", "right.lat", "right.lon")
    )
    pairs_with_distance = pairs.select(
        *on, "left", "right", distance.alias("distance_km")
    )
    return pairs_with_distance.filter(col("distance_km") <= radius_km)


def build_neighbour_groups(points: DataFrame, radii_km: Sequence[float]) -> DataFrame:
    """Aggregate each point's neighbours into groups to avoid enumerating all pairs in dense areas.

    `points` has `id`, `lat`, `lon` and `weight`. Each result row (`id`, `band`, `weight`,
    `witness`) gives the total weight of one group in a distance band around point `id`. Band `n`
    lies beyond the first `n` of the ascending radii and within the next. Every point in range,
    including the point itself, belongs to exactly one group. All members of a group are within
    the largest radius of each other, and `witness` is the id of a representative member.

    Dense cubes are split into subcubes. A subcube that lies entirely in one band becomes a group;
    only subcubes that straddle a band boundary are searched further.
    """
    thresholds = [arc_to_chord_km(radius) ** 2 for radius in radii_km]
    side_km = 2 * arc_to_chord_km(max(radii_km))
    members = with_cartesian_coords(points).select("id", "weight", *_AXES)
    probes = explode_nearby_cubes(members.drop("weight"), side_km, max(radii_km))
    group_dfs = []
    while True:
        members = members.withColumn("cube", cube_id_expr(side_km))
        cube_counts = members.groupBy("cube").agg(count("*").alias("crowd"))
        is_dense = (col("crowd") > CROWD) & lit(side_km > _EPSILON_KM)
        dense_cubes = Lookup(cube_counts.filter(is_dense), "cube")
        side_km /= _SUBDIVISIONS_PER_AXIS
        members = dense_cubes.join(members, "left")
        matches = _join_probes_to_subcubes(probes, _parts(members, side_km), thresholds)
        in_single_band = col("band") == col("far_band")
        group_dfs.append(
            matches.filter(in_single_band).select("id", "band", "weight", "witness")
        )
        if dense_cubes.size == 0:
            return reduce(DataFrame.unionByName, group_dfs)
        unresolved = matches.filter(~in_single_band).select(
            "id", *_AXES, col("part").alias("cube")
        )
        probes = materialize(unresolved, "probes")
        members = materialize(
            members.filter(col("crowd").isNotNull()).drop("crowd"), "crowds"
        )


def _parts(members: DataFrame, side_km: float) -> DataFrame:
    """Aggregate weight and bounding box per `part`: a subcube if dense, else a single point."""
    part_id = when(col("crowd").isNotNull(), cube_id_expr(side_km)).otherwise(col("id"))
    return members.groupBy("cube", part_id.alias("part")).agg(
        F.sum("weight").alias("weight"),
        F.min("id").alias("witness"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _join_probes_to_subcubes(
    probes: DataFrame, subcubes: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Join probes to subcubes in range, adding the bands of their minimum and maximum distances."""
    min_dist_sq, max_dist_sq = lit(0.0), lit(0.0)
    for axis in _AXES:
        value = col(axis)
        low = col(f"low_{axis}")
        high = col(f"high_{axis}")
        min_dist_sq += F.pow(_distance_to_interval(value, low, high), 2)
        max_dist_sq += F.pow(greatest(value - low, high - value), 2)

    def to_band(squared_chord: Column) -> Column:
        return sum((squared_chord > threshold).cast("int") for threshold in thresholds)

    matches = (
        Lookup(subcubes, "cube")
        .join(spread(probes, "id"))
        .filter(min_dist_sq <= max(thresholds))
    )
    return matches.withColumns(
        {"band": to_band(min_dist_sq), "far_band": to_band(max_dist_sq)}
    )
