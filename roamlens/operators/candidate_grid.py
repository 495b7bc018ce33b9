"""Nearest-neighbour lookup on a small table of places, using two code-generated broadcast joins.

Space is divided into cubes, and each cube on the Earth's surface lists the few places that could be
nearest to a point inside it. Each point is joined to its cube's candidates, then an anti join against
the same list drops all but the nearest. The points are never shuffled, and each is compared with
only a few places instead of the whole table.

The grid is fine around places and coarse elsewhere to keep the candidate table small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, lit, when

from roamlens.functions.geo import to_cartesian, has_position
from roamlens.operators.point_index import TIE_TOLERANCE, to_unit_vectors

COARSE_CUBES_PER_AXIS = 12
# Approximate number of fine cubes, split across the coarse cubes that contain a place.
FINE_CUBES = 4_000

# The grid extends slightly beyond the unit sphere so that no point lies on its outer boundary.
_GRID_EXTENT = 1.01
_EPSILON = 1e-12
_NO_CUBE = -1


class CandidateGrid:
    """Spatial index of candidates per cube. `places` must start with id, latitude, longitude columns."""

    def __init__(self, spark: SparkSession, places: pa.Table):
        self.key = places.column_names[0]
        self.columns = places.column_names
        places = places.sort_by(self.key)
        vectors = to_unit_vectors(places[1], places[2]).T
        side = 2 * _GRID_EXTENT / COARSE_CUBES_PER_AXIS
        occupied_cubes = np.unique(
            np.floor((vectors + _GRID_EXTENT) / side).astype(np.int64), axis=0
        )
        self.parts = math.isqrt(FINE_CUBES // len(occupied_cubes)) + 1
        self.refined = _encode_cube_ids(occupied_cubes, COARSE_CUBES_PER_AXIS).tolist()

        coarse = _filter_cubes_on_sphere(
            _subdivide_cubes(np.zeros((1, 3), np.int64), COARSE_CUBES_PER_AXIS), side
        )
        fine = _filter_cubes_on_sphere(
            _subdivide_cubes(occupied_cubes, self.parts), side / self.parts
        )
        coarse_idx, coarse_place_idx = _find_candidates(coarse, side, vectors)
        fine_idx, fine_place_idx = _find_candidates(fine, side / self.parts, vectors)
        cube_ids = [
            _encode_cube_ids(coarse[coarse_idx], COARSE_CUBES_PER_AXIS),
            _encode_cube_ids(fine[fine_idx], COARSE_CUBES_PER_AXIS * self.parts)
            + COARSE_CUBES_PER_AXIS**3,
        ]
        place_idx = np.concatenate([coarse_place_idx, fine_place_idx])
        penalty = TIE_TOLERANCE * np.concatenate(
            [_rank_within_groups(coarse_idx), _rank_within_groups(fine_idx)]
        )
        index = pa.table(
            [np.concatenate(cube_ids), *vectors[place_idx].T, penalty],
            _prefixed_columns("_place"),
        )
        fields = [
            *(field.with_nullable(False) for field in index.schema),
            *places.schema,
        ]
        candidates = pa.table(
            index.columns + places.take(place_idx).columns, pa.schema(fields)
        )
        self.candidates = spark.createDataFrame(candidates)

    def join(self, points: DataFrame, how: str) -> DataFrame:
        """Add the columns of the nearest place, breaking ties by lowest ID.

        A candidate's chord distance is increased by `TIE_TOLERANCE` for each lower ID in its cube.
        Unlike a pairwise tolerance, this keeps the candidate ordering transitive.

        Intermediate columns are non-nullable. Otherwise null checks would dominate the generated
        code, and two lookups in one stage would exceed the JVM's method size limit for compilation.
        """
        other_candidates = self.candidates.select(
            *_prefixed_columns("_place"), self.key
        )
        other_candidates = other_candidates.toDF(
            *_prefixed_columns("_rival"), "_rival_key"
        )
        other_distance = _penalized_chord_sql("_rival")
        other_is_closer = (
            f"signum({other_distance} - _own) < double(_rival_key < {self.key})"
        )
        vector = {
            f"_{axis}": coalesce(value, lit(0.0))
            for axis, value in to_cartesian().items()
        }
        return (
            self._with_cube(points.withColumns(vector))
            .join(broadcast(self.candidates), expr("_cube = _place_cube"), how)
            .withColumn("_own", expr(_penalized_chord_sql("_place")))
            .join(
                broadcast(other_candidates),
                expr(f"_cube = _rival_cube and {other_is_closer}"),
                "anti",
            )
            .select(*points.columns, *self.columns)
        )

    def _with_cube(self, points: DataFrame) -> DataFrame:
        per_axis = COARSE_CUBES_PER_AXIS * self.parts
        indices = [
            f"floor((_{axis} + {_GRID_EXTENT}D) * {per_axis / (2 * _GRID_EXTENT)}D)"
            for axis in "xyz"
        ]
        coarse_indices = [
            f"floor(({index} + 0.5D) * {1 / self.parts}D)" for index in indices
        ]

        def build_cube_id_sql(x: str, y: str, z: str, size: int) -> str:
            return f"({x} * {size} + {y}) * {size} + {z}"

        coarse_id = build_cube_id_sql(*coarse_indices, COARSE_CUBES_PER_AXIS)
        fine_id = (
            f"{build_cube_id_sql(*indices, per_axis)} + {COARSE_CUBES_PER_AXIS**3}"
        )
        cube_id = expr(
            f"if({coarse_id} in ({', '.join(map(str, self.refined))}), {fine_id}, {coarse_id})"
        )
        return points.withColumn(
            "_cube", when(has_position(), cube_id).otherwise(_NO_CUBE)
        )


def _prefixed_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in ("cube", "x", "y", "z", "handicap")]


def _penalized_chord_sql(prefix: str) -> str:
    deltas = (f"(_{axis} - {prefix}_{axis})" for axis in "xyz")
    squared_distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
    return f"(sqrt({squared_distance}) + {prefix}_handicap)"


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal sorted keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _encode_cube_ids(cubes: np.ndarray, per_axis: int) -> np.ndarray:
    return cubes @ np.array([per_axis**2, per_axis, 1])


def _subdivide_cubes(cubes: np.ndarray, subdivisions: int) -> np.ndarray:
    offsets = np.indices((subdivisions,) * 3).reshape(3, -1).T
    return (cubes[:, None] * subdivisions + offsets).reshape(-1, 3)


def _filter_cubes_on_sphere(cubes: np.ndarray, side: float) -> np.ndarray:
    abs_centres = np.abs((cubes + 0.5) * side - _GRID_EXTENT)
    min_norm = np.linalg.norm(np.maximum(abs_centres - side / 2, 0), axis=1)
    max_norm = np.linalg.norm(abs_centres + side / 2, axis=1)
    return cubes[(min_norm <= 1 + _EPSILON) & (max_norm >= 1 - _EPSILON)]


def _find_candidates(cubes: np.ndarray, side: float, place_vectors: np.ndarray):
    """Return (cube, place) indices of the places that could be nearest to a point in each cube.

    A place qualifies if, somewhere in the cube, it is at least as close as the place nearest the
    cube's centre. For unit vectors, a larger dot product means a shorter distance, so the margin
    between two places is linear in the point and reaches its minimum at a cube corner.
    """
    dot_products = ((cubes + 0.5) * side - _GRID_EXTENT) @ place_vectors.T
    margins = dot_products.max(axis=1, keepdims=True) - dot_products
    slopes = np.abs(place_vectors[:, None] - place_vectors).sum(axis=2)[
        dot_products.argmax(axis=1)
    ]
    return np.nonzero(margins <= slopes * side / 2 + _EPSILON)
