"""Test each nearest-place join strategy against a brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roamlens.operators import nearest
from roamlens.operators.nearest import NearestPlace
from roamlens.operators.point_index import PointIndex, to_unit_vectors
from tests.brute_force import haversine_km
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_rows_equal

PLACE_SCHEMA = "place bigint, y double, x double"
POINT_SCHEMA = "point bigint, lat double, lon double"

STRATEGY_LIMITS = {
    "grid": {},
    "tree": {"MAX_GRID_PLACES": 5},
    "tiles": {"MAX_GRID_PLACES": 5, "MAX_BROADCAST_PLACES": 60, "PLACES_PER_TILE": 40},
}


@pytest.fixture(params=STRATEGY_LIMITS)
def method(request, monkeypatch):
    for name, value in STRATEGY_LIMITS[request.param].items():
        monkeypatch.setattr(nearest, name, value)


def generate_skewed_coordinates(rng, count):
    """Generate global coordinates with dense clusters at a city, a pole and the antimeridian."""
    centres = np.array([(-33.9, 151.2), (89.9, 0), (-17, 180), (0, 0)])[
        np.arange(count) % 4
    ]
    std_devs = np.array([0.3, 0.05, 0.01, 60])[np.arange(count) % 4, None]
    return (centres + rng.normal(size=(count, 2)) * std_devs).tolist()


def test_matches_brute_force(spark, method):
    rng = np.random.default_rng(1)
    centres = generate_skewed_coordinates(rng, 200)
    centres += centres[:10]
    points = (
        generate_skewed_coordinates(rng, 20_000)
        + centres
        + [[151.2, -33.9], [-90, 5], [10, 725]]
    )
    distances = haversine_km(*np.array(points).T[:, :, None], *np.array(centres).T)
    expected = zip(
        range(len(points)), distances.argmin(1).tolist(), distances.min(1).tolist()
    )

    places_df = make_df(
        spark, [(n, *centre) for n, centre in enumerate(centres)][::-1], PLACE_SCHEMA
    )
    points_df = make_df(
        spark, [(n, *point) for n, point in enumerate(points)], POINT_SCHEMA
    )
    result_df = NearestPlace(places_df, "place", "y", "x").join(points_df)
    assert_rows_equal(result_df.select("point", "place", "distance_km"), expected)


def test_distance_ties_resolve_to_lowest_key(spark, method):
    points = [(n, -40 + n * 1.7, -170 + n * 6.3) for n in range(50)]
    equidistant_places = [
        (2 * n + (n + k) % 2, y, x + k - 0.5) for n, y, x in points for k in (0, 1)
    ]
    lookup = NearestPlace(
        make_df(spark, equidistant_places, PLACE_SCHEMA), "place", "y", "x"
    )
    result_df = lookup.join(make_df(spark, points, POINT_SCHEMA))
    assert_rows_equal(
        result_df.select("point", "place"), [(n, 2 * n) for n in range(50)]
    )


def test_all_boundary_points_resolve_to_lowest_key(spark, method):
    distant_places = [(n, -60.0, n) for n in range(2, 100)]
    places_df = make_df(
        spark, [(1, 10.0, 151.1), (0, 10.0, 151.3), *distant_places], PLACE_SCHEMA
    )
    boundary_df = spark.range(20_000).selectExpr("id / 1000D AS lat", "151.2D AS lon")
    result_df = NearestPlace(places_df, "place", "y", "x").join(boundary_df)
    assert_rows_equal(result_df.groupBy("place").count(), [(0, 20_000)])


def test_join_handles_excluded_places_and_missing_coordinates(spark, method):
    places_df = make_df(spark, [(n, 0.0, n // 2) for n in range(100)], PLACE_SCHEMA)
    points_df = make_df(
        spark,
        [(0, 0, 0), (1, 0, 0), (7, 0, 0), (8, None, 0), (9, math.nan, 0)],
        POINT_SCHEMA,
    )
    result_df = NearestPlace(places_df, "place", "y", "x").join(
        points_df, "left", other_than="point"
    )
    assert_rows_equal(
        result_df.select("point", "place"),
        [(0, 1), (1, 0), (7, 0), (8, None), (9, None)],
    )


@pytest.mark.parametrize("places, place", [([], None), ([(5, -90.0, 0.0)], 5)])
def test_left_join_keeps_every_point_once(spark, places, place):
    lookup = NearestPlace(make_df(spark, places, PLACE_SCHEMA), "place", "y", "x")
    points_df = make_df(
        spark, [(1, 90, 0), (1, 90, 0), (2, None, 0), (3, 0, math.inf)], POINT_SCHEMA
    )
    expected = [(1, place), (1, place), (2, None), (3, None)]
    assert_rows_equal(lookup.join(points_df, "left").select("point", "place"), expected)
    assert lookup.join(points_df).count() == 2 * len(places)


def test_small_lookup_table_avoids_shuffle_and_python_udfs(spark):
    lookup = NearestPlace(
        make_df(spark, [(1, 0.0, 0.0), (2, 5.0, 5.0)], PLACE_SCHEMA), "place", "y", "x"
    )
    plan = get_physical_plan(
        lookup.join(spark.range(9).selectExpr("id * 1D AS lat", "id * 2D AS lon"))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan and " Exchange" not in plan


def test_floating_point_error_does_not_affect_tie_breaking():
    rng = np.random.default_rng(2)
    lat = rng.uniform(-80, 80, 20_000)
    lon = rng.uniform(-180, 180, 20_000)
    equidistant_vectors = to_unit_vectors(
        np.tile(lat, 2), np.concatenate([lon + 2**-20, lon - 2**-20])
    )
    assert (
        PointIndex(equidistant_vectors).nearest(to_unit_vectors(lat, lon))
        == np.arange(20_000)
    ).all()


positions = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=80
)


@given(positions, positions)
@example([(0.0, 1e-12), (0.0, 0.0)], [(0.0, 0.0)])
@settings(max_examples=200, deadline=None, database=None)
def test_point_index_returns_nearest_neighbour(indexed_coords, query_coords):
    points = to_unit_vectors(*zip(*indexed_coords))
    queries = to_unit_vectors(*zip(*query_coords))
    nearest_indices = PointIndex(points).nearest(queries)
    chord_lengths = np.linalg.norm(queries.T[:, None] - points.T, axis=2)
    assert (
        chord_lengths[np.arange(len(query_coords)), nearest_indices]
        <= chord_lengths.min(axis=1) + 1e-14
    ).all()
