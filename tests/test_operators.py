"""Test the generic operators against reference implementations on skewed data."""

import random
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roamlens.operators import skew
from roamlens.operators.components import connected_components
from roamlens.operators.intervals import merge_intervals
from roamlens.operators.median import exact_median
from roamlens.operators.overlap import find_overlapping_pairs
from roamlens.operators.pagerank import pagerank
from roamlens.operators.proximity import build_neighbour_groups, join_within_radius
from roamlens.operators.ranking import with_global_rank
from tests.brute_force import haversine_km
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_rows_equal
from tests.every_query import lower_size_limits


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    lower_size_limits(monkeypatch)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half of the rows and the null key has a quarter."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 50 END"
    return spark.range(2_000).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_is_salted_and_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(20).selectExpr("id AS key", "id * 10 AS value")
    joined_df = skew.Lookup(lookup_df, "key").join(skewed, how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("max_broadcast_keys", [1, 1_000])
def test_salting_bounds_hot_key_bucket_size(skewed, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    bucket_counts_df = (
        skew.HotKeys.of(skewed, ["key"])
        .scatter(skewed, "salt")
        .groupBy("key", "salt")
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 2 * skew.ROWS_PER_PIECE


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 2_000, numPartitions=50).select(lit(7).alias("key"))
    bucket_counts_df = (
        skew.HotKeys.of(duplicates_df, ["key"])
        .scatter(duplicates_df, "salt")
        .groupBy("salt")
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] <= 2_000 / 8


def test_salt_is_stable_under_floating_point_error(skewed):
    hot_keys = skew.HotKeys.of(skewed, ["key"])
    first_df, retried_df = (
        hot_keys.scatter(skewed.withColumn("total", lit(total)), "salt").drop("total")
        for total in (0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1)
    )
    assert_rows_equal(first_df, retried_df)


@pytest.mark.parametrize(
    "value", ["map('n', id)", "struct(map(id, 1))", "parse_json(string(id))"]
)
def test_salting_distributes_rows_differing_only_in_map_or_variant(skewed, value):
    df = skewed.selectExpr("0 AS key", f"{value} AS value").coalesce(1)
    salted_df = skew.HotKeys.of(df, ["key"], piece_rows=200).scatter(df, "salt")
    assert salted_df.select("salt").distinct().count() > 5


def test_block_join_matches_plain_join(skewed):
    left_df = skewed.filter("id < 200")
    right_df = skewed.filter("id > 1900").toDF("key", "other")
    assert_rows_equal(
        skew.block_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_merge_intervals_handles_allowed_gaps_and_nested_intervals(spark):
    rows = [(1, 0, 10), (1, 2, 3), (1, 11, 12), (1, 14, 14), (2, 13, 13)]
    merged_df = merge_intervals(
        make_df(spark, rows, "key int, a int, b int"), ["key"], "a", "b", 1
    )
    assert_rows_equal(merged_df, [(1, 0, 12), (1, 14, 14), (2, 13, 13)])


def test_exact_median(spark, chance):
    groups = {
        "one": [5],
        "even": [1, 2, 10, 20],
        "equal": [7] * 50,
        "wide": [int(chance.lognormvariate(10, 5)) for _ in range(500)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = exact_median(
        make_df(spark, rows, "name string, value bigint"), ["name"], "value"
    )
    assert dict(result_df.collect()) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_global_rank(spark):
    df = spark.range(500).selectExpr("id", "id * id % 13 AS size")
    ranked = with_global_rank(df, "size", "id", "place").orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 501))
    assert [row.size for row in ranked] == sorted(
        (row.size for row in ranked), reverse=True
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark, chance):
    chain = chance.sample(range(1_000, 4_000), 3_000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(-5, 400)),
        (2**62, 2**62),
    ]
    edges_df = make_df(
        spark, chance.sample(edges, len(edges)), "source bigint, target bigint"
    )
    result_df = connected_components(edges_df.repartition(8))
    sizes = Counter(
        (row.component_id, row.component_size) for row in result_df.collect()
    )
    assert sizes == {(1_000, 3_000): 3_000, (-5, 406): 406, (2**62, 1): 1}


def test_pagerank_on_chain_with_cycle_and_dangling_node(spark):
    edges = [(n, n + 1, 1) for n in range(8)] + [(8, 5, 3), (8, 9, 1)]
    adjacency = np.zeros((10, 10))
    for node, target, weight in edges:
        adjacency[target, node] = weight
    adjacency[:, 9] = 1
    expected = np.linalg.solve(
        np.eye(10) - 0.85 * adjacency / adjacency.sum(axis=0), [0.015] * 10
    )
    result_df = pagerank(
        make_df(spark, edges, "node bigint, target bigint, weight bigint")
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-3
    )


@pytest.mark.parametrize("min_shared", [2, 3])
def test_overlapping_pairs_with_popular_item_and_large_sets(spark, chance, min_shared):
    sizes = [chance.choice([1, 2, 3, 5, 25]) for _ in range(60)]
    sets = [{0, *chance.sample(range(40), size)} for size in sizes]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    result_df = find_overlapping_pairs(
        make_df(spark, rows, "owner bigint, item bigint"), min_shared
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    ]
    expected = [row for row in overlaps if row[2] >= min_shared]
    assert_rows_equal(result_df.select("left", "right", "shared"), expected)


@pytest.fixture
def crowds(chance):
    """Return weighted points in clusters a few km wide at the north pole and the antimeridian."""
    polar = [(90 - chance.random() / 50, chance.uniform(-180, 180)) for _ in range(50)]
    antimeridian = [
        (chance.gauss(-17, 0.004), chance.gauss(0, 0.004) % 360 - 180)
        for _ in range(80)
    ]
    return [
        (n, lat, lon, 1 + n % 3)
        for n, (lat, lon) in enumerate(polar + antimeridian + antimeridian[:9])
    ]


def test_join_within_radius(spark, crowds):
    points_df = make_df(
        spark, crowds, "id bigint, lat double, lon double, weight bigint"
    )
    expected = [
        (a[0], b[0])
        for a in crowds
        for b in crowds
        if haversine_km(*a[1:3], *b[1:3]) <= 1
    ]
    assert_rows_equal(
        join_within_radius(points_df, points_df, 1.0).select("left.id", "right.id"),
        expected,
    )


def test_neighbour_groups_sum_weights_per_distance_band(spark, crowds):
    points_df = make_df(
        spark, crowds, "id bigint, lat double, lon double, weight bigint"
    )
    expected = Counter()
    for a in crowds:
        for b in crowds:
            if (distance_km := haversine_km(*a[1:3], *b[1:3])) <= 1:
                expected[a[0], int(distance_km > 0.25)] += b[3]
    result_df = (
        build_neighbour_groups(points_df, [0.25, 1.0])
        .groupBy("id", "band")
        .sum("weight")
    )
    assert_rows_equal(result_df, [(*key, weight) for key, weight in expected.items()])
