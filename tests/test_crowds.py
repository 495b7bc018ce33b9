"""Test that skewed data (dense locations, hubs, hot keys) gives exact results without quadratic cost."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from roamlens.events.facts import flatten
from roamlens.events.locate import sightings
from roamlens.functions.times import day_of
from roamlens.mobility import encounters, stays
from roamlens.operators import proximity, skew
from roamlens.social import separation, similarity, suggestions
from roamlens.visits import homes
from tests.brute_force import detect_stays
from tests.builders import (
    PERTH,
    SYDNEY,
    at,
    day,
    event,
    make_events_df,
    make_df,
    make_zones,
)
from tests.compare import assert_rows_equal

CONTACT_SCHEMA = "user_id bigint, contact bigint"
PAIR_SCHEMA = "user_left bigint, user_right bigint"


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each many-to-many join."""
    row_counts = []

    def block_join_spy(*args):
        row_counts.append((joined_df := skew.block_join(*args)).count())
        return joined_df

    for module in (encounters, proximity, separation, similarity):
        monkeypatch.setattr(module, "block_join", block_join_spy)
    return row_counts


def test_suggestions_avoid_join_explosion_for_colocated_users_in_one_channel(
    spark, joined_rows
):
    num_users = 20_000
    rows = [
        event("subscription", n, at(0), SYDNEY, subscription_channel=1)
        for n in range(num_users)
    ]
    rows += [event("message", 9, at(0), message_to=n) for n in range(8)]
    events_df = make_events_df(
        spark, [*rows, event("message", 50, at(1), message_to=51)]
    )

    top_suggestions = (
        suggestions.get_top_suggestions(events_df).orderBy("suggestion_rank").collect()
    )
    backtest_df = suggestions.backtest(events_df, day(0))

    assert len(top_suggestions) == 5 * num_users
    suggestions_by_user = {
        user: [row.other_user for row in top_suggestions if row.user_id == user]
        for user in (2, 9, 700)
    }
    assert suggestions_by_user == {
        2: [0, 1, 3, 4, 5],
        9: [8, 10, 11, 12, 13],
        700: [0, 1, 2, 3, 4],
    }
    assert_rows_equal(
        backtest_df.drop("rate"), [(250, 1, num_users * (num_users - 1) // 2 - 8, 1)]
    )
    assert sum(joined_rows) < num_users


def test_channel_overlap_avoids_join_explosion_when_users_follow_all_channels(
    spark, joined_rows
):
    num_channels = 3_000
    rows = [(user, channel) for user in (1, 2) for channel in range(num_channels)] + [
        (3, 0),
        (3, 900),
    ]
    actual_df = similarity.compute_channel_overlap(
        make_df(spark, rows, "user_id bigint, channel_id bigint")
    )
    expected = [(1, 0, 3, 1.0), *((n + 1, n, 2, 2 / 3) for n in range(1, 5))]
    assert_rows_equal(actual_df.filter("channel_id = 900").drop("channel_id"), expected)
    assert sum(joined_rows) < 20 * num_channels


def test_colocated_high_volume_users_are_joined_at_visit_level(spark, joined_rows):
    rows = [event("reaction", 1, at(seconds=n), SYDNEY) for n in range(2_000)]
    rows += [event("reaction", 2, at(seconds=900.5 + n), SYDNEY) for n in range(2_000)]
    actual_df = encounters.find_user_encounters(flatten(make_events_df(spark, rows)))
    assert_rows_equal(actual_df, [(1, 2, 1, at(seconds=301), at(seconds=1_999), 0.0)])
    assert sum(joined_rows) < 100


def test_search_stops_early_for_two_hop_pairs(spark, joined_rows):
    edges = [
        (n, (n + offset) % 500)
        for n in range(500)
        for offset in range(-18, 19)
        if offset
    ]
    pairs = [(n, n + 30) for n in range(100)]
    actual_df = separation.with_hops(
        make_df(spark, pairs, PAIR_SCHEMA), make_df(spark, edges, CONTACT_SCHEMA)
    )
    assert_rows_equal(actual_df, [(*pair, 2) for pair in pairs])
    assert joined_rows == [100 * 36]


@pytest.mark.parametrize("hub_contacts", [3, 1_000])
def test_hop_counts_match_breadth_first_search(spark, monkeypatch, hub_contacts):
    monkeypatch.setattr(separation, "HUB_CONTACTS", hub_contacts)
    rng = random.Random(2)
    adjacency = defaultdict(set)
    for src, dst in (rng.sample(range(70), 2) for _ in range(95)):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    edges_df = make_df(
        spark,
        [(src, dst) for src in adjacency for dst in adjacency[src]],
        CONTACT_SCHEMA,
    )
    expected = []
    for user in range(70):
        hops = {user: 0}
        for depth in range(1, 5):
            hops = {dst: depth for src in hops for dst in adjacency[src]} | hops
        expected += [
            (user, other_user, hops.get(other_user))
            for other_user in range(user + 1, 70)
        ]
    pairs_df = make_df(spark, [row[:2] for row in expected], PAIR_SCHEMA)
    assert_rows_equal(separation.with_hops(pairs_df, edges_df), expected)


def test_slow_trajectory_spanning_many_blocks_needs_only_three_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    monkeypatch.setattr(stays, "EVENTS_PER_BLOCK", 100)
    scan_calls, original_scan = [], stays._scan_blocks
    monkeypatch.setattr(
        stays,
        "_scan_blocks",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    trajectory = [
        (1, at(minutes=3 * n), -33 + n * 1.1e-4 + n // 900, 151.0) for n in range(1_500)
    ]
    events_df = make_events_df(
        spark, [event("reaction", 1, point[1], point[2:]) for point in trajectory]
    )
    assert_rows_equal(stays.detect_stay_points(events_df), detect_stays(trajectory))
    assert len(scan_calls) == 3


def test_commuter_spans_are_deduplicated_and_sweep_covers_every_home_threshold(spark):
    rows = [
        event("reaction", 1, at(minutes=5 * n), (SYDNEY, PERTH)[n % 2])
        for n in range(800)
    ]
    sightings_df = sightings(make_events_df(spark, rows), make_zones(spark))
    event_spans_df = sightings_df.withColumns(
        {"first_day": day_of(), "last_ts": col("event_ts")}
    )
    assert (spans_df := homes.deduplicate_spans(event_spans_df)).count() == 6
    sweep_df = homes.sweep_home_days(homes.extend_to_streak_start(spans_df)).select(
        "home_days", "users"
    )
    assert_rows_equal(sweep_df, [(days, int(days <= 3)) for days in range(1, 61)])
