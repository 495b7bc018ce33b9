"""Checks for queries without reference SQL: Python implementations, error bounds, holdout accuracy.

Each check is named after its query and takes the query's result rows and the snapshot folder.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
from pyspark.sql import SparkSession

from roamlens import catalog
from roamlens.models import queries as models
from roamlens.plans import queries as plans
from tests.compare import assert_rows_equal, connect, fetch_rows


def haversine_km(lat, lon, other_lat, other_lon):
    lat, lon, other_lat, other_lon = map(np.radians, (lat, lon, other_lat, other_lon))
    lon_term = np.cos(lat) * np.cos(other_lat) * np.sin((other_lon - lon) / 2) ** 2
    return 12742 * np.arcsin(
        np.sqrt(np.clip(np.sin((other_lat - lat) / 2) ** 2 + lon_term, 0, 1))
    )


def _group_into_sets(pairs) -> dict:
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return grouped


def _most_common(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def marts_run(rows, folder):
    database = connect(folder)
    database.sql("""
        CREATE TABLE recent AS FROM geo_events QUALIFY folder_date > max(folder_date) OVER () - 3;
        CREATE OR REPLACE VIEW geo_events AS FROM recent
        """)
    marts = plans.user_mart_strict, plans.zone_mart, plans.pair_mart_strict
    assert_rows_equal(rows, summarize_marts(database, *marts))


def summarize_marts(database, *marts):
    users, zones, pairs = (
        database.sql(catalog.get_reference_sql(query)).fetchall() for query in marts
    )
    week_counts = [count or 0 for zone in zones for count in zone[3:7]]
    paired_users = {user for pair in pairs for user in pair[:2]}
    return [
        (
            "user",
            len(users),
            len({user[1] for user in users}),
            sum(user[3] or 0 for user in users),
        ),
        ("zone", len(zones), len({zone[2] for zone in zones}), sum(week_counts)),
        ("pair", len(pairs), len({pair[3] for pair in pairs}), len(paired_users)),
    ]


def account_review_scores(rows, folder):
    database = connect(folder)
    database.sql("""
        CREATE TABLE feeds AS FROM geo_events UNION ALL FROM geo_events_api;
        CREATE OR REPLACE VIEW geo_events AS FROM feeds
        """)
    accounts_sql = """
        SELECT DISTINCT user_id, is_automated
        FROM tracks LEFT JOIN geo_account_reviews USING (user_id)
    """
    assert_rows_equal(
        [row[:2] for row in rows],
        database.sql(catalog.prepend_shared_definitions(accounts_sql)).fetchall(),
    )
    assert all(0 <= row.score <= 1 for row in rows)


def detect_stays(points):
    groups = []
    for user, time, lat, lon in sorted(points):
        if (
            not groups
            or groups[-1][0] != user
            or haversine_km(*groups[-1][3:5], lat, lon) > 0.2
        ):
            groups.append([user, time, time, lat, lon, 0])
        groups[-1][2] = time
        groups[-1][5] += 1
    return [group for group in groups if group[2] - group[1] >= timedelta(minutes=20)]


def stay_points(rows, folder):
    assert_rows_equal(
        rows,
        detect_stays(
            fetch_rows(folder, "SELECT user_id, event_ts, lat, lon FROM tracks")
        ),
    )


def contact_communities(rows, folder):
    contacts = _group_into_sets(fetch_rows(folder, "FROM contacts"))
    labels = {user: user for user in contacts}
    for _ in range(10):
        labels = {
            user: _most_common(labels[node] for node in neighbours | {user})
            for user, neighbours in contacts.items()
        }
    sizes = Counter(labels.values())
    expected = [
        (
            user,
            label,
            sizes[label],
            sum(labels[neighbour] == label for neighbour in contacts[user]),
        )
        for user, label in labels.items()
    ]
    assert_rows_equal(rows, expected)


def home_from_contacts(rows, folder):
    contacts = _group_into_sets(fetch_rows(folder, "FROM contacts"))
    known_homes, frontier, expected, depth = (
        {},
        dict(fetch_rows(folder, "FROM homes")),
        [],
        0,
    )
    while frontier:
        known_homes |= frontier
        expected += [(user, city, depth) for user, city in frontier.items()]
        depth += 1
        frontier = {
            user: _most_common(
                known_homes[neighbour] for neighbour in neighbours & known_homes.keys()
            )
            for user, neighbours in contacts.items()
            if user not in known_homes and neighbours & known_homes.keys()
        }
    assert_rows_equal(rows, expected)


def user_influence(rows, folder):
    messages = fetch_rows(folder, "SELECT sender, recipient FROM direct_messages")
    user_index = {row.user_id: index for index, row in enumerate(rows)}
    num_users = len(rows)
    assert sorted(row.user_id for row in rows) == sorted(
        {user for m in messages for user in m}
    )
    if not rows:
        return
    adjacency = np.zeros((num_users, num_users))
    for sender, recipient in messages:
        adjacency[user_index[sender], user_index[recipient]] += 1
    assert [row.senders for row in rows] == list((adjacency > 0).sum(axis=0))
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(num_users) - damped_transitions, np.full(num_users, 0.15 / num_users)
    )
    np.testing.assert_allclose([row.influence for row in rows], expected, rtol=1e-3)


def _assert_estimates(rows, expected, p99_rtol: float, max_rtol: float):
    """Assert that the last column is within tolerance and all other columns match exactly.

    The relative error must be within `p99_rtol` for 99% of rows and `max_rtol` for all rows, with
    a minimum absolute tolerance for small counts.
    """
    assert_rows_equal([row[:-1] for row in rows], [row[:-1] for row in expected])
    expected_by_key = {row[:-1]: row[-1] for row in expected}
    errors = [
        (abs(row[-1] - expected_by_key[row[:-1]]), expected_by_key[row[:-1]])
        for row in rows
    ]
    assert all(error <= max(max_rtol * exact, 3) for error, exact in errors)
    assert (
        sum(error > max(p99_rtol * exact, 2) for error, exact in errors)
        <= len(rows) / 100
    )


def zone_users_approx(rows, folder):
    statement = """
        SELECT zone_id, grain, date_trunc(grain, day)::DATE, count(*), count(DISTINCT user_id)
        FROM steps, (VALUES ('day'), ('week'), ('month')) grains(grain) GROUP BY ALL
    """
    _assert_estimates(rows, fetch_rows(folder, statement), 0.05, 0.15)


def channel_peers_approx(rows, folder):
    statement = """
        SELECT a.user_id, count(DISTINCT channel_id), count(DISTINCT b.user_id) - 1
        FROM follows a JOIN follows b USING (channel_id) GROUP BY ALL
    """
    _assert_estimates(rows, fetch_rows(folder, statement), 0.10, 0.25)


def zone_distance_quantiles(rows, folder):
    statement = "SELECT zone_id, list(distance_km ORDER BY distance_km) FROM located GROUP BY ALL"
    zone_distances = dict(fetch_rows(folder, statement))
    expected = [
        (zone, len(kms), sum(km > 100 for km in kms), kms[-1])
        for zone, kms in zone_distances.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for row in rows:
        for fraction, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(math.floor((fraction - 0.005) * row.events), 1)
            max_rank = min(math.ceil((fraction + 0.005) * row.events), row.events)
            distances = zone_distances[row.zone_id]
            assert (
                distances[min_rank - 1] - 1e-8
                <= estimate
                <= distances[max_rank - 1] + 1e-8
            )


def zone_centres_learned(rows, folder):
    zones = fetch_rows(folder, "SELECT zone_id, lat, lon FROM zones ORDER BY zone_id")
    assert len(rows) == len(zones)
    if not zones:
        return
    valid_position_sql = "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0, 0)"
    points = np.array(
        fetch_rows(folder, f"SELECT lat, lon FROM placed WHERE {valid_position_sql}")
    ).reshape(-1, 2)
    lat, lon = np.radians(points.T)
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    centroids = np.array([zone[1:] for zone in zones])
    for _ in range(10):
        assignments = haversine_km(points[:, :1], points[:, 1:], *centroids.T).argmin(
            axis=1
        )
        for cluster in set(assignments):
            x, y, z = vectors[assignments == cluster].sum(axis=0)
            centroids[cluster] = np.degrees(
                [math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]
            )
    distances = haversine_km(points[:, :1], points[:, 1:], *centroids.T)
    expected = []
    for cluster, zone in enumerate(zones):
        cluster_distances = distances[distances.argmin(axis=1) == cluster, cluster]
        mean_km = (
            round(float(cluster_distances.mean()), 3)
            if len(cluster_distances)
            else None
        )
        expected.append(
            (zone[0], *centroids[cluster].tolist(), len(cluster_distances), mean_km)
        )
    assert_rows_equal(rows, expected)


def next_city_model(rows, folder):
    statement = """
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY step), city_before, city,
            day <= last_day - 28
        FROM steps, period WHERE city <> city_before
    """
    moves = fetch_rows(folder, statement)
    assert_rows_equal(
        [row[:4] for row in rows], [move[:4] for move in moves if not move[4]]
    )
    destinations = defaultdict(list)
    for _, _, origin, city, is_training in moves:
        destinations[origin] += [city] * is_training
    baseline = {origin: _most_common(cities) for origin, cities in destinations.items()}
    assert all(row.predicted_city != row.from_city for row in rows)
    assert all(row.predicted_city or not baseline[row.from_city] for row in rows)
    if len(rows) >= 200:
        num_correct = sum(row.predicted_city == row.actual_city for row in rows)
        assert num_correct >= sum(
            baseline[row.from_city] == row.actual_city for row in rows
        )


def area_under_roc(rows) -> float:
    positive_scores, negative_scores = (
        [row.score for row in rows if row.connected == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def friend_link_model(rows, folder):
    statement = """
        SELECT user_left, user_right, (user_left, user_right) IN (FROM exchanges)
        FROM past_suggestions WHERE days_ago = 28
    """
    assert_rows_equal([row[:3] for row in rows], fetch_rows(folder, statement))
    assert all(0 <= row.score <= 1 for row in rows)


_TRAINING_FOLLOWS = "SELECT user_id, channel_id FROM past_follows WHERE days_ago = 28"


def count_popularity_hits(folder) -> int:
    """Count hits for a baseline that recommends the top ten channels a user does not yet follow."""
    training_follows = fetch_rows(folder, _TRAINING_FOLLOWS)
    final_follows = _group_into_sets(fetch_rows(folder, "FROM follows"))
    followers = Counter(channel for _, channel in training_follows)
    ranked_channels = sorted(
        followers, key=lambda channel: (-followers[channel], channel)
    )
    return sum(
        len(
            final_follows[user].intersection(
                [channel for channel in ranked_channels if channel not in followed][:10]
            )
        )
        for user, followed in _group_into_sets(training_follows).items()
    )


def channel_recommendations(rows, folder):
    training_follows = _group_into_sets(fetch_rows(folder, _TRAINING_FOLLOWS))
    known_channels = set().union(*training_follows.values())
    final_follows = set(fetch_rows(folder, "FROM follows"))
    assert {row.user_id for row in rows} == training_follows.keys()
    for user, recommendations in groupby(sorted(rows), key=lambda row: row.user_id):
        _, ranks, channels, scores, hits = zip(*recommendations)
        candidates = known_channels - training_follows[user]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(channels)) == len(channels)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        assert hits == tuple((user, channel) in final_follows for channel in channels)


def zone_activity_forecast(rows, folder):
    statement = "SELECT zone_id, report_day, events, last_day - report_day FROM zone_days, period"
    days = fetch_rows(folder, statement)
    assert_rows_equal(
        [row[:3] for row in rows], [day[:3] for day in days if day[3] < 14]
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    counts = {(zone, days_ago): events for zone, _, events, days_ago in days}
    if sum(row.actual for row in rows) >= 1000:
        holdout = (
            (zone, days_ago, events)
            for (zone, days_ago), events in counts.items()
            if days_ago < 14
        )
        seasonal_naive_error = sum(
            abs(events - counts[zone, 14 + days_ago % 7])
            for zone, days_ago, events in holdout
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in rows)
            <= 1.1 * seasonal_naive_error
        )


def mobility_segments(rows, folder):
    statement = """
        SELECT user_id, count(*), count(DISTINCT day), count(DISTINCT city),
            count(*) FILTER (city <> city_before)
        FROM steps GROUP BY ALL
    """
    assert_rows_equal([row[:5] for row in rows], fetch_rows(folder, statement))
    segments_by_profile = _group_into_sets((row[1:5], row.segment) for row in rows)
    assert all(
        len(segments) == 1 and segments <= {1, 2, 3, 4, 5}
        for segments in segments_by_profile.values()
    )
    if len(segments_by_profile) >= 100:
        log_features = np.log1p([row[1:5] for row in rows])
        labels = np.array([row[5] - 1 for row in rows])
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [scaled_features[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        nearest_clusters = (
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_clusters == labels).mean() >= 0.95
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.3 * (
            scaled_features**2
        ).sum()


def zone_redraw(rows, folder):
    statement = """
        SELECT floor(lat * 4)::INT, (floor(lon * 4)::INT + 720) % 1440 - 720, count(*) FROM steps
        WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0, 0) GROUP BY ALL
    """
    assert_rows_equal(
        [(row.cell_y, row.cell_x, row.events) for row in rows],
        fetch_rows(folder, statement),
    )
    for cells in _group_into_sets(
        (row.region_id, (row.cell_y, row.cell_x % 1440)) for row in rows
    ).values():
        frontier = [cells.pop()]
        while frontier:
            y, x = frontier.pop()
            neighbours = {
                (y + dy, (x + dx) % 1440) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            frontier += cells & neighbours
            cells -= neighbours
        assert not cells, "a region is not contiguous"


def spoofed_position_scores(rows, folder):
    event_counts = fetch_rows(folder, "SELECT user_id, count(*) FROM tracks GROUP BY 1")
    assert_rows_equal([row[:2] for row in rows], event_counts)
    assert all(0 <= value <= 1 for row in rows for value in row[2:-2])
    assert all(row.is_suspect == (row.score >= 0.5) for row in rows)


def zone_mart_without_suspects(rows, folder):
    scores = models.spoofed_position_scores(SparkSession.active(), folder)
    suspect_ids = [row.user_id for row in scores.filter("is_suspect").collect()]
    database = connect(folder)
    database.sql(f"""
        CREATE TABLE trusted AS FROM geo_events WHERE list_position(
            {suspect_ids}::BIGINT[], coalesce(event.message_from, event.user, event.reaction_from)
        ) IS NULL;
        CREATE OR REPLACE VIEW geo_events AS FROM trusted
        """)
    assert_rows_equal(
        rows, database.sql(catalog.get_reference_sql(plans.zone_mart)).fetchall()
    )
