"""Test model quality: holdout accuracy and detection of known patterns in synthetic data."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lit,
    sort_array,
    weekday,
    when,
)

from roamlens.events.facts import event_time
from roamlens.functions.times import DateRange, day_of
from roamlens.mobility.tracks import build_tracks
from roamlens.models import forecast, queries, regions, reviews, spoofing
from roamlens.operators import skew
from roamlens.session import run_concurrently
from roamlens.sources.snapshot import Snapshot
from tests import brute_force
from tests.builders import (
    PERTH,
    SYDNEY,
    at,
    day,
    event,
    make_events_df,
    get_physical_plan,
    make_zones,
)
from tests.compare import assert_rows_equal


@pytest.mark.slow
def test_friend_link_model_meets_auc_threshold(spark, data_dir):
    rows = queries.friend_link_model(spark, f"{data_dir}/sf0.1").collect()
    assert sum(row.connected for row in rows) >= 50
    assert brute_force.area_under_roc(rows) >= 0.6


@pytest.mark.slow
def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    dataset_path = f"{data_dir}/sf0.1"
    hits = queries.channel_recommendations(spark, dataset_path).filter("hit").count()
    assert hits > 1.5 * brute_force.count_popularity_hits(dataset_path)


@pytest.mark.slow
def test_review_model_outperforms_rule_baseline_on_holdout(spark, data_dir):
    scores_df = queries.account_review_scores(spark, f"{data_dir}/sf0.1")
    rows = scores_df.filter("held_out and is_automated is not null").collect()
    model_accuracy, rule_accuracy = (
        sum((row[score_col] >= 0.5) == row.is_automated for row in rows) / len(rows)
        for score_col in ("score", "rule_score")
    )
    assert model_accuracy > max(rule_accuracy, 0.85)


def test_forecast_preserves_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    is_weekend = weekday("report_day") >= 5
    event_count = (
        when(col("report_day") > day(55), 0)
        .when(col("report_day") == day(50), 90_000)
        .otherwise(when(is_weekend, 2_000).otherwise(1_000))
    )
    date_col = DateRange(day(0), day(62)).each_day()
    days_df = spark.range(1).select("id", date_col).toDF("zone_id", "report_day")
    forecast_df = forecast.forecast(
        days_df.withColumn("events", event_count), day(55)
    ).orderBy("report_day")
    expected = [1_000] * 5 + [2_000] * 2
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        expected, rel=0.02
    )


def test_forecast_tracks_exponential_growth(spark):
    days_df = spark.range(1).select("id", DateRange(day(0), day(62)).each_day())
    days_df = days_df.toDF("zone_id", "report_day")
    event_count = F.round(
        1_000 * F.pow(lit(1.3), datediff("report_day", lit(day(0))) / 7)
    )
    rows = forecast.forecast(
        days_df.withColumn("events", event_count), day(55)
    ).collect()
    assert sum(r.forecast for r in rows) == pytest.approx(
        sum(r.actual for r in rows), rel=0.05
    )


@pytest.mark.slow
def test_holdout_partitions_do_not_leak_into_training(spark, data_dir, tmp_path):
    snapshot = Snapshot(spark, f"{data_dir}/sf0.01")
    cutoff = snapshot.period.before_end(queries.HOLDOUT_DAYS)
    # Add synthetic copies of the holdout rows with different users, channels and coordinates.
    modified_event = col("event").withField("subscription_channel", lit(1).cast("long"))
    for field in ("message_from", "message_to", "user", "reaction_from"):
        modified_event = modified_event.withField(
            field, -col(f"event.{field}") % 40 - 1
        )
    holdout_df = snapshot.events.filter(
        (col("folder_date") > cutoff) & (day_of(event_time()) > cutoff)
    )
    synthetic_df = holdout_df.withColumns(
        {"event": modified_event, "lat": lit(-32.0), "lon": F.round("lon", -1)}
    )
    snapshot.events.union(synthetic_df).write.parquet(f"{tmp_path}/geo_events.parquet")
    snapshot.cities.write.parquet(f"{tmp_path}/geo_cities.parquet")

    def assert_no_leakage(model):
        baseline, actual = (
            model(spark, path).collect() for path in (snapshot.folder, str(tmp_path))
        )
        assert baseline
        assert_rows_equal([row for row in actual if row[0] >= 0], baseline)

    models = (
        queries.next_city_model,
        queries.friend_link_model,
        queries.channel_recommendations,
    )
    run_concurrently(spark, *(partial(assert_no_leakage, model) for model in models))


def test_spoofing_scores_flag_synthetic_bots_but_not_normal_users(spark):
    rng = random.Random(3)

    def add_jitter(place, degrees=0.01):
        return tuple(angle + rng.gauss(0, degrees) for angle in place)

    def sample_waking_time(days=30):
        return at(rng.randrange(days), hours=rng.uniform(0, 14))

    profiles = {
        None: (
            100,
            lambda n: (sample_waking_time(), add_jitter(SYDNEY) if n else (0.0, 0.0)),
        ),
        "jumping": (100, lambda n: (sample_waking_time(3), add_jitter(SYDNEY, 4))),
        "frozen": (200, lambda n: (sample_waking_time(), SYDNEY)),
        "nowhere": (100, lambda n: (sample_waking_time(), add_jitter((40.0, -30.0)))),
        "clockwork": (200, lambda n: (at(hours=n), add_jitter(SYDNEY))),
        "tireless": (1_000, lambda n: (sample_waking_time(3), add_jitter(SYDNEY))),
    }
    rows = [
        event("reaction", user, *generate_point(n))
        for user, (count, generate_point) in enumerate(profiles.values())
        for n in range(count)
    ]
    events_df = make_events_df(spark, rows)
    scores_df = spoofing.compute_spoofing_scores(
        build_tracks(events_df), make_zones(spark)
    )
    predictions = [
        (row.is_suspect, row.main_reason)
        for row in scores_df.orderBy("user_id").collect()
    ]
    assert predictions == [(reason is not None, reason) for reason in profiles]
    assert spoofing.exclude_suspects(events_df, scores_df).count() == 100


def test_regions_cluster_by_movement_rather_than_distance(spark):
    """Split four cells spanning the antimeridian into two regions that only one user moves between."""
    cells = [(-17.1, lon) for lon in (179.6, 179.9, -179.9, -179.6)]
    routes = [cells[:2]] * 10 + [cells[2:]] * 10 + [cells[1:3]]
    rows = [
        event("reaction", user, at(hours=hour), place)
        for user, route in enumerate(routes)
        for hour, place in enumerate(route)
    ]
    regions_df = regions.build_regions(make_events_df(spark, rows), make_zones(spark))
    region_cells = (
        regions_df.groupBy("region_id")
        .agg(sort_array(collect_list("cell_x")))
        .collect()
    )
    assert sorted(row[1] for row in region_cells) == [[-720, -719], [718, 719]]


def test_cell_without_residents_is_assigned_to_nearest_region(spark):
    suburb, roadside = ((PERTH[0], PERTH[1] + degrees) for degrees in (0.25, 3))
    routes = [[SYDNEY, SYDNEY, roadside, suburb], [PERTH] * 3]
    rows = [
        event("reaction", user, at(hours=hour), place)
        for user, route in enumerate(routes)
        for hour, place in enumerate(route)
    ]
    regions_df = regions.build_regions(make_events_df(spark, rows), make_zones(spark))
    expected = [
        ("Sydney", 2, True),
        ("Perth", 3, True),
        ("Perth", 1, True),
        ("Perth", 1, False),
    ]
    assert_rows_equal(
        regions_df.selectExpr("region_name", "events", "region_id = main_region_id"),
        expected,
    )


def test_place_features_capture_repeat_visits_and_colocation(spark):
    returning_user_rows = [(1, at(days), *PERTH) for days in (0, 1)]
    colocated_rows = [(user, at(0), *SYDNEY) for user in (2, 3, 4)]
    schema = "user_id bigint, event_ts timestamp_ntz, lat double, lon double"
    features = dict(
        reviews.build_place_features(
            spark.createDataFrame(returning_user_rows + colocated_rows, schema)
        ).collect()
    )
    assert features[1][:5] == [1, 0, 0, 0, 0]
    assert features[2] == [0, 1, 1, 1, 1] * len(reviews.PLACE_RESOLUTIONS)


def test_place_features_avoid_materialization_and_joins(spark, written):
    points = [
        (1, at(0), *PERTH),
        (1, at(1), *PERTH),
        (1, at(2), *SYDNEY),
        (2, at(2), *SYDNEY),
    ]
    schema = "user_id bigint, event_ts timestamp_ntz, lat double, lon double"
    features_df = reviews.build_place_features(spark.createDataFrame(points, schema))
    actual = {user: shares[:5] for user, shares in features_df.collect()}
    assert actual == {1: [2 / 3, 1 / 3, 1 / 2, 0, 1 / 2], 2: [0, 1, 1, 0, 1]}
    assert not written and "Join" not in get_physical_plan(features_df)


def test_place_features_are_unchanged_when_hot_user_track_is_sliced(spark, monkeypatch):
    rows = [
        event("reaction", 1, at(hours=n / 2), (SYDNEY, PERTH)[n % 2]) for n in range(90)
    ]
    rows += [event("reaction", user, at(0), SYDNEY) for user in (1, 2, 3)]
    events_df = make_events_df(spark, rows)
    expected = dict(
        reviews.build_place_features(build_tracks(events_df).rows()).collect()
    )
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    sliced_tracks = build_tracks(events_df).in_small_tasks()
    assert sliced_tracks.slicing
    assert dict(reviews.build_place_features(sliced_tracks).collect()) == expected
