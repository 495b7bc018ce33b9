"""Test Timeline against plain Python loops with no slicing, a sliced hot user and event bursts."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roamlens.operators import skew
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.visits import travel
from tests.builders import at, make_df, get_physical_plan
from tests.compare import assert_rows_equal

EVENT_SCHEMA = "user_id bigint, event_ts timestamp_ntz, zone_id bigint, city string"

# (max rows per task, whether hot users are expected, whether event bursts are expected)
PARTITIONING_CASES = {
    "whole": (10**6, False, False),
    "sliced": (300, True, False),
    "floods": (12, True, True),
}


@pytest.fixture(scope="module")
def steps():
    """Generate bursty events with tied timestamps and city runs that span many slices.

    The zone id is a per-user sequence number, so it records the event order.
    """
    rng, rows = random.Random(7), []
    for user, num_events in enumerate([600, 40, 2, 1]):
        seconds, city = 0, "A"
        for seq in range(num_events):
            seconds += rng.choice([0, 0, 20, 100, 900, 90_000])
            city = city if rng.random() < 0.7 else rng.choice("ABC")
            rows.append((user, at(seconds=seconds), seq, city))
    return rows


@pytest.fixture(scope="module", params=PARTITIONING_CASES)
def timeline(request, spark, steps):
    """Build a Timeline from the events in random order, with every third event duplicated."""
    input_rows = steps + steps[::3]
    events_df = make_df(
        spark, random.Random(1).sample(input_rows, len(input_rows)), EVENT_SCHEMA
    )
    max_rows_per_task, *expected = PARTITIONING_CASES[request.param]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_PIECE", max_rows_per_task)
        slicing_plan = SlicingPlan.of(events_df)
    assert [bool(slicing_plan.busy_users), bool(slicing_plan.floods)] == expected
    return Timeline(events_df, slicing_plan, ["zone_id"], distinct=True)


def group_by_user(steps):
    return [list(user_rows) for _, user_rows in groupby(steps, key=lambda row: row[0])]


def test_with_next(timeline, steps):
    result_df = timeline.with_next("zone_id").select(
        "user_id", "zone_id", "next.zone_id"
    )
    expected = [
        (user, seq, seq + 1 if seq + 1 < len(user_rows) else None)
        for user_rows in group_by_user(steps)
        for user, _, seq, _ in user_rows
    ]
    assert_rows_equal(result_df, expected)


def test_running_sum(timeline, steps):
    result_df = timeline.running_sum("total", col("zone_id")).select("zone_id", "total")
    assert_rows_equal(
        result_df, [(row[2], row[2] * (row[2] + 1) // 2) for row in steps]
    )


def test_running_max_supports_as_of_join(timeline, steps):
    seq_in_city_a = when(col("city") == "A", col("zone_id")).otherwise(-1)
    expected = []
    for user_rows in group_by_user(steps):
        running_maxima = accumulate(
            (row[2] if row[3] == "A" else -1 for row in user_rows), max
        )
        expected += [
            (*row, last_seq) for row, last_seq in zip(user_rows, running_maxima)
        ]
    assert_rows_equal(timeline.running_max("last_a", seq_in_city_a), expected)


def test_city_runs_are_merged_across_slices(timeline, steps):
    expected = []
    for user_rows in group_by_user(steps):
        runs = [list(run) for _, run in groupby(user_rows, key=lambda row: row[3])]
        cities = [run[0][3] for run in runs] + [None]
        expected += [
            (
                run[0][0],
                run_number,
                cities[run_number - 1],
                run[0][1],
                run[-1][1],
                len(run),
                cities[run_number],
            )
            for run_number, run in enumerate(runs, start=1)
        ]
    assert_rows_equal(travel.build_city_runs(timeline), expected)


def test_slice_size_is_bounded_under_large_event_burst(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 500)
    seconds_expr = "id * if(id % 3 = 0, 0.01, 60)"
    events_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id % 100 END AS user_id",
        f"TIMESTAMP_NTZ '2022-01-01' + {seconds_expr} * INTERVAL 1 SECOND AS event_ts",
    )
    slicing_plan = SlicingPlan.of(events_df)
    sliced_df = slicing_plan.cut(events_df)
    hot_users_df = sliced_df.filter("_busy").select("user_id", "_flooded").distinct()
    assert_rows_equal(hot_users_df, [(-2, False), (-1, True)])
    slice_counts_df = sliced_df.groupBy("user_id", "_slice").count()
    assert slice_counts_df.agg(F.max("count")).first()[0] <= skew.ROWS_PER_PIECE


def test_slicing_preserves_rows(spark, timeline, steps):
    events_df = make_df(spark, steps * 2, EVENT_SCHEMA)
    assert_rows_equal(
        Timeline(events_df, timeline.slicing, ["zone_id"]).rows(), steps * 2
    )
    assert_rows_equal(timeline.rows(), steps)


def test_deduplication_and_city_runs_share_one_shuffle_without_hot_users(spark, steps):
    timeline = Timeline(
        make_df(spark, steps, EVENT_SCHEMA), SlicingPlan(), ["zone_id"], distinct=True
    )
    assert get_physical_plan(travel.build_city_runs(timeline)).count(" Exchange ") == 1
