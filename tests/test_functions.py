"""Tests for column expressions. All malformed input strings are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from roamlens.functions import arrays, geo, parsing, times
from tests.builders import PERTH, SYDNEY, make_df

HALF_CIRCUMFERENCE_KM = math.pi * geo.EARTH_RADIUS_KM


def evaluate(spark, schema, cases, expression):
    """Evaluate a column expression for each row tuple or scalar in `cases`."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def test_distance_km(spark):
    cases = {
        (*SYDNEY, *SYDNEY): 0,
        (*SYDNEY, *PERTH): 3290.7,
        (*PERTH, *SYDNEY): 3290.7,
        (0.0, 179.5, 0.0, -179.5): 111.2,
        (90.0, 0.0, 90.0, 120.0): 0,
        (12.3456789, 20.0, -12.3456789, -160.0): HALF_CIRCUMFERENCE_KM,
        (100.0, 0.0, 80.0, 180.0): 0,
        (None, 1.0, 1.0, 1.0): None,
    }
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, schema, cases, geo.distance_km(*"abcd"))
    assert actual == pytest.approx(list(cases.values()), abs=0.1)


def test_has_position_requires_finite_coordinates(spark):
    cases = [(0.0, 0.0), (500.0, 1.0), (math.nan, 1.0), (1.0, -math.inf), (1.0, None)]
    actual = evaluate(spark, "lat double, lon double", cases, geo.has_position())
    assert list(map(bool, actual)) == [True, True, False, False, False]


def test_mean_position_handles_antimeridian_and_is_null_for_antipodal_points(spark):
    rows = [(1, 0.0, 179.0), (1, 0.0, -177.0), (2, 0.0, 0.0), (2, 0.0, 180.0)]
    points_df = make_df(spark, rows, "key int, lat double, lon double")
    centroids = dict(points_df.groupBy("key").agg(geo.mean_position()).collect())
    assert centroids == {1: pytest.approx((0, -179)), 2: None}


def test_parse_id(spark):
    valid = {" 0012 ": 12, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), "12.0", "-3", "+3", "guest-12", "1\n", "\t1", "١٢", "", None]
    actual = evaluate(
        spark, "text string", [*valid, *invalid], parsing.parse_id("text")
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_degrees(spark):
    valid = {"-33,865": -33.865, " +90.0 ": 90.0, "7": 7.0}
    invalid = ["90,0001", "1e1", ".5", "5.", "NaN", "1,2,3", None]
    actual = evaluate(
        spark, "text string", [*valid, *invalid], parsing.parse_degrees("text", 90)
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_utc_time(spark):
    valid = {
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        " 2022-01-01T00:00:00.123456789+18:00 ": datetime(
            2021, 12, 31, 6, 0, 0, 123456
        ),
        "2021-12-31T23:59:59.9-00:30": datetime(2022, 1, 1, 0, 29, 59, 900000),
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10),
    }
    invalid = [
        "2022-02-29 10:00:00",
        "2022-01-05 24:00:00",
        "2022-01-05 10:00:60",
        "2022-01-05T10:00:00+18:01",
        "2022-01-05 10:00",
        "unknown",
    ]
    actual = evaluate(
        spark, "text string", [*valid, *invalid], parsing.parse_utc_time("text")
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_local_time_repeats_an_hour_when_dst_ends(spark):
    cases = [datetime(2022, 4, 2, 15, 30), datetime(2022, 4, 2, 16, 30)]
    local_time = times.utc_to_local_time("ts", lit("Australia/Sydney"))
    assert (
        evaluate(spark, "ts timestamp_ntz", cases, local_time)
        == [datetime(2022, 4, 3, 2, 30)] * 2
    )


def test_time_slots_align_to_midnight_before_unix_epoch(spark):
    midnight = datetime(1969, 12, 31)
    microsecond = timedelta(microseconds=1)
    cases = [
        midnight - microsecond,
        midnight,
        midnight + timedelta(minutes=15) - microsecond,
    ]
    slot = times.time_slot("ts", timedelta(minutes=15))
    previous_slot, slot_at_start, slot_at_end = evaluate(
        spark, "ts timestamp_ntz", cases, slot
    )
    assert previous_slot + 1 == slot_at_start == slot_at_end


def test_date_range_lists_mondays_of_overlapping_weeks(spark):
    weeks_df = spark.range(1).select(
        times.DateRange.ending(date(2022, 1, 3), 2).each_week()
    )
    assert [row[0] for row in weeks_df.collect()] == [
        date(2021, 12, 27),
        date(2022, 1, 3),
    ]


def test_collapse_consecutive_duplicates_and_array_median(spark):
    cases = [[1, 1, 2, 1, 1], [9], [4, 1, 3, 2]]
    collapsed = evaluate(
        spark, "a array<int>", cases, arrays.collapse_consecutive_duplicates("a")
    )
    assert collapsed == [[1, 2, 1], [9], [4, 1, 3, 2]]
    assert evaluate(spark, "a array<int>", cases, arrays.array_median("a")) == [
        1,
        9,
        2.5,
    ]
