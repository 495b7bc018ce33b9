"""Test the business rules of the three marts on small, hand-verifiable datasets."""

from datetime import date, datetime

import pytest

from roamlens.events.time_zones import with_time_zone, zones_with_clocks
from roamlens.plans import marts
from tests.builders import (
    CITIES,
    NEWCASTLE,
    PERTH,
    SYDNEY,
    at,
    make_partitioned_table,
    event,
    make_events_df,
    get_physical_plan,
    make_time_zones_df,
    make_zones_df,
    make_zones,
)
from tests.compare import assert_rows_equal

CITY_COORDINATES = {"S": SYDNEY, "P": PERTH, "N": NEWCASTLE}
CITY_NAMES = {"S": "Sydney", "P": "Perth", "N": "Newcastle"}

# (history, expected home, expected trips). A history has one word per day and one letter per event.
LOCATION_HISTORY_CASES = {
    "a streak of exactly three days": ("S S S P", "S", "P"),
    "a streak one day short": ("S S P", None, "SP"),
    "a silent day breaks a streak": ("S S - S S", None, "S"),
    "another city on the same day does not": ("S PS S", "S", "P"),
    "the later streak wins over the longer": ("S S S S S P P P", "P", "S"),
    "streaks that end on one day go by the hour": ("PS PS SP", "P", "SS"),
    "a city visited twice around home counts twice": ("P S S S P", "S", "PP"),
    "never away": ("S S S", "S", ""),
}


@pytest.fixture(scope="module")
def clocks(spark):
    """Return zones enriched with time zones, keyed by the strict flag."""
    zones_df = make_zones_df(spark)
    time_zones_df = make_time_zones_df(spark)
    return {
        strict: zones_with_clocks(zones_df, time_zones_df, strict)
        for strict in (False, True)
    }


@pytest.fixture(scope="module")
def users(spark, clocks):
    rows = [
        event("reaction", user, at(days, hours=hour), CITY_COORDINATES[city_code])
        for user, (history, _, _) in enumerate(LOCATION_HISTORY_CASES.values())
        for days, city_codes in enumerate(history.split())
        for hour, city_code in enumerate(city_codes.strip("-"))
    ]
    rows += [
        event("message", 100, None, PERTH),
        event("message", 101, None, PERTH),
        event("message", 101, at(0), NEWCASTLE),
        *(event("message", 102, at(0), place) for place in (PERTH, SYDNEY)),
        event("login", 103, at(0), SYDNEY),
        event("message", 104, at(0)),
    ]
    events_df = make_events_df(spark, rows[::-1] * 2)
    return {
        strict: {
            row.user_id: row for row in marts.user_mart(events_df, zones, 3).collect()
        }
        for strict, zones in clocks.items()
    }


@pytest.mark.parametrize("user, case", list(enumerate(LOCATION_HISTORY_CASES)))
def test_user_mart_derives_home_city_and_trips(users, user, case):
    history, home, trips = LOCATION_HISTORY_CASES[case]
    cities = [CITY_NAMES[city_code] for city_code in trips]
    expected = (
        CITY_NAMES[history[-1]],
        CITY_NAMES.get(home),
        len(cities) or None,
        cities or None,
    )
    assert users[False][user][1:5] == expected


def test_null_timestamp_event_is_used_only_as_fallback(users):
    assert users[False][100][1:] == ("Perth", None, None, None, None)
    assert users[False][101][1:5] == ("Newcastle", None, 1, ["Newcastle"])


def test_timestamp_ties_are_broken_by_zone(users):
    assert users[False][102][1:] == ("Perth", None, 2, ["Sydney", "Perth"], at(hours=8))


def test_user_mart_excludes_other_event_types_and_null_coordinates(users):
    assert not {103, 104} & users[False].keys()


def test_city_without_time_zone_uses_fallback_or_is_dropped_in_strict_mode(users):
    assert users[False][101].local_time == at(hours=11)
    assert users[False].keys() - users[True].keys() == {101}


def test_time_zone_lookup_matches_city_names_verbatim(spark):
    names = ["York", "perth", "Broken Hill", "Australia"]
    cities = [(str(n), name, "0", str(n * n)) for n, name in enumerate(names)]
    zones_df = make_zones_df(spark, cities)
    result_df = with_time_zone(zones_df, make_time_zones_df(spark))
    expected = [("America/New_York", 0)] * 3 + [("Australia/Broken_Hill", 3)]
    assert_rows_equal(result_df.select("tz_name", "source_zone_id"), expected)
    unmatched_df = with_time_zone(zones_df, make_time_zones_df(spark, ["Asia/Tokyo"]))
    assert_rows_equal(
        unmatched_df.select("tz_name", "source_zone_id"),
        [("Australia/Canberra", None)] * 4,
    )
    multiword_df = with_time_zone(
        zones_df, make_time_zones_df(spark), match_spaces=True
    ).filter("zone_id = 2")
    assert_rows_equal(
        multiword_df.select("tz_name", "source_zone_id"), [("Australia/Broken_Hill", 2)]
    )


def test_zone_mart(spark):
    new_year = datetime(2022, 1, 1)
    rows = [
        event("message", 1, datetime(2021, 12, 31), SYDNEY),
        event("message", 1, new_year, SYDNEY, message="hi"),
        event("message", 1, new_year, SYDNEY, message="hi", folder=date(2022, 1, 9)),
        event("message", 1, new_year, SYDNEY, message="hi "),
        event("registration", None, datetime(2022, 1, 3), SYDNEY),
        event("registration", 2, datetime(2021, 1, 4), SYDNEY),
        event("reaction", 1, new_year, (0.0, 0.0)),
        event("reaction", 1, None, SYDNEY),
    ]
    same_name_city = ("9", "Sydney", "0", "0")
    expected = [
        (12, 52, 1, 1, None, None, None, 1, None, None, None),
        (1, 52, 1, 2, None, None, None, 2, None, None, 2),
        (1, 1, 1, None, None, None, 2, 2, None, None, 2),
        (1, 52, 9, None, 1, None, None, None, 1, None, None),
    ]
    zones = make_zones(spark, [*CITIES, same_name_city])
    assert_rows_equal(marts.zone_mart(make_events_df(spark, rows), zones), expected)
    by_year_df = marts.zone_mart(
        make_events_df(spark, rows), zones, by_year=True
    ).filter("week = 1")
    expected_by_year = [(2021, None, 1), (2022, 2, 1)]
    assert_rows_equal(
        by_year_df.select("year", "month_message", "month_user"), expected_by_year
    )


@pytest.mark.parametrize("strict", [False, True])
def test_pair_mart(spark, clocks, strict):
    def make_subscription(user, channel, km_north=0.0, place=SYDNEY, days=0):
        position = (place[0] + km_north / 111.19493, place[1])
        return event(
            "subscription", user, at(days), position, subscription_channel=channel
        )

    rows = [
        *(
            make_subscription(9, 1),
            make_subscription(10, 1, 0.999),
            make_subscription(11, 1, -1.001),
        ),
        *(
            make_subscription(20, 2),
            make_subscription(21, 2),
            event("message", 21, None, message_to=20),
        ),
        *(
            make_subscription(30, 3),
            make_subscription(31, 3),
            event("login", 31, at(1), PERTH),
        ),
        *(
            make_subscription(40, 4),
            make_subscription(41, 4),
            event("message", 41, at(1), PERTH, message_to=41),
        ),
        *(make_subscription(50, None), make_subscription(51, None)),
        *(
            make_subscription(60, 6, place=NEWCASTLE),
            make_subscription(61, 6, place=NEWCASTLE),
        ),
        *(
            make_subscription(70, 7, place=PERTH),
            make_subscription(71, 7, place=PERTH),
            make_subscription(71, 7),
        ),
    ]
    sydney_pairs = [(9, 10, 1, 11), (40, 41, 1, 11)]
    pairs = sydney_pairs + [(70, 71, 2, 8) if strict else (60, 61, 3, 11)]
    expected = [
        (a, b, at(2).date(), zone, at(2, hours=hour)) for a, b, zone, hour in pairs
    ]
    assert_rows_equal(
        marts.pair_mart(make_events_df(spark, rows), clocks[strict], at(2), strict),
        expected,
    )


def test_user_mart_scans_and_shuffles_once_and_prunes_message_text(
    spark, clocks, tmp_path
):
    rows = [event("message", 1, at(days), SYDNEY, message="hi") for days in range(3)]
    mart_df = marts.user_mart(
        make_partitioned_table(spark, tmp_path, rows).read(), clocks[False]
    )
    mart_df.collect()
    plan = get_physical_plan(mart_df)
    assert plan.count("FileScan") == 1 and plan.count(" Exchange ") == 1
    assert "message_ts:" in plan and "message:" not in plan and "Python" not in plan
