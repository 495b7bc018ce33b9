"""Generate a small synthetic snapshot with a high rate of edge cases and data quality issues.

The data is skewed: one account produces a third of the rows, in bursts. Users are located at a
pole and on both sides of the antimeridian, and share exact coordinates and timestamps. Events
include late-arriving, duplicate and corrupt records.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import CITIES, NEWCASTLE, PERTH, SYDNEY, at, day, event, snapshot

DAYS = 110
SKEWED_USER_ID = 77

_TOWNS = [
    SYDNEY,
    SYDNEY,
    PERTH,
    NEWCASTLE,
    (-17.0, 179.999),
    (89.997, 10.0),
    (-36.1, 147.9),
]

DIRTY_CITIES = [
    *CITIES,
    CITIES[0],
    (" 004", "Fiji", " -17.0 ", "+179,9"),
    ("5", 'Pole; "North" ', "90", "-180"),
    ("6", "Newcastle", "-36,1", "147,9"),
    ("0", "Twin", "-31,9522", "115,8589"),
    ("7", "Ölheim", "-20", "130"),
    ("7", "York", "-21", "131"),
    ("8", " ", "-22", "132"),
    ("x9", "Nowhere", "-23", "133"),
    ("10", "Swapped", "147,4", "-43,1"),
    (None, None, None, None),
]

_RAW_IDS = [None, "", " ", "12", " 0012 ", "12.0", "-3", "guest-12", "1\n"]
_RAW_IDS += [str(2**63), str(2**63 - 1)]
_RAW_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2022-03-13 02:30:00",
    " 2022-01-01T00:00:00.123456789+18:00 ",
    "2021-12-31T23:59:59.9-00:30",
    "2022-01-05T10:00:00Z",
    "2022-01-05T10:00:00+18:01",
    "2022-02-30 10:00:00",
    "2022-01-05 24:00:00",
    "2022-01-05 10:00:60",
    "2022-01-05 10:00:00.",
    "2022-01-05 10",
]


def write_dirty_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    localities = [
        (100 - index, None, *(f"{coord:.5f}".replace(".", ",") for coord in point))
        for index, point in enumerate(
            _sample_nearby_point(rng, town, 0.4) for town in _TOWNS * 12
        )
    ]
    localities += [(200, "Twin", *localities[0][2:]), (1, "Twin", *localities[1][2:])]
    localities += [(201, "Broken", "n/a", "1"), (202, "Lost", None, "1")]
    text_events = [
        event(
            "reaction",
            rng.choice(_RAW_IDS),
            rng.choice(_RAW_TIMESTAMPS),
            folder=day(rng.randrange(3)),
            message_ts=rng.choice(_RAW_TIMESTAMPS),
        )
        for _ in range(150)
    ]
    for row in text_events:
        row["event"]["user"] = rng.choice(_RAW_IDS)
    next_cities = [("1", "Port", "-33,87", "151,21"), ("11", "New", "-33,86", "151,2")]
    next_cities += DIRTY_CITIES[1:3]
    return snapshot(
        output_dir,
        _generate_events(rng),
        DIRTY_CITIES,
        next_cities,
        text_events,
        localities,
    )


def _sample_nearby_point(rng: random.Random, centre: tuple, stddev: float) -> tuple:
    lat, lon = (coord + rng.gauss(0, stddev) for coord in centre)
    return lat, (lon + 180) % 360 - 180


def _generate_events(rng: random.Random) -> list[dict]:
    user_ids = [*range(-2, 45), *range(2**53, 2**53 + 20)]
    hotspots = [
        [_sample_nearby_point(rng, town, 0.004) for _ in range(6)] for town in _TOWNS
    ]
    rows = []

    def add_event(user_id: int, event_ts: datetime, town_index: int) -> None:
        point = _sample_nearby_point(
            rng, rng.choice(hotspots[town_index]), rng.choice([0, 0, 0.0007, 0.003])
        )
        event_types = [
            "message",
            "reaction",
            "subscription",
            "registration",
            "login",
            "Message",
            None,
        ]
        event_type = rng.choices(event_types, [45, 25, 14, 4, 8, 2, 2])[0]
        fields = {"message_id": rng.randrange(50)}
        if event_type == "message":
            contacts = (
                user_ids
                if user_id == SKEWED_USER_ID
                else user_ids[user_ids.index(user_id) // 6 * 6 :][:7]
            )
            fields["message_to"] = rng.choice([*contacts, *[None] * 12, SKEWED_USER_ID])
            fields["message"] = rng.choice(["hi", "hi ", "line\nbreak 🙂", "", None])
        if event_type == "subscription":
            fields["subscription_channel"] = rng.choice([None, 1, 1, 1, 2, *range(25)])
        rows.append(event(event_type, user_id, event_ts, point, **fields))

    for user_id in user_ids:
        home_index = rng.randrange(len(_TOWNS))
        activity_rate = rng.choice([0.03, 0.1, 0.2, 0.2, 1])
        for day_offset in range(DAYS):
            if rng.random() < 0.01:
                home_index = rng.randrange(len(_TOWNS))
            for _ in range(3 * (rng.random() < activity_rate)):
                town_index = (
                    home_index if rng.random() < 0.93 else rng.randrange(len(_TOWNS))
                )
                hours = rng.choice([0, 3, 23])
                minutes = rng.randrange(6) * 10
                add_event(
                    user_id, at(day_offset, hours=hours, minutes=minutes), town_index
                )
    for _ in range(len(rows) // 80):
        event_ts, town_index = at(rng.randrange(DAYS), hours=rng.choice([0, 3, 23])), 0
        for _ in range(40):
            event_ts += timedelta(seconds=rng.choice([0, 0.000001, 30, 60, 600]))
            town_index = (
                town_index if rng.random() < 0.7 else rng.randrange(len(_TOWNS))
            )
            add_event(SKEWED_USER_ID, event_ts, town_index)

    for row in rows:
        _maybe_corrupt_row(rng, row)
    rows.append(event("reaction", 999, None, SYDNEY))
    duplicates = [
        {
            **row,
            "folder_date": row["folder_date"]
            + timedelta(rng.choice([0, 0, 1, 3, 4, 50])),
        }
        for row in rng.choices(rows, k=len(rows) // 8)
    ]
    missing_days = day(30), day(DAYS - 2)
    delivered_rows = [
        row for row in rows + duplicates if row["folder_date"] not in missing_days
    ]
    rng.shuffle(delivered_rows)
    return [
        {**row, "folder_date": min(row["folder_date"], day(DAYS - 1))}
        for row in delivered_rows
    ]


def _maybe_corrupt_row(rng: random.Random, row: dict) -> None:
    fields = row["event"]
    partition_date = row["folder_date"]
    midnight = datetime.combine(partition_date, datetime.min.time())
    clock_skewed_ts = midnight + timedelta(rng.choice([2, -365]))
    corruptions = [
        {"lat": None},
        {"lat": None, "lon": None},
        {"lon": math.nan},
        {"lat": -math.inf},
        {"lat": 0.0, "lon": 0.0},
        {"lat": row["lon"], "lon": row["lat"]},
        {"lon": row["lon"] + 360.001},
        {"event": None},
        {"event": {}},
        {"event": {**fields, "user": 3}},
        {"event": {**fields, "message_from": None}},
        {"event": {**fields, "datetime": None, "message_ts": None}},
        {"event": {**fields, "datetime": clock_skewed_ts}},
        {
            "event": {
                **fields,
                "datetime": datetime(1969, 12, 31, 23, 55 + rng.randrange(5)),
            }
        },
        *(
            {"folder_date": partition_date + timedelta(delay_days)}
            for delay_days in (1, 2, 3, 4, 20, 90)
        ),
    ]
    if rng.random() < 0.14:
        row.update(rng.choice(corruptions))
