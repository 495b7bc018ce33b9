"""End-to-end tests for each CLI command, from argument parsing to written output."""

import pytest

from roamlens import cli
from tests.builders import (
    CITIES,
    PERTH,
    SYDNEY,
    at,
    make_city_file,
    day,
    make_partitioned_table,
    event,
    snapshot,
)
from tests.compare import assert_rows_equal

EVENTS = [
    event("message", 1, at(0), SYDNEY),
    event("message", 1, at(0), SYDNEY, folder=day(1)),
    event("reaction", 1, at(1), PERTH),
    event("login", 2, at(1), PERTH),
]

# CLI arguments -> (table path relative to the output directory, column, expected values).
COMMANDS = {
    "intake validate {paths}": ("quarantine", "event_type", ["login"]),
    "intake deduplicate {paths}": ("", "deliveries", [2, 1, 1]),
    "rezone {paths} {cities} --new-cities {perth_only}": (
        "",
        "city",
        ["Perth", "Perth"],
    ),
    "backfill 2021-12-20 2021-12-21 1 1 {paths} {cities}": (
        "",
        "act_city",
        ["Sydney", "Perth"],
    ),
    "update zone 2021-12-21 {paths} {cities} --first-load": (
        "mart",
        "week_message",
        [1, None],
    ),
    "update user 2021-12-21 {paths}/state {cities} --first-load --publish {output}/users": (
        "users",
        "travel_count",
        [2],
    ),
    "nightly 2021-12-21 {paths} {cities} --home-days 1": (
        "user_mart",
        "home_city",
        ["Perth"],
    ),
    "erase 2021-12-21 {paths}": ("report", "row_count", [1, 3]),
    "stream located-events {paths} {cities}": ("events", "city", ["Sydney", "Perth"]),
    "report daily_visits {snapshot} {output}": ("daily_visits", "events", [1, 1]),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    return {
        "events": make_partitioned_table(spark, input_dir / "events", EVENTS).path,
        "cities": f"--cities {make_city_file(input_dir / 'geo.csv')}",
        "perth_only": make_city_file(input_dir / "next.csv", CITIES[1:2]),
        "snapshot": snapshot(input_dir / "snapshot", EVENTS),
    }


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_expected_output(spark, inputs, tmp_path, command):
    output_dir = tmp_path / "output"
    arguments = command.format(
        paths=f"{inputs['events']} {output_dir}", output=output_dir, **inputs
    )
    cli.parse(arguments.split())(spark)
    table, column, expected = COMMANDS[command]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / table)).select(column), zip(expected)
    )
