"""Tests for data ingestion and validation. All invalid rows and names are synthetic."""

import logging
import math

import pytest
from pyspark.sql.functions import spark_partition_id

from roamlens.events import facts, quality, swaps
from roamlens.events.locate import located_events
from roamlens.functions.times import DateRange
from roamlens.operators import skew
from roamlens.sources import directory, schemas
from roamlens.sources.day_folders import needs_repartition
from roamlens.sources.files import InputError
from tests.builders import (
    SYDNEY,
    at,
    day,
    make_partitioned_table,
    event,
    make_events_df,
    make_df,
    get_physical_plan,
    make_zones,
)
from tests.compare import assert_rows_equal


def test_city_file_round_trips_edge_case_names(spark, tmp_path):
    names = [
        "a;b",
        'say "hi"',
        " padded ",
        "Ölheim",
        "two\nlines",
        "back\\slash",
        "#1",
        "x" * 200,
    ]
    cities = [(str(n), name, "1,5", "-2") for n, name in enumerate(names)]
    path = str(tmp_path / directory.CITY_FILE)
    directory.write_city_file(make_df(spark, cities, schemas.CITIES), path)
    expected = [(n, name, 1.5, -2.0) for n, name in enumerate(names)]
    assert_rows_equal(directory.load_zones(spark, path), expected)


def test_load_zones_drops_invalid_and_duplicate_rows(spark, tmp_path, caplog):
    lines = ["007;B;1;2", "7;A;90;-180", "8; ;1;2", "9;C;91;2", "x;D;1;2", "10;E"]
    path = tmp_path / directory.CITY_FILE
    path.write_text("\r\n".join(["id;city;lat;lng", *lines]))
    with caplog.at_level(logging.WARNING):
        assert_rows_equal(
            directory.load_zones(spark, str(path)), [(7, "A", 90.0, -180.0)]
        )
    assert "4 rows rejected" in caplog.text


def test_city_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / directory.CITY_FILE
    path.write_text("\ufefflng;note;City; lat;id\n151,2;checked;Sydney;-33,9;1")
    assert_rows_equal(
        directory.load_zones(spark, str(path)), [(1, "Sydney", -33.9, 151.2)]
    )


@pytest.mark.parametrize("header", ["id;city;lng", "id;city;lat;lat;lng", ""])
def test_rejects_city_file_with_missing_or_duplicate_columns(spark, tmp_path, header):
    (path := tmp_path / directory.CITY_FILE).write_text(header)
    with pytest.raises(InputError, match="lat"):
        directory.load_zones(spark, str(path))


def test_read_prunes_partitions_outside_date_range(spark, tmp_path):
    source = make_partitioned_table(
        spark, tmp_path, [event("message", 1, at(n), SYDNEY) for n in (0, 1, 3)]
    )
    for file in (tmp_path / f"date={day(0)}").glob("*.parquet"):
        file.write_text("not Parquet")
    date_range = DateRange.ending(day(3), 3)
    report_df = quality.build_delivery_report(source.read(date_range), date_range)
    expected = [(day(1), False, 1), (day(2), True, 0), (day(3), False, 1)]
    assert_rows_equal(report_df.select("folder_date", "missing", "row_count"), expected)
    assert source.missing_days(date_range) == [day(2)]


def test_deduplication_compares_full_payload_and_ignores_partition_date(spark):
    blank_event = event("message", None, None, (math.nan, None))
    distinct_rows = [
        blank_event,
        {**blank_event, "event": None},
        {**blank_event, "event": {"message_to": 1}},
        {**blank_event, "event": {"message_id": 1}},
        {**blank_event, "event": {"message": ""}},
        {**blank_event, "event": {"reaction_type": ""}},
        *(
            {**blank_event, "event": {"message": "x" * 40_000 + suffix}}
            for suffix in "ab"
        ),
    ]
    duplicated_rows = [
        {**row, "folder_date": day(n)} for row in distinct_rows for n in (2, 1)
    ]
    events_df = make_events_df(spark, duplicated_rows)
    assert facts.deduplicate_core_events(events_df).count() == len(distinct_rows)
    partition_dates_df = quality.get_first_deliveries(events_df).select("folder_date")
    assert_rows_equal(partition_dates_df, [(day(1),)] * len(distinct_rows))


def test_deduplication_skips_map_side_aggregation_and_bounds_partition_size(
    spark, monkeypatch
):
    events_df = make_events_df(
        spark, [event("message", n, at(0), SYDNEY) for n in range(2_000)]
    )
    map_side_plan = get_physical_plan(
        quality.get_first_deliveries(events_df)
    ).rpartition("Exchange")[2]
    assert "Aggregate" not in map_side_plan

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    partition_ids_df = quality.get_first_deliveries(events_df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 100


def test_duplicate_counts_are_correct_for_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    rows = [
        event("message", copies, at(0), ((0.0, -0.0)[n % 2], math.nan), day(n))
        for copies in (1, 2, 100)
        for n in range(copies)
    ]
    deduplicated_df = quality.get_first_deliveries(make_events_df(spark, rows))
    actual_df = deduplicated_df.select(
        "event.message_from", "deliveries", "folder_date", "last_folder"
    )
    assert_rows_equal(
        actual_df, [(copies, copies, day(0), day(copies - 1)) for copies in (1, 2, 100)]
    )


def test_every_row_is_accepted_or_quarantined_with_validation_errors(spark):
    invalid_rows_by_errors = {
        ("other_type",): event("message ", 1, at(0), SYDNEY),
        ("no_position",): event("message", 1, at(0), (math.inf, 1.0)),
        ("bad_position",): event("message", 1, at(0), (0.0, 0.0)),
        ("future_time",): event("message", 1, at(1), SYDNEY, folder=day(0)),
        ("other_type", "no_position", "no_actor", "no_time"): event(None, None, None),
    }
    late_event = event("message", 1, at(0), (0.0, 5.0), folder=day(9))
    events_df = make_events_df(spark, [*invalid_rows_by_errors.values(), late_event])
    assert {
        tuple(row.faults) for row in quality.quarantined(events_df).collect()
    } == invalid_rows_by_errors.keys()
    assert_rows_equal(quality.accepted(events_df), make_events_df(spark, [late_event]))


def test_repairs_coordinates_only_when_swap_is_plausible(spark):
    cities = [("1", "Sydney", "-33,865", "151,2094"), ("2", "Inland", "10", "50")]
    points = [SYDNEY, SYDNEY[::-1], (50.0, 10.0), (0.0, 0.0), (150.0, 10.0)]
    events_df = make_events_df(
        spark, [event("reaction", n, at(0), p) for n, p in enumerate(points)]
    )
    zones = make_zones(spark, cities)
    repaired_df = swaps.repair_swapped_coordinates(
        located_events(events_df, zones), zones
    )
    expected = [
        (1, *SYDNEY, "Sydney"),
        (2, 10.0, 50.0, "Inland"),
        (4, 10.0, 150.0, "Sydney"),
    ]
    assert_rows_equal(repaired_df.select("user_id", "lat", "lon", "city"), expected)


def test_repartition_is_needed_only_when_dates_are_spread_across_partitions(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 8
    df = spark.range(0, 100 * num_partitions, numPartitions=num_partitions)
    assert needs_repartition(
        df.selectExpr("date_from_unix_date(int(id % 50)) AS folder_date")
    )
    assert not needs_repartition(
        df.selectExpr("date_from_unix_date(int(id / 30)) AS folder_date")
    )
