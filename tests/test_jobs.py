"""Tests for scheduled jobs: argument validation, idempotent reruns and failure recovery."""

import re

import pytest
from pyspark.sql.functions import lit

from roamlens import cli
from roamlens.events.locate import located_events
from roamlens.events.time_zones import zones_with_clocks
from roamlens.functions.times import DateRange
from roamlens.plans import backfill, incremental, marts, nightly
from roamlens.plans.erasure import ErasureJob
from roamlens.session import session_settings
from roamlens.sources import files, state_table
from roamlens.sources.batch_folders import BatchPartitionedTable
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.state_table import StateTable
from tests.builders import (
    PERTH,
    SYDNEY,
    at,
    make_city_file,
    day,
    make_partitioned_table,
    event,
    make_events_df,
    make_df,
    get_physical_plan,
    make_time_zones_df,
    make_zones_df,
    make_zones,
)
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def zones(spark):
    return zones_with_clocks(make_zones_df(spark), make_time_zones_df(spark))


@pytest.mark.parametrize(
    "arguments",
    [
        "marts 2022-02-30 3 3 in out",
        "marts 20220105 3 3 in out",
        "marts 2022-01-05 0 0 in out",
        "marts 2022-01-05 3 0 in out",
        "marts 2022-01-05 2 3 in out",
        "marts 2022-01-05 three 3 in out",
        "backfill 2022-01-05 2022-01-04 3 3 in out --cities geo.csv",
        "update zone 2022-01-05 in out",
        "intake deduplicate in in/",
        "report no_such_query in out",
    ],
)
def test_rejects_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.parse(arguments.split())
    assert "usage" in capsys.readouterr().err


def test_run_overwrites_previous_and_partial_output(spark, tmp_path, capsys):
    rows = [
        event("subscription", u, at(40), SYDNEY, subscription_channel=1) for u in (1, 2)
    ]
    rows += [event("reaction", 3, at(n), PERTH) for n in (0, 1, 2)]
    source = make_partitioned_table(spark, tmp_path / "events", rows)
    output_dir = tmp_path / "marts"
    output_dir.mkdir()
    make_city_file(output_dir / "geo.csv")

    def run_marts(end_date):
        return cli.parse(
            ["marts", str(end_date), "3", "3", source.path, str(output_dir)]
        )(spark)

    assert_rows_equal(
        run_marts(day(41)), [("user", 2, 1, 2), ("zone", 1, 1, 2), ("pair", 1, 1, 2)]
    )
    assert "travel_array" in capsys.readouterr().out
    uncommitted_dir = (
        output_dir / "user_mart" / "_temporary" / "0" / "task_0_0000_m_000000"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("made-up half of a file")

    assert_rows_equal(
        run_marts(day(2)), [("user", 1, 1, 0), ("zone", 1, 1, 3), ("pair", 0, 0, 0)]
    )
    partition_dirs = [
        path.relative_to(output_dir) for path in output_dir.glob("zone_mart/month=*/*")
    ]
    assert list(map(str, partition_dirs)) == ["zone_mart/month=12/week=51"]
    assert not uncommitted_dir.exists() and (output_dir / "geo.csv").exists()


def fail_next_call(monkeypatch, target, name):
    """Patch a function so that its next call raises InterruptedError instead of running."""
    original = getattr(target, name)

    def fail_once(*args):
        monkeypatch.setattr(target, name, original)
        raise InterruptedError

    monkeypatch.setattr(target, name, fail_once)


def corrupt_parquet_files(directory):
    """Corrupt all Parquet files under a directory to verify that they are not read."""
    for file in directory.rglob("*.parquet"):
        file.write_text("not Parquet")


def test_zone_update_recovers_from_failure_and_overwrites_only_affected_months(
    spark, zones, tmp_path, monkeypatch
):
    initial_rows = [event("message", 1, at(n), SYDNEY) for n in (0, 20, 30)]
    incremental_rows = [
        event("message", 1, at(n), SYDNEY, folder=day(50)) for n in (20, 21, 50)
    ]
    expected = marts.zone_mart(
        make_events_df(spark, initial_rows + incremental_rows), zones
    ).collect()
    source = make_partitioned_table(
        spark, tmp_path / "events", initial_rows + incremental_rows
    )
    mart = incremental.IncrementalZoneMart(source, zones, str(tmp_path))
    mart.load(day(49))
    december_paths = set((tmp_path / "mart" / "month=12").rglob("*"))
    corrupt_parquet_files(tmp_path / "events" / f"date={day(20)}")

    fail_next_call(monkeypatch, incremental, "overwrite_folders")
    with pytest.raises(InterruptedError):
        mart.update(day(50))
    for run_date in (day(50), day(51)):
        mart.update(run_date)
    assert_rows_equal(mart.read(), expected)
    assert set((tmp_path / "mart" / "month=12").rglob("*")) == december_paths


def test_late_arriving_events_complete_streak_and_split_stay(
    spark, zones, tmp_path, monkeypatch
):
    rows = [
        event("reaction", user, at(n), SYDNEY) for user in (1, 2, 3) for n in (6, 8)
    ]
    rows += [
        event("reaction", 1, at(7), SYDNEY, folder=day(20)),
        event("reaction", 2, at(7), PERTH, folder=day(20)),
        event("reaction", 4, None, PERTH, folder=day(20)),
    ]
    source = make_partitioned_table(spark, tmp_path / "events", rows)
    mart = incremental.IncrementalUserMart(source, zones, str(tmp_path), home_days=3)
    mart.load(day(19))
    corrupt_parquet_files(tmp_path / "events" / f"date={day(6)}")

    fail_next_call(monkeypatch, files, "mark")
    with pytest.raises(InterruptedError):
        mart.update(day(20))
    assert mart.read().count() == 3
    mart.update(day(20))
    expected = [
        (1, "Sydney", "Sydney", None, None, at(8, hours=11)),
        (2, "Sydney", None, 3, ["Sydney", "Perth", "Sydney"], at(8, hours=11)),
        (3, "Sydney", None, 1, ["Sydney"], at(8, hours=11)),
        (4, "Perth", None, None, None, None),
    ]
    assert_rows_equal(mart.read(), expected)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def write_backfill(rows, start_day, end_day):
        df = make_df(spark, rows, "run_date date, user_id bigint")
        return backfill.write_run_dates(
            df, str(tmp_path), DateRange(day(start_day), day(end_day))
        )

    write_backfill([(day(n), 1) for n in range(3)], 0, 2)
    assert_rows_equal(write_backfill([(day(1), 2)], 1, 2), [(day(0), 1), (day(1), 2)])


def test_rezone_codegen_stays_below_jit_method_size_limit(spark, capsys):
    zones = make_zones(spark)
    events_df = make_events_df(spark, [event("message", 1, at(0), SYDNEY)])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        backfill.rezone(located_events(events_df, zones), zones).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_uncommitted_batch_is_ignored(spark, tmp_path, monkeypatch):
    table = BatchPartitionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1, 2), 1)
    fail_next_call(monkeypatch, files, "mark")
    with pytest.raises(InterruptedError):
        table.write(spark.range(2, 3), 2)
    assert table.latest() == 1
    assert_rows_equal(table.read_all(), [(1,)])


def test_state_table_writes_only_changes_and_recovers_from_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_table, "MAX_CHANGE_SETS", 2)
    table = StateTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])

    def upsert_and_delete(version):
        updates_df = (
            table.read(before=version)
            .filter("id = 0")
            .selectExpr("id", "value * 2 AS value")
        )
        table.upsert(updates_df, version, removed=spark.range(version, version + 1))

    def get_expected_rows(version):
        return [(0, 2**version), *((n, 1) for n in range(version + 1, 100))]

    table.upsert(spark.range(100).selectExpr("id", "1L AS value"), 0)
    for version in range(1, 5):
        fail_next_call(monkeypatch, files, "mark")
        with pytest.raises(InterruptedError):
            upsert_and_delete(version)
        assert_rows_equal(table.read(), get_expected_rows(version - 1))
        for _ in range(2):
            upsert_and_delete(version)
    assert_rows_equal(table.read(), get_expected_rows(4))
    assert spark.read.parquet(str(tmp_path / "changes-0")).count() == 2
    assert len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize(
    "arguments",
    [
        "marts 2021-12-20 1 1 {lake}/mistyped {lake} --cities {cities}",
        "marts 2021-12-20 1 1 {lake}/user_mart/events {lake} --cities {cities}",
        "nightly 2021-12-20 {lake}/mistyped {lake} --cities {cities}",
        "nightly 2021-12-20 {lake}/user_mart/events {lake} --cities {cities}",
        "intake deduplicate {lake}/user_mart/events file://{lake}",
        "intake normalize {link}/events {lake}/other/..",
        "rezone {lake}/user_mart/events {lake}/files --cities {cities} --new-cities {cities}",
        "update user 2021-12-20 {link}/events {lake}/state --cities {cities} --publish {link}",
        "erase 2021-12-20 {link}/events {link}/events/journal",
        "erase 2031-12-20 {link}/events {lake}/journal",
    ],
)
def test_rejects_missing_input_or_overlapping_paths_before_writing(
    spark, tmp_path, arguments
):
    lake, link = tmp_path / "lake", tmp_path / "link"
    make_partitioned_table(
        spark, lake / "user_mart" / "events", [event("message", 1, at(0), SYDNEY)]
    )
    link.symlink_to(lake / "user_mart")
    (lake / "files").mkdir()
    cities_path = make_city_file(lake / "files" / "geo.csv")
    paths_before = set(lake.rglob("*"))
    with pytest.raises(files.InputError):
        cli.parse(arguments.format(lake=lake, link=link, cities=cities_path).split())(
            spark
        )
    assert set(lake.rglob("*")) == paths_before


def test_nightly_job_reads_only_new_partition_and_can_be_retried(
    spark, zones, tmp_path, monkeypatch
):
    rows = [
        event("subscription", u, at(u // 3), SYDNEY, subscription_channel=1)
        for u in (1, 2, 3)
    ]
    rows.append(event("message", 1, at(1), PERTH, message_to=2))
    source = make_partitioned_table(spark, tmp_path / "events", rows)
    cities_path = make_city_file(tmp_path / "geo.csv")

    def run_nightly(day_offset):
        job = nightly.NightlyJob(
            day(day_offset), source.path, f"{tmp_path}/out", str(cities_path)
        )
        return job.run(spark)

    assert_rows_equal(
        run_nightly(0)["pair"].select("user_left", "user_right"), [(1, 2)]
    )
    corrupt_parquet_files(tmp_path / "events" / f"date={day(0)}")
    fail_next_call(monkeypatch, incremental, "overwrite_folders")
    with pytest.raises(InterruptedError):
        run_nightly(1)
    outputs = run_nightly(1)
    events_df = make_events_df(spark, rows)

    expected_zone_df = marts.zone_mart(events_df, zones)
    assert_rows_equal(
        outputs["zone"].select(*expected_zone_df.columns), expected_zone_df
    )
    assert_rows_equal(outputs["user"], marts.user_mart(events_df, zones))
    assert_rows_equal(outputs["pair"], marts.pair_mart(events_df, zones, at(2)))
    with pytest.raises(files.InputError, match="cannot go back"):
        run_nightly(0)


def test_initial_nightly_load_writes_events_with_one_column_pruned_shuffle(
    spark, tmp_path, written
):
    rows = [
        event("subscription", u, at(u), SYDNEY, subscription_channel=1)
        for u in (1, 2, 2)
    ]
    source = make_partitioned_table(spark, tmp_path / "events", rows)
    cities_path = make_city_file(tmp_path / "geo.csv")
    outputs = nightly.NightlyJob(
        day(2), source.path, f"{tmp_path}/out", str(cities_path)
    ).run(spark)

    assert_rows_equal(outputs["zone"].select("week_subscription"), [(2,)])
    tables = {path.split("/")[-2]: df for path, df in written.items()}
    shuffle_counts = {
        name: get_physical_plan(tables[name]).count("Exchange hash") for name in tables
    }
    assert (shuffle_counts["ledger"], shuffle_counts["sightings"]) == (1, 0)
    assert "lat" not in tables["ledger"].columns
    assert [path for path, df in written.items() if "event" in df.columns] == [
        source.path
    ]


def test_erasure_resumes_after_failure_and_leaves_no_residual_data(
    spark, tmp_path, monkeypatch
):
    dormant_user = 7
    active_user = 1
    recipient_only_user = 2
    rows = [
        event(
            "message",
            dormant_user,
            at(0),
            SYDNEY,
            message_to=active_user,
            message="to be erased",
        ),
        event("reaction", dormant_user, at(9), PERTH, folder=day(1)),
        *[
            event(
                "message", active_user, at(1), message_to=dormant_user, message="stays"
            )
        ]
        * 2,
        {**event("login", None, at(1)), "event": None},
        event("message", active_user, at(9), message_to=recipient_only_user),
    ]
    source = DatePartitionedTable(spark, str(tmp_path / "events"))
    source.write(make_events_df(spark, rows).withColumn("client", lit("web")))
    job = ErasureJob(source, str(tmp_path / "work"))
    unaffected_paths = set((tmp_path / "events" / f"date={day(9)}").iterdir())

    def corrupt_partition_and_fail(*_, **__):
        corrupt_parquet_files(tmp_path / "events" / f"date={day(1)}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_days", corrupt_partition_and_fail)
        job.run(day(9), keep_days=8)
    report_df = job.run(day(9), keep_days=8)

    assert_rows_equal(
        report_df, [(day(0), 1, 0, 0, 0), (day(1), 1, 2, 3, 1), (day(9), 0, 0, 1, 2)]
    )
    retained_df = (
        source.as_stored().read().selectExpr("event.message", "isnull(event)", "client")
    )
    assert_rows_equal(
        retained_df,
        [("stays", False, "web")] * 2 + [(None, True, "web"), (None, False, "web")],
    )
    assert set((tmp_path / "events" / f"date={day(9)}").iterdir()) == unaffected_paths
    assert all(
        spark.read.parquet(f"{tmp_path}/work/{t}").isEmpty()
        for t in ("kept", "accounts")
    )
    paths_before = set((tmp_path / "events").rglob("*"))
    job.run(day(9), keep_days=8)
    assert set((tmp_path / "events").rglob("*")) == paths_before
