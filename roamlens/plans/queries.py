"""End-to-end runs of the scheduled jobs against a snapshot directory.

Each query exports the snapshot in the job's production input layout, runs the job and returns the
stored output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roamlens import cli
from roamlens.events.locate import Zones, located_events
from roamlens.events.time_zones import zones_with_clocks
from roamlens.plans import backfill, marts
from roamlens.plans.erasure import ErasureJob
from roamlens.plans.incremental import (
    IncrementalMart,
    IncrementalUserMart,
    IncrementalZoneMart,
)
from roamlens.plans.marts_job import get_processing_time
from roamlens.scratch import new_scratch_path, staging_scope
from roamlens.session import run_concurrently
from roamlens.sources import directory
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.sinks import publish
from roamlens.sources.snapshot import Snapshot
from roamlens.visits.homes import HOME_DAYS

# The daily run reads three date partitions and requires three consecutive days for a home city.
DAILY_DAYS_COUNT = 3
DAILY_HOME_DAYS = 3


@contextmanager
def _production_inputs(
    data: Snapshot, clocks: bool = True, strict: bool = False
) -> Iterator[tuple[DatePartitionedTable, Zones]]:
    """Yield the partitioned events and the city file's zones, with time zones if `clocks` is set."""

    def load_zones() -> Zones:
        zones_df = directory.load_zones(data.spark, data.export_city_file())
        return (
            zones_with_clocks(zones_df, data.time_zones, strict)
            if clocks
            else Zones(zones_df)
        )

    with staging_scope(data.spark):
        yield run_concurrently(data.spark, data.export_day_folders, load_zones)


def marts_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job through the CLI to write, preview and summarize the three marts."""
    data = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "marts")
    with staging_scope(spark):
        source, cities_path = run_concurrently(
            spark, data.export_day_folders, data.export_city_file
        )
        window_args = map(
            str, (source.period().last, DAILY_DAYS_COUNT, DAILY_HOME_DAYS)
        )
        input_args = [
            "--cities",
            cities_path,
            "--time-zones",
            data.path_of("time_zones"),
        ]
        return cli.parse(
            ["marts", *window_args, source.path, output_path, *input_args]
        )(spark)


def user_mart(
    spark: SparkSession, folder: str, home_days: int = HOME_DAYS, strict: bool = False
) -> DataFrame:
    """Return each user's latest city, home city (27-day streak by default), trips and local time."""
    output_path = new_scratch_path(spark, "user-mart")
    with _production_inputs(Snapshot(spark, folder), strict=strict) as (source, zones):
        return publish(marts.user_mart(source.read(), zones, home_days), output_path)


def user_mart_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily user mart: a 3-day home streak and only cities with their own time zone."""
    return user_mart(spark, folder, DAILY_HOME_DAYS, strict=True)


def zone_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per zone, by week and month."""
    output_path = new_scratch_path(spark, "zone-mart")
    with _production_inputs(Snapshot(spark, folder), clocks=False) as (source, zones):
        return publish(
            marts.zone_mart(source.read(), zones),
            output_path,
            *marts.ZONE_PARTITION_COLUMNS,
        )


def pair_mart(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Suggest friends: nearby users who share a channel and have never messaged each other."""
    output_path = new_scratch_path(spark, "pair-mart")
    with _production_inputs(Snapshot(spark, folder), strict=strict) as (source, zones):
        as_of = get_processing_time(source.period().last)
        return publish(
            marts.pair_mart(source.read(), zones, as_of, strict), output_path
        )


def pair_mart_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily pair mart: all tied latest positions and only cities with a time zone."""
    return pair_mart(spark, folder, strict=True)


def _load_then_update(mart: IncrementalMart) -> DataFrame:
    """Load all but the last three days, apply those incrementally, then retry the last update."""
    period = mart.source.period()
    mart.load(period.before_end(3))
    for days_back in (2, 1, 0, 0):
        mart.update(period.before_end(days_back))
    return mart.read()


def zone_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone mart, applying the latest date partitions incrementally."""
    output_path = new_scratch_path(spark, "zone-mart")
    with _production_inputs(Snapshot(spark, folder), clocks=False) as (source, zones):
        return _load_then_update(IncrementalZoneMart(source, zones, output_path))


def user_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user mart, applying the latest date partitions as upserts."""
    output_path = new_scratch_path(spark, "user-mart")
    with _production_inputs(Snapshot(spark, folder)) as (source, zones):
        return _load_then_update(IncrementalUserMart(source, zones, output_path))


def dormant_user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase accounts inactive for eight weeks and report row counts per date partition."""
    data = Snapshot(spark, folder)
    work_path = new_scratch_path(spark, "erasure")
    with staging_scope(spark):
        source = data.export_day_folders()
        return ErasureJob(source, work_path).run(source.period().last)


def user_city_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each user's latest and home city for every past date of the daily run."""
    data = Snapshot(spark, folder)
    user_cities_df = backfill.backfill_user_cities(
        data.events, data.zones, data.period, DAILY_DAYS_COUNT, DAILY_HOME_DAYS
    )
    return backfill.write_run_dates(
        user_cities_df, new_scratch_path(spark, "user-cities"), data.period
    )


def rezone_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rezone and store the events using the next city directory, and report the zone changes."""
    data = Snapshot(spark, folder)
    rezoned_df = backfill.rezone(
        located_events(data.events, data.zones), data.next_zones
    )
    return backfill.build_rezoning_report(
        publish(rezoned_df, new_scratch_path(spark, "rezoned-events"))
    )
