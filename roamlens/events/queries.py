"""Queries that run the ingestion jobs on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roamlens.events import intake, locate, quality, swaps
from roamlens.events.time_zones import with_time_zone
from roamlens.functions.times import DateRange
from roamlens.scratch import new_scratch_path, staging_scope
from roamlens.sources import directory
from roamlens.sources.sinks import publish
from roamlens.sources.snapshot import Snapshot


def city_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the city file into typed zones, logging the number of rejected rows."""
    return directory.load_zones(spark, Snapshot(spark, folder).export_city_file())


def city_time_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's time zone and the source zone it was resolved from."""
    snapshot = Snapshot(spark, folder)
    return with_time_zone(
        directory.parse_zones(snapshot.cities), snapshot.time_zones
    ).select(
        "zone_id",
        "city",
        "tz_name",
        "source_zone_id",
        col("source_km").alias("distance_km"),
    )


def trailing_days(spark: SparkSession, folder: str, days_count: int = 30) -> DataFrame:
    """Report partition statistics for the last `days_count` days, including missing days."""
    output_path = new_scratch_path(spark, "deliveries")
    with staging_scope(spark):
        source = Snapshot(spark, folder).export_day_folders()
        date_range = DateRange.ending(source.period().last, days_count)
        return publish(
            quality.build_delivery_report(source.read(date_range), date_range),
            output_path,
        )


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of arrival delays in days, for sizing a run's lookback window."""
    return quality.compute_delivery_delays(Snapshot(spark, folder).events)


def located_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated core events that have a position, with their nearest city."""
    snapshot = Snapshot(spark, folder)
    return locate.located_events(snapshot.events, snapshot.zones)


def swapped_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the events with swapped latitude and longitude and return them corrected."""
    snapshot = Snapshot(spark, folder)
    return swaps.repair_swapped_coordinates(
        locate.located_events(snapshot.events, snapshot.zones), snapshot.zones
    )


def text_events_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text feed into date partitions of typed events and return the written rows."""
    return intake.normalize(
        Snapshot(spark, folder).text_events, new_scratch_path(spark, "typed")
    )


def event_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split rows into accepted date partitions and a quarantine table; report per partition."""
    return intake.validate(
        Snapshot(spark, folder).events, new_scratch_path(spark, "validation")
    )


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated events and return a report of duplicates."""
    return intake.deduplicate(
        Snapshot(spark, folder).events, new_scratch_path(spark, "unique")
    )
