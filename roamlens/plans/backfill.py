"""Jobs that reprocess history: backfilling past run dates and applying a new city directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_distinct

from roamlens.events.facts import filter_with_user_and_time
from roamlens.events.locate import Zones, sightings
from roamlens.functions.times import DateRange
from roamlens.scratch import materialize_with_metric
from roamlens.sources import files, sinks
from roamlens.visits.homes import build_daily_spans, extend_to_streak_start, user_cities


def backfill_user_cities(
    events: DataFrame,
    zones: Zones,
    run_dates: DateRange,
    days_count: int,
    home_days: int,
) -> DataFrame:
    """Compute each user's latest and home city as of every run date, in a single pass.

    Each run covers `days_count` date partitions. Partitions are aggregated to daily visits first,
    so only those rows are replicated across the run dates that cover them.
    """
    input_range = DateRange(
        DateRange.ending(run_dates.first, days_count).first, run_dates.last
    )
    partition_date = col("folder_date")
    sightings_df = filter_with_user_and_time(
        sightings(
            events.filter(input_range.contains(partition_date)), zones, "folder_date"
        )
    )
    visits = build_daily_spans(sightings_df, ["folder_date", "user_id"]).withColumn(
        "run_date",
        run_dates.each_day_between(partition_date, partition_date + (days_count - 1)),
    )
    keys = ["user_id", "run_date"]
    cities = user_cities(extend_to_streak_start(visits, keys), home_days, keys)
    return cities.select("run_date", "user_id", "act_city", "home_city")


def write_run_dates(df: DataFrame, path: str, run_dates: DateRange) -> DataFrame:
    """Overwrite only the partitions in `run_dates` and return the whole table."""
    existing_dates = files.list_partition_values(
        df.sparkSession, path, "run_date", date.fromisoformat
    )
    dates_to_replace = {
        day for day in existing_dates if run_dates.first <= day <= run_dates.last
    }
    if dates_to_replace:
        # The overwrite below skips dates that no longer have rows, which would leave stale data.
        df, populated_dates = materialize_with_metric(
            df, "backfill", collect_set("run_date")
        )
        for day in dates_to_replace.difference(populated_dates):
            sinks.overwrite(df.drop("run_date").limit(0), f"{path}/run_date={day}")
    sinks.overwrite_folders(df, path, "run_date")
    return sinks.read_back(df, path)


def rezone(located_df: DataFrame, new_zones: Zones) -> DataFrame:
    """Reassign events to `new_zones`, keeping the previous values as `old_zone` and `old_city`."""
    previous_df = located_df.drop("distance_km")
    return new_zones.locate(
        previous_df.withColumnsRenamed({"zone_id": "old_zone", "city": "old_city"})
    )


def build_rezoning_report(rezoned_df: DataFrame) -> DataFrame:
    """Count events and distinct users by old and new zone."""
    new_zone = col("zone_id").alias("new_zone")
    new_city = col("city").alias("new_city")
    return rezoned_df.groupBy("old_zone", new_zone, "old_city", new_city).agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )
