"""Resolve each zone's time zone from its city name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    translate,
    when,
)

from roamlens.events.locate import Zones

# Default to the capital's time zone when no other can be resolved.
FALLBACK_TIME_ZONE = "Australia/Canberra"


def with_own_time_zone(
    zones: DataFrame, time_zones: DataFrame, match_spaces: bool = False
) -> DataFrame:
    """Add `tz_name`: the first time zone in sort order containing the exact city name, or null.

    Time zone names use underscores for spaces, so Broken Hill only matches with `match_spaces`.
    The names are collected into a single array, bounded by the roughly 600 IANA time zones.
    """
    tz_names = time_zones.coalesce(1).agg(collect_set("tz_name")).scalar()
    city = translate("city", " ", "_") if match_spaces else col("city")
    matches = F.filter("tz_name", lambda name: name.contains(city))
    return zones.withColumn("tz_name", tz_names).withColumn(
        "tz_name", array_min(matches)
    )


def with_time_zone(
    zones: DataFrame,
    time_zones: DataFrame,
    match_spaces: bool = False,
    fallback: str = FALLBACK_TIME_ZONE,
) -> DataFrame:
    """Add `tz_name` by city name, filling unmatched zones from the nearest matched zone.

    `source_zone_id` is the zone it came from and `source_km` the distance to it. Both are null
    if no zone matches a time zone, in which case `fallback` is used.
    """
    zones_with_tz = with_own_time_zone(zones, time_zones, match_spaces)
    matched_zones = Zones(zones_with_tz.filter("tz_name is not null").drop("city"))
    centres = zones_with_tz.withColumnsRenamed(
        {
            "zone_id": "own_id",
            "tz_name": "own_name",
            "city_lat": "lat",
            "city_lon": "lon",
        }
    )
    is_unmatched = isnull("own_name")
    return matched_zones.locate(centres, how="left").select(
        col("own_id").alias("zone_id"),
        "city",
        col("lat").alias("city_lat"),
        col("lon").alias("city_lon"),
        coalesce("own_name", "tz_name", lit(fallback)).alias("tz_name"),
        when(is_unmatched, col("zone_id"))
        .otherwise(col("own_id"))
        .alias("source_zone_id"),
        when(is_unmatched, col("distance_km")).otherwise(0.0).alias("source_km"),
    )


def zones_with_clocks(
    zones: DataFrame, time_zones: DataFrame, strict: bool = False
) -> Zones:
    """Build a `Zones` lookup with `tz_name`. If `strict`, it stays null for unmatched zones."""
    return Zones((with_own_time_zone if strict else with_time_zone)(zones, time_zones))
