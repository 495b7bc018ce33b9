"""Data quality checks for the manually maintained city directory, with activity per entry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    floor,
    lit,
    when,
)

from roamlens.events.locate import Zones
from roamlens.functions.times import micros_between, utc_to_local_time

# Real time zones are within about three hours of solar time. A larger offset means the city was
# matched to the time zone of a similarly named city, e.g. York to New York.
MAX_SOLAR_OFFSET_HOURS = 4.0

_MICROS_PER_HOUR = 3_600_000_000


def audit_zones(located_events: DataFrame, zones: Zones, as_of: datetime) -> DataFrame:
    """Report each zone's `events`, `users`, solar time offset at `as_of` (UTC) and `findings`.

    `zones` must come from `with_time_zone`. The findings are, in this order:

    - `hidden`: a zone with a lower id has the same centre, so no event can map to this one.
    - `unused`: the zone has no events.
    - `shared_name`: the city name is duplicated, making it ambiguous in home and trip reports.
    - `borrowed_clock`: the zone has no time zone of its own, so the strict marts drop its users.
    - `wrong_clock`: the absolute value of `hours_from_sun` exceeds `MAX_SOLAR_OFFSET_HOURS`.
    """
    activity_counts = located_events.groupBy("zone_id").agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )
    zone_id = col("zone_id")
    checks = {
        "hidden": zone_id
        > F.min(zone_id).over(Window.partitionBy("city_lat", "city_lon")),
        "unused": col("events") == 0,
        "shared_name": count("*").over(Window.partitionBy("city")) > 1,
        "borrowed_clock": ~zone_id.eqNullSafe(col("source_zone_id")),
        "wrong_clock": F.abs("hours_from_sun") > MAX_SOLAR_OFFSET_HOURS,
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        zones.table.join(activity_counts, "zone_id", "left")
        .fillna(0, ["events", "users"])
        .withColumn("hours_from_sun", _solar_offset_hours(as_of))
        .withColumn("findings", findings)
        .select(
            "zone_id",
            "city",
            "events",
            "users",
            "tz_name",
            "hours_from_sun",
            "findings",
        )
    )


def _solar_offset_hours(as_of: datetime) -> Column:
    """Return local time minus mean solar time at the zone centre, in hours from -12 to 12."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    offset_hours = (
        micros_between(as_of_ts, utc_to_local_time(as_of_ts)) / _MICROS_PER_HOUR
        - col("city_lon") / 15
    )
    return offset_hours - 24 * floor((offset_hours + 12) / 24)
