"""Track analysis: mobility metrics, impossible travel detection and position backfill.

A track is a user's events ordered by time, then latitude, then longitude.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from roamlens.events.facts import (
    flatten_core_events,
    filter_with_user_and_time,
    fingerprint,
    flatten,
)
from roamlens.events.locate import Zones
from roamlens.functions.geo import distance_km, has_position, mean_position
from roamlens.functions.times import day_of, interval_literal, micros_between
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize

# A hop is impossible if it exceeds both thresholds. The maximum speed is roughly an airliner's.
MIN_JUMP_KM = 100.0
MAX_SPEED_KMH = 1000.0

POINT_COLUMNS = ("event_ts", "lat", "lon")

_MICROS_PER_HOUR = 3_600_000_000


def get_track_points(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return core events that have a user, timestamp and position, including duplicates."""
    return filter_with_user_and_time(
        flatten_core_events(events.filter(has_position()), *extra_cols)
    ).drop("event_type")


def build_tracks(events: DataFrame, counted: bool = True) -> Timeline:
    """Build user tracks. Events are fingerprinted for deduplication only if `counted` is true."""
    points = (
        get_track_points(events, fingerprint(events))
        if counted
        else get_track_points(events)
    )
    return Timeline(
        points, SlicingPlan.of(flatten(events)), ["lat", "lon"], distinct=True
    )


def hops(timeline: Timeline) -> DataFrame:
    """Add the `next` struct and `hop_km` to each event. Both are null for a user's last event."""
    with_next = timeline.with_next(*POINT_COLUMNS)
    return with_next.withColumn(
        "hop_km", distance_km("lat", "lon", "next.lat", "next.lon")
    )


def speed_kmh() -> Column:
    """Return the speed of a hop, or null if no time elapsed."""
    return try_divide(
        "hop_km", micros_between("event_ts", "next.event_ts") / _MICROS_PER_HOUR
    )


def is_impossible_hop() -> Column:
    is_too_fast = coalesce(speed_kmh() > MAX_SPEED_KMH, lit(True))
    return (col("hop_km") > MIN_JUMP_KM) & is_too_fast


def ends_day() -> Column:
    """Flag a user's last event of each day. Counting the flags gives their distinct active days."""
    return ~day_of("event_ts").eqNullSafe(day_of("next.event_ts"))


def detect_impossible_travel(events: DataFrame) -> DataFrame:
    """Return impossible hops, numbered per user.

    Duplicates only produce zero-length hops, so they don't need to be removed.
    """
    timeline = build_tracks(events, counted=False)
    return (
        timeline.derive(hops(timeline).filter(is_impossible_hop()))
        .running_sum("jump_no", lit(1))
        .select(
            "user_id",
            "jump_no",
            col("event_ts").alias("from_ts"),
            col("next.event_ts").alias("to_ts"),
            col("hop_km").alias("distance_km"),
            speed_kmh().alias("speed_kmh"),
        )
    )


def compute_user_mobility(events: DataFrame) -> DataFrame:
    """Compute per-user event count, active days, path length, max hop and radius of gyration."""
    hops_df = (
        hops(build_tracks(events))
        .withColumn("ends_day", ends_day())
        .fillna(0, ["hop_km"])
    )
    hops_df = materialize(
        hops_df.select("user_id", "lat", "lon", "hop_km", "ends_day"), "hops"
    )
    totals = hops_df.groupBy("user_id").agg(
        count("*").alias("events"),
        count_if("ends_day").alias("active_days"),
        F.sum("hop_km").alias("path_km"),
        F.max("hop_km").alias("max_hop_km"),
        mean_position().alias("centre"),
    )
    user_stats = Lookup(totals, "user_id")
    mean_square = avg(F.pow(distance_km("lat", "lon", "centre.lat", "centre.lon"), 2))
    radius = F.round(sqrt(mean_square), 3).alias("radius_km")
    radii = user_stats.join(hops_df).groupBy("user_id").agg(radius)
    return user_stats.table.drop("centre").join(radii, "user_id")


def backfill_positions(
    events: DataFrame, zones: Zones, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return events missing a position, forward-filled from the user's last one within `max_age`.

    Ties on timestamp are broken by lowest latitude, then longitude.
    """
    is_missing = col("is_blind")
    masked_cols = {
        name: when(is_missing, col(name)) for name in ("event_type", "fingerprint")
    }
    points = (
        filter_with_user_and_time(flatten_core_events(events, fingerprint(events)))
        .withColumn("is_blind", ~has_position().eqNullSafe(True))
        .withColumns(masked_cols)
    )
    timeline = Timeline(
        points, SlicingPlan.of(flatten(events)), ["is_blind"], distinct=True
    )
    position = struct(
        "event_ts", (-col("lat")).alias("south"), (-col("lon")).alias("west")
    )
    unlocated = timeline.running_max("source", when(~is_missing, position)).filter(
        is_missing
    )
    is_recent = col("event_ts") - col("source.event_ts") <= interval_literal(max_age)
    source = when(is_recent, col("source"))
    filled = unlocated.select(
        "user_id",
        "event_type",
        "event_ts",
        (-source["south"]).alias("lat"),
        (-source["west"]).alias("lon"),
        source["event_ts"].alias("source_ts"),
    )
    return zones.locate(filled, how="left").select(*filled.columns, "zone_id")
