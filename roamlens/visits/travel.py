"""Travel between cities.

A *run* is a maximal sequence of a user's consecutive events in one city, and a *move* is the
transition from one run to the next. A *stay* is a segment of a run with no inactive days. Every
stay is therefore also a span, so both home cities and trips can be derived from stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from roamlens.events.facts import filter_with_user_and_time, fingerprint, flatten
from roamlens.events.locate import Zones, sightings
from roamlens.functions.arrays import collapse_consecutive_duplicates
from roamlens.functions.times import day_of, micros_between, month_start, week_start
from roamlens.operators.median import exact_median
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize
from roamlens.visits.homes import (
    deduplicate_spans,
    extend_to_streak_start,
    get_home_cities,
)


def build_sighting_timeline(sightings_df: DataFrame, slicing: SlicingPlan) -> Timeline:
    """Build a timeline of distinct sightings, ordered by timestamp (nulls first), then zone."""
    return Timeline(sightings_df, slicing, ["zone_id"], distinct=True)


def build_city_timeline(
    events: DataFrame, zones: Zones, counted: bool = False
) -> Timeline:
    """Build a timeline of timestamped sightings.

    A user's events with the same timestamp and zone collapse into one sighting unless `counted`
    is set, which distinguishes them by fingerprint.
    """
    sightings_df = (
        sightings(events, zones, fingerprint(events))
        if counted
        else sightings(events, zones)
    )
    return build_sighting_timeline(
        filter_with_user_and_time(sightings_df), SlicingPlan.of(flatten(events))
    )


def stays(timeline: Timeline, weekly: bool = False) -> DataFrame:
    """Return sequential spans with `first_ts` and `events`, split by week if `weekly` is set."""
    is_contiguous = datediff(day_of("next_ts"), day_of("event_ts")) <= 1
    if weekly:
        is_contiguous &= week_start("next_ts") == week_start("event_ts")
    return timeline.stretches("city", cut=~is_contiguous.eqNullSafe(True)).select(
        "user_id",
        "city",
        "zone_id",
        day_of("first_ts").alias("first_day"),
        col("event_ts").alias("last_ts"),
        "first_ts",
        "events",
    )


def collect_itinerary(condition: Column) -> Column:
    """Aggregate the cities of stays matching `condition` into a chronological array."""
    stay = when(condition, struct("last_ts", "zone_id", "city"))
    return sort_array(collect_list(stay))["city"]


def build_city_runs(timeline: Timeline) -> DataFrame:
    """Return one row per run, with its sequence number, time range, event count and next city."""
    segments = timeline.derive(
        timeline.stretches("city", cut=lit(False)).drop("fingerprint")
    )
    is_run_end = ~col("city").eqNullSafe(col("next.city"))
    with_run_counts = segments.derive(segments.with_next("city")).running_sum(
        "ended", is_run_end.cast("long")
    )
    run_no = (col("ended") + (~is_run_end).cast("long")).alias("run_no")
    return with_run_counts.groupBy("user_id", run_no, "city").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.max(when(is_run_end, col("next.city"))).alias("next_city"),
    )


def moves(timeline: Timeline) -> DataFrame:
    """Return each move's `from_city`, `to_city`, `left_ts`, `arrived_ts` and origin `zone_id`."""
    return (
        timeline.with_next("city", "event_ts")
        .filter("city != next.city")
        .select("user_id", "city", "next.city", "event_ts", "next.event_ts", "zone_id")
        .toDF("user_id", "from_city", "to_city", "left_ts", "arrived_ts", "zone_id")
    )


def get_numbered_moves(timeline: Timeline) -> DataFrame:
    """Return moves with a 1-based sequence number per user in `move_no`."""
    return timeline.derive(moves(timeline), "left_ts").running_sum("move_no", lit(1))


def compute_city_flows(timeline: Timeline) -> DataFrame:
    """Compute the monthly origin-destination matrix, with the exact median move duration."""
    flow_keys = ["from_city", "to_city", "month_start"]
    move_durations = moves(timeline).withColumns(
        {
            "month_start": month_start("arrived_ts"),
            "gap": micros_between("left_ts", "arrived_ts"),
        }
    )
    move_durations = materialize(
        move_durations.select(*flow_keys, "user_id", "gap"), "moves"
    )
    counts = move_durations.groupBy(*flow_keys).agg(
        count("*").alias("moves"), count_distinct("user_id").alias("users")
    )
    median_seconds = (col("median") / 1e6).alias("median_gap_seconds")
    return counts.join(
        exact_median(move_durations, flow_keys, "gap").select(
            *flow_keys, median_seconds
        ),
        flow_keys,
    )


def find_frequent_routes(timeline: Timeline, min_users: int = 2) -> DataFrame:
    """Find routes of three consecutive runs taken by at least `min_users` users.

    `share` is the route's fraction of occurrences among all routes with the same first two cities.
    """
    routes = (
        timeline.derive(moves(timeline), "left_ts")
        .with_next("to_city")
        .select("user_id", "from_city", "to_city", "next.to_city")
        .toDF("user_id", "first_city", "second_city", "third_city")
        .filter("third_city is not null")
        .groupBy("first_city", "second_city", "third_city")
        .agg(count_distinct("user_id").alias("users"), count("*").alias("occurrences"))
    )
    prefix_total = F.sum("occurrences").over(
        Window.partitionBy("first_city", "second_city")
    )
    return routes.withColumn("share", col("occurrences") / prefix_total).filter(
        col("users") >= min_users
    )


def find_round_trips(timeline: Timeline) -> DataFrame:
    """Find trips that start and end in a user's home city, with the cities visited."""
    all_stays = materialize(stays(timeline), "stays")
    stays_with_home = Lookup(
        get_home_cities(extend_to_streak_start(deduplicate_spans(all_stays))), "user_id"
    ).join(all_stays)
    stay_timeline = Timeline(
        stays_with_home, timeline.slicing, timeline.ties, "last_ts"
    )
    is_home = expr("city = home_city")
    is_next_home = expr("next.city = home_city")
    # Keep a home stay only if the next stay is in another city, so each one marks a trip start.
    legs = stay_timeline.with_next("city", "first_ts").filter(~is_home | ~is_next_home)
    return (
        stay_timeline.derive(legs)
        .running_sum("trip_no", is_home.cast("long"))
        .filter("trip_no > 0")
        .groupBy("user_id", "trip_no", "home_city")
        .agg(
            F.max(when(is_home, col("last_ts"))).alias("left_ts"),
            F.max(when(is_next_home, col("next.first_ts"))).alias("back_ts"),
            collect_itinerary(~is_home).alias("cities"),
        )
        .filter("back_ts is not null")
        .withColumn("cities", collapse_consecutive_duplicates("cities"))
    )
