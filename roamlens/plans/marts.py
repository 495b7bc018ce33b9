"""The three marts: users, zones and friend suggestions.

The user and pair marts have a `strict` mode, which keeps only cities with their own time zone and
uses every position tied for a user's latest timestamp. The default mode falls back to the nearest
city's time zone and uses a single position per user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    lit,
    month,
    nullifzero,
    weekofyear,
    when,
    year,
)

from roamlens.events.facts import count_by_type, flatten
from roamlens.events.locate import Zones, located_events, sightings
from roamlens.functions.arrays import collapse_consecutive_duplicates
from roamlens.functions.times import day_of, utc_to_local_time
from roamlens.mobility.positions import all_last_positions, last_positions
from roamlens.operators.timeline import SlicingPlan
from roamlens.social.relations import PAIR_KEYS
from roamlens.social.suggestions import (
    with_ranked_zones,
    left_user_zone,
    find_suggested_pairs,
)
from roamlens.visits import travel
from roamlens.visits.homes import HOME_DAYS, extend_to_streak_start, user_cities

USER_COLUMNS = (
    "user_id",
    "act_city",
    "home_city",
    "travel_count",
    "travel_array",
    "local_time",
)

ZONE_PARTITION_COLUMNS = ("month", "week")

# Zone mart column suffix for each measure: `week_user` and `month_user` count registrations.
ZONE_MEASURES = {
    "messages": "message",
    "reactions": "reaction",
    "subscriptions": "subscription",
    "registrations": "user",
}


def user_mart(events: DataFrame, zones: Zones, home_days: int = HOME_DAYS) -> DataFrame:
    """Return each user's latest city, home city, trips and the local time of their last event.

    Users whose latest zone has no `tz_name` are excluded. Events are shuffled once and aggregated
    to stays directly after that shuffle.
    """
    timeline = travel.build_sighting_timeline(
        sightings(events, zones), SlicingPlan.of(flatten(events))
    )
    return build_user_mart_from_stays(travel.stays(timeline), zones, home_days)


def build_user_mart_from_stays(
    stays: DataFrame, zones: Zones, home_days: int
) -> DataFrame:
    """Build the user mart from stays. Trips are visits outside the home city, null if none."""
    itinerary = travel.collect_itinerary(isnotnull("last_ts"))
    users = user_cities(extend_to_streak_start(stays), home_days, cities=itinerary)
    visited_cities = collapse_consecutive_duplicates("cities")
    home_city = col("home_city")
    return (
        zones.attach(users, "tz_name")
        .withColumn(
            "travel_array",
            F.filter(visited_cities, lambda city: ~city.eqNullSafe(home_city)),
        )
        .withColumn("travel_count", nullifzero(array_size("travel_array")).cast("long"))
        .withColumn("travel_array", when(col("travel_count") > 0, col("travel_array")))
        .withColumn("local_time", utc_to_local_time("last_ts"))
        .select(*USER_COLUMNS)
    )


def zone_mart(events: DataFrame, zones: Zones, by_year: bool = False) -> DataFrame:
    """Count events by type per month number, ISO week number and zone, with monthly totals.

    The same month is combined across years unless `by_year` adds `year` as the first grouping key.
    """
    return build_zone_mart_from_counts(
        count_weekly_events(located_events(events, zones), by_year)
    )


def count_weekly_events(located_df: DataFrame, by_year: bool = False) -> DataFrame:
    """Count events by type per `month`, `week` and zone. Additive across disjoint batches."""
    period_cols = [year("event_ts").alias("year")] if by_year else []
    period_cols += [
        month("event_ts").alias("month"),
        weekofyear("event_ts").alias("week"),
    ]
    timestamped_df = located_df.filter("event_ts is not null")
    return timestamped_df.groupBy(*period_cols, "zone_id").agg(*count_by_type())


def build_zone_mart_from_counts(counts: DataFrame) -> DataFrame:
    """Sum the weekly counts and add the monthly totals to each week. Zero counts become null."""
    weekly_totals = counts.groupBy(*counts.drop(*ZONE_MEASURES).columns).agg(
        *(
            nullifzero(F.sum(measure)).alias(f"week_{suffix}")
            for measure, suffix in ZONE_MEASURES.items()
        )
    )
    month_window = Window.partitionBy(*counts.drop("week", *ZONE_MEASURES).columns)
    return weekly_totals.withColumns(
        {
            f"month_{suffix}": F.sum(f"week_{suffix}").over(month_window)
            for suffix in ZONE_MEASURES.values()
        }
    )


def pair_mart(
    events: DataFrame, zones: Zones, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Build friend suggestions with the left user's zone and the local processing time there.

    `as_of` is the processing time in UTC. Pairs whose zone has no `tz_name` are excluded.
    """
    positions = with_ranked_zones(
        (all_last_positions if strict else last_positions)(events), zones
    )
    return build_pair_mart_from_pairs(
        find_suggested_pairs(events, positions, left_user_zone()), zones, as_of
    )


def build_pair_mart_from_pairs(
    pairs: DataFrame, zones: Zones, as_of: datetime
) -> DataFrame:
    """Build the pair mart from suggested pairs that have a `zone_id`."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    return zones.attach(pairs, "tz_name").select(
        *PAIR_KEYS,
        day_of(as_of_ts).alias("processed_dttm"),
        "zone_id",
        utc_to_local_time(as_of_ts).alias("local_time"),
    )
