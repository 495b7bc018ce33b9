"""Audience metrics per zone: active users, retention, registration funnel and top channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    lead,
    least,
    when,
)

from roamlens.events.facts import flatten_core_events, filter_with_user_and_time
from roamlens.events.locate import Zones
from roamlens.functions.times import DateRange, day_of, interval_literal, week_start
from roamlens.operators.ranking import first_per_group, top_n_per_group
from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize

ACTIVE_WINDOWS = (1, 7, 28)


def active_users(sightings: DataFrame, period: DateRange) -> DataFrame:
    """Count exact rolling 1-, 7- and 28-day active users and first-time users per zone and day.

    On each day, a user is counted through their most recent visit only, so each visit is valid
    until the next one. This allows visits to be pre-aggregated before exploding them into days.
    """
    max_window_days = max(ACTIVE_WINDOWS)
    visit_window = Window.partitionBy("zone_id", "user_id").orderBy("day")
    visits = (
        sightings.select("zone_id", "user_id", day_of().alias("day"))
        .distinct()
        .withColumns(
            {
                "until": least(
                    lead("day").over(visit_window), col("day") + max_window_days
                )
                - 1,
                "is_first": lag("day").over(visit_window).isNull(),
            }
        )
        .groupBy("zone_id", "day", "until", "is_first")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    days_since_visit = datediff("report_day", "day")
    return (
        visits.withColumn(
            "report_day", period.each_day_between(col("day"), col("until"))
        )
        .groupBy("zone_id", "report_day")
        .agg(
            *(
                count_users_if(days_since_visit < days).alias(f"users_{days}d")
                for days in ACTIVE_WINDOWS
            ),
            count_users_if((days_since_visit == 0) & col("is_first")).alias(
                "first_seen"
            ),
        )
    )


def registrations(events: DataFrame, zones: Zones) -> DataFrame:
    """Return each user's earliest located registration: `user_id`, `zone_id`, `registered_ts`."""
    signups = zones.locate(
        filter_with_user_and_time(flatten_core_events(events)).filter(
            "event_type = 'registration'"
        )
    )
    user_signups = signups.select(
        "user_id", "zone_id", col("event_ts").alias("registered_ts")
    )
    return first_per_group(user_signups, ["user_id"], ["registered_ts", "zone_id"])


def retention(events: DataFrame, zones: Zones) -> DataFrame:
    """Compute weekly retention for cohorts defined by registration zone and week."""
    cohort_keys = ["zone_id", "cohort_week"]
    new_users = registrations(events, zones).withColumn(
        "cohort_week", week_start("registered_ts")
    )
    new_users = materialize(new_users, "registrations")
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    active_counts = (
        filter_with_user_and_time(flatten_core_events(events))
        .filter("event_type != 'registration'")
        .groupBy("user_id", week_start().alias("week"))
        .agg(F.max("event_ts").alias("last_ts"))
        .join(new_users, "user_id")
        .filter("last_ts >= registered_ts")
        .groupBy(*cohort_keys, week_no)
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = new_users.groupBy(*cohort_keys).agg(count("*").alias("cohort_users"))
    retention_rate = (col("active_users") / col("cohort_users")).alias("retention")
    return active_counts.join(cohort_sizes, cohort_keys).select(
        *cohort_keys, "week_no", "cohort_users", "active_users", retention_rate
    )


def build_registration_funnel(
    events: DataFrame, zones: Zones, conversion_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count users per zone who register, then subscribe, then send a message.

    All steps must occur within `conversion_window` of registration.
    """
    deadline = (col("registered_ts") + interval_literal(conversion_window)).alias(
        "deadline"
    )
    step_users = registrations(events, zones).select(
        "user_id", "zone_id", deadline, col("registered_ts").alias("reached_ts")
    )
    core_events = filter_with_user_and_time(flatten_core_events(events))
    steps = []
    for event_type in ("subscription", "message"):
        candidates = Lookup(step_users, "user_id")
        steps.append(candidates.table)
        step_users = (
            candidates.join(
                core_events.filter(col("event_type") == event_type).select(
                    "user_id", "event_ts"
                )
            )
            .filter(col("event_ts").between(col("reached_ts"), col("deadline")))
            .groupBy("user_id", "zone_id", "deadline")
            .agg(F.min("event_ts").alias("reached_ts"))
        )
    registered, subscribed, messaged = (
        users.groupBy("zone_id").agg(count("*").alias(name))
        for users, name in zip(
            [*steps, step_users], ("registered", "subscribed", "messaged")
        )
    )
    funnel = registered.join(subscribed, "zone_id", "left").join(
        messaged, "zone_id", "left"
    )
    return funnel.fillna(0)


def get_top_channels(
    follows: DataFrame, user_zones: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most followed channels per zone.

    `lift` is the share of the zone's users who follow the channel divided by the overall share.
    """
    zone_follows = Lookup(user_zones.select("user_id", "zone_id"), "user_id").join(
        follows
    )
    zone_follows = materialize(zone_follows, "follows")
    zone_sizes = Lookup(
        zone_follows.groupBy("zone_id").agg(
            count_distinct("user_id").alias("zone_users")
        ),
        "zone_id",
    )
    total_users = zone_sizes.table.agg(F.sum("zone_users")).scalar()
    zone_counts = zone_follows.groupBy("zone_id", "channel_id").agg(
        count("*").alias("followers")
    )
    global_counts = zone_follows.groupBy("channel_id").agg(
        count("*").alias("all_followers")
    )
    order_by = [desc("followers"), "channel_id"]
    top_channels = top_n_per_group(
        zone_counts, ["zone_id"], order_by, top_n, "channel_rank"
    )
    lift = (col("followers") / col("zone_users")) / (col("all_followers") / total_users)
    return (
        zone_sizes.join(top_channels)
        .join(global_counts, "channel_id")
        .select(
            "zone_id", "channel_rank", "channel_id", "followers", lift.alias("lift")
        )
    )
