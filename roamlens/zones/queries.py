"""Reports on zones, run over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.events.facts import filter_with_user_and_time
from roamlens.events.locate import located_events, sightings
from roamlens.mobility.positions import last_positions
from roamlens.plans.marts_job import get_processing_time
from roamlens.scratch import new_scratch_path
from roamlens.social.relations import follows
from roamlens.sources.sinks import publish
from roamlens.sources.snapshot import Snapshot
from roamlens.zones import activity, audience, audit, summaries


def _load_timestamped_events(snapshot: Snapshot) -> DataFrame:
    return located_events(snapshot.events, snapshot.zones).filter(
        "event_ts is not null"
    )


def zone_week_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zero-filled activity per ISO year and week, with week-over-week change and rank."""
    snapshot = Snapshot(spark, folder)
    return activity.compute_weekly_trend(
        _load_timestamped_events(snapshot), snapshot.zones, snapshot.period
    )


def zone_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and distinct users by zone, month and type, with all subtotals."""
    return activity.build_activity_rollup(
        _load_timestamped_events(Snapshot(spark, folder))
    )


def zone_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each zone's activity by local weekday and hour."""
    snapshot = Snapshot(spark, folder)
    events = located_events(snapshot.events, snapshot.zones_with_clocks)
    return activity.aggregate_by_local_hour(events.filter("event_ts is not null"))


def zone_activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily activity spikes per zone against a trailing four-week baseline."""
    snapshot = Snapshot(spark, folder)
    return activity.detect_spikes(
        activity.daily_counts(
            _load_timestamped_events(snapshot), snapshot.zones, snapshot.period
        )
    )


def zone_message_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute message traffic between zones."""
    snapshot = Snapshot(spark, folder)
    return activity.compute_message_flows(snapshot.events, snapshot.zones)


def zone_reaction_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the distance between each zone's messages and their reactions."""
    snapshot = Snapshot(spark, folder)
    return activity.compute_reaction_reach(snapshot.events, snapshot.zones)


def zone_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users per zone."""
    snapshot = Snapshot(spark, folder)
    return audience.active_users(
        filter_with_user_and_time(sightings(snapshot.events, snapshot.zones)),
        snapshot.period,
    )


def zone_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention of new users by registration zone and week."""
    snapshot = Snapshot(spark, folder)
    return audience.retention(snapshot.events, snapshot.zones)


def registration_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users per zone who subscribe and then send a message within their first week."""
    snapshot = Snapshot(spark, folder)
    return audience.build_registration_funnel(snapshot.events, snapshot.zones)


def zone_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most followed channels per zone, with their lift over the overall share."""
    snapshot = Snapshot(spark, folder)
    user_zones = snapshot.zones.locate(last_positions(snapshot.events))
    return audience.get_top_channels(follows(snapshot.events), user_zones)


def zone_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per zone and day, then estimate daily, weekly and monthly distinct users."""
    snapshot = Snapshot(spark, folder)
    daily_sketches = summaries.build_daily_user_sketches(
        filter_with_user_and_time(located_events(snapshot.events, snapshot.zones))
    )
    return summaries.estimate_users_by_period(
        publish(daily_sketches, new_scratch_path(spark, "user-sketches"))
    )


def zone_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of event distance to the zone centre to reveal directory coverage gaps."""
    snapshot = Snapshot(spark, folder)
    return summaries.compute_distance_quantiles(
        located_events(snapshot.events, snapshot.zones)
    )


def zone_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who account for a large share of a zone's events."""
    snapshot = Snapshot(spark, folder)
    events = located_events(snapshot.events, snapshot.zones)
    return summaries.find_heavy_users(events.filter("user_id is not null"))


def zone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues and the affected activity for each city directory entry."""
    snapshot = Snapshot(spark, folder)
    zones = snapshot.zones_with_clocks
    events = located_events(snapshot.events, zones)
    return audit.audit_zones(events, zones, get_processing_time(snapshot.period.last))
