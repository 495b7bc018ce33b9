"""Reports on movement and position, run over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.events import facts
from roamlens.events.locate import located_events
from roamlens.mobility import encounters, maps, positions, stays, tracks
from roamlens.sources.snapshot import Snapshot


def last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's last known position and its zone."""
    snapshot = Snapshot(spark, folder)
    latest = positions.last_positions(snapshot.events)
    return snapshot.zones.locate(latest, how="left").select(*latest.columns, "zone_id")


def nearby_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's neighbours within 1 km and find the nearest user at any distance."""
    return positions.find_nearby_users(
        positions.last_positions(Snapshot(spark, folder).events)
    )


def position_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users' last known positions by density."""
    return positions.cluster_positions(
        positions.last_positions(Snapshot(spark, folder).events)
    )


def position_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing event coordinates from the user's most recent known position."""
    snapshot = Snapshot(spark, folder)
    return tracks.backfill_positions(snapshot.events, snapshot.zones)


def user_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's distance travelled and radius of gyration."""
    return tracks.compute_user_mobility(Snapshot(spark, folder).events)


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Detect travel faster than an airliner, a sign of false coordinates or shared accounts."""
    return tracks.detect_impossible_travel(Snapshot(spark, folder).events)


def stay_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect locations where a user stayed within 200 m for at least 20 minutes."""
    return stays.detect_stay_points(Snapshot(spark, folder).events)


def user_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users who were within 100 m and 10 minutes of each other."""
    return encounters.find_user_encounters(
        tracks.get_track_points(Snapshot(spark, folder).events)
    )


def similar_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users who visited similar sets of locations over their full history."""
    return encounters.find_similar_footprints(
        facts.flatten_core_events(Snapshot(spark, folder).events)
    )


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity into map tiles at three zoom levels."""
    return maps.build_activity_heatmap(
        facts.deduplicate_core_events(Snapshot(spark, folder).events)
    )


def nearest_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by nearest suburb or village."""
    snapshot = Snapshot(spark, folder)
    return maps.aggregate_locality_activity(
        facts.deduplicate_core_events(snapshot.events), snapshot.localities
    )


def night_day_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's usual area at night and during working hours, in local time."""
    snapshot = Snapshot(spark, folder)
    located = located_events(snapshot.events, snapshot.zones_with_clocks)
    return maps.find_night_day_anchors(facts.filter_with_user_and_time(located))
