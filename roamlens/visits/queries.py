"""Reports on users and cities, run over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.events.facts import filter_with_user_and_time
from roamlens.events.locate import located_events, sightings
from roamlens.sources.snapshot import Snapshot
from roamlens.visits import homes, population, travel


def _load_sightings(snapshot: Snapshot) -> DataFrame:
    return filter_with_user_and_time(sightings(snapshot.events, snapshot.zones))


def _load_spans(snapshot: Snapshot) -> DataFrame:
    return homes.extend_to_streak_start(
        homes.build_daily_spans(_load_sightings(snapshot))
    )


def actual_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest city and home city."""
    return homes.user_cities(_load_spans(Snapshot(spark, folder))).drop("zone_id")


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one visit per user, city and day."""
    snapshot = Snapshot(spark, folder)
    return homes.daily_visits(
        filter_with_user_and_time(located_events(snapshot.events, snapshot.zones))
    )


def visit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every streak of consecutive days that a user spent in a city."""
    return homes.aggregate_streaks(_load_spans(Snapshot(spark, folder)))


def home_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of home city changes for each user."""
    return homes.build_home_history(_load_spans(Snapshot(spark, folder)))


def home_rule_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize home city assignments for each streak length threshold up to 60 days."""
    return homes.sweep_home_days(_load_spans(Snapshot(spark, folder)))


def city_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's itinerary, with one row per run of consecutive events in a city."""
    snapshot = Snapshot(spark, folder)
    return travel.build_city_runs(
        travel.build_city_timeline(snapshot.events, snapshot.zones, counted=True)
    )


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find round trips from each user's home city, with the cities visited."""
    snapshot = Snapshot(spark, folder)
    return travel.find_round_trips(
        travel.build_city_timeline(snapshot.events, snapshot.zones)
    )


def city_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly origin-destination matrix of moves between cities."""
    snapshot = Snapshot(spark, folder)
    return travel.compute_city_flows(
        travel.build_city_timeline(snapshot.events, snapshot.zones)
    )


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find three-city routes taken by multiple users."""
    snapshot = Snapshot(spark, folder)
    return travel.find_frequent_routes(
        travel.build_city_timeline(snapshot.events, snapshot.zones)
    )


def city_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count residents and visitors per city and month, with the most common visitor origin."""
    return population.count_city_visitors(_load_sightings(Snapshot(spark, folder)))


def city_daily_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users in each city at the end of each day."""
    snapshot = Snapshot(spark, folder)
    return population.compute_daily_population(
        _load_sightings(snapshot), snapshot.period
    )
