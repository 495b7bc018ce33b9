"""Entry points that train and evaluate the models on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.events.facts import deduplicate_core_events
from roamlens.events.locate import located_events
from roamlens.functions.times import DateRange
from roamlens.mobility.tracks import build_tracks
from roamlens.models import (
    channels,
    forecast,
    friend_links,
    next_city,
    regions,
    segments,
    spoofing,
)
from roamlens.models.reviews import compute_review_scores
from roamlens.plans.marts import zone_mart
from roamlens.sources.snapshot import Snapshot
from roamlens.visits.travel import build_city_timeline, get_numbered_moves
from roamlens.zones.activity import daily_counts

HOLDOUT_DAYS = 28
FORECAST_DAYS = 14


def next_city_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the destination of each move in the last four weeks, training on earlier moves."""
    snapshot = Snapshot(spark, folder)
    all_moves = get_numbered_moves(build_city_timeline(snapshot.events, snapshot.zones))
    return next_city.predict_holdout_moves(
        all_moves, snapshot.period.before_end(HOLDOUT_DAYS)
    )


def friend_link_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score friend suggestions as of four weeks ago and flag pairs that later exchanged messages."""
    snapshot = Snapshot(spark, folder)
    history = DateRange(snapshot.period.first, snapshot.period.before_end(HOLDOUT_DAYS))
    return friend_links.score_holdout_suggestions(snapshot.events, history)


def channel_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten channels per user as of four weeks ago and flag those later followed."""
    snapshot = Snapshot(spark, folder)
    return channels.backtest_recommendations(
        snapshot.events, snapshot.period.before_end(HOLDOUT_DAYS)
    )


def zone_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual daily events per zone and out-of-sample forecasts for the last two weeks."""
    snapshot = Snapshot(spark, folder)
    daily = daily_counts(
        located_events(snapshot.events, snapshot.zones), snapshot.zones, snapshot.period
    )
    return forecast.forecast(daily, snapshot.period.before_end(FORECAST_DAYS))


def mobility_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by activity and mobility."""
    snapshot = Snapshot(spark, folder)
    timeline = build_city_timeline(snapshot.events, snapshot.zones, counted=True)
    return segments.with_segments(segments.build_user_features(timeline))


def zone_centres_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Fit zone centres to observed event locations."""
    snapshot = Snapshot(spark, folder)
    return regions.fit_centres(deduplicate_core_events(snapshot.events), snapshot.zones)


def zone_redraw(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster grid cells into contiguous regions based on user movement and messaging."""
    snapshot = Snapshot(spark, folder)
    return regions.build_regions(snapshot.events, snapshot.zones)


def spoofed_position_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account for automated or spoofed movement and include the underlying signals."""
    snapshot = Snapshot(spark, folder)
    return spoofing.compute_spoofing_scores(
        build_tracks(snapshot.events), snapshot.zones
    )


def account_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict how likely moderators are to label each account in either event feed as automated."""
    snapshot = Snapshot(spark, folder)
    return compute_review_scores(
        build_tracks(snapshot.events.union(snapshot.api_events)),
        snapshot.zones,
        snapshot.reviews,
    )


def zone_mart_without_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zone mart, excluding events from accounts suspected of automation or spoofing."""
    snapshot = Snapshot(spark, folder)
    scores = spoofing.compute_spoofing_scores(
        build_tracks(snapshot.events), snapshot.zones
    )
    return zone_mart(spoofing.exclude_suspects(snapshot.events, scores), snapshot.zones)
