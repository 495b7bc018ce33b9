"""Social graph reports that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.events.locate import sightings
from roamlens.mobility.positions import last_positions
from roamlens.operators.components import connected_components
from roamlens.social import graph, relations, separation, similarity, suggestions
from roamlens.social.relations import PAIR_KEYS
from roamlens.sources.snapshot import Snapshot
from roamlens.visits.homes import (
    build_daily_spans,
    extend_to_streak_start,
    get_home_cities,
)


def messaged_pairs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return user pairs with messages between them and the message count in each direction."""
    return relations.aggregate_messaged_pairs(Snapshot(spark, snapshot_dir).events)


def similar_subscribers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find user pairs who share at least three channels, regardless of location."""
    return similarity.find_similar_subscribers(
        relations.follows(Snapshot(spark, snapshot_dir).events)
    )


def channel_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each channel, return the five channels with the most similar audience."""
    return similarity.compute_channel_overlap(
        relations.follows(Snapshot(spark, snapshot_dir).events)
    )


def channel_peers_approx(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate how many other users share a channel with each user."""
    return similarity.estimate_channel_peers(
        relations.follows(Snapshot(spark, snapshot_dir).events)
    )


def friends_of_friends(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find user pairs who share several contacts but have never messaged each other."""
    events = Snapshot(spark, snapshot_dir).events
    candidate_pairs = similarity.common_contacts(relations.contacts(events))
    return candidate_pairs.join(
        relations.get_first_exchanges(events), PAIR_KEYS, "anti"
    )


def friend_suggestions_top(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five friend suggestions for each user, with the shared channels."""
    return suggestions.get_top_suggestions(Snapshot(spark, snapshot_dir).events)


def pair_mart_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the suggestions added, removed or rezoned since the run a week earlier."""
    snapshot = Snapshot(spark, snapshot_dir)
    as_of_dates = snapshot.period.before_end(7), snapshot.period.last
    return suggestions.diff_suggestions(snapshot.events, snapshot.zones, *as_of_dates)


def suggestion_backtest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure how often nearby pairs with no messages as of four weeks ago have messaged since."""
    snapshot = Snapshot(spark, snapshot_dir)
    return suggestions.backtest(snapshot.events, snapshot.period.before_end(28))


def suggestion_hops(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the degrees of separation between the two users in each friend suggestion."""
    events = Snapshot(spark, snapshot_dir).events
    pairs = suggestions.find_suggested_pairs(events, last_positions(events)).select(
        *PAIR_KEYS
    )
    return separation.with_hops(pairs, relations.contacts(events))


def contact_components(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the connected components of users linked by mutual messages."""
    edges = relations.get_contact_pairs(Snapshot(spark, snapshot_dir).events).toDF(
        "source", "target"
    )
    return connected_components(edges).withColumnRenamed("node", "user_id")


def contact_communities(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Detect communities in the contact graph."""
    return graph.detect_communities(
        relations.contacts(Snapshot(spark, snapshot_dir).events)
    )


def user_influence(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score users by their PageRank in the message graph."""
    return graph.influence(
        relations.count_messages(Snapshot(spark, snapshot_dir).events)
    )


def home_from_contacts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return home cities, inferring them from contacts for users without a long enough streak."""
    snapshot = Snapshot(spark, snapshot_dir)
    homes = get_home_cities(
        extend_to_streak_start(
            build_daily_spans(sightings(snapshot.events, snapshot.zones))
        )
    )
    return graph.propagate_home_cities(homes, relations.contacts(snapshot.events))
