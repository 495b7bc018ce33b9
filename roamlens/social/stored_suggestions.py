"""Incrementally maintained friend suggestions that handle arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from roamlens.events.locate import Zones
from roamlens.mobility.positions import NEARBY_KM, latest, get_reported_positions
from roamlens.operators.proximity import around, join_within_radius
from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize
from roamlens.session import run_concurrently
from roamlens.social.relations import (
    PAIR_KEYS,
    canonical_pair,
    get_first_exchanges,
    follows,
)
from roamlens.sources.state_table import StateTable

_FIELDS = ("message_from", "message_to", "user", "datetime", "subscription_channel")


def select_suggestion_inputs(events: DataFrame) -> DataFrame:
    """Select the rows and event fields needed to compute suggestions."""
    filtered = events.filter("event.user is not null or event.message_to is not null")
    return filtered.withColumn(
        "event", struct(*(f"event.{field}" for field in _FIELDS))
    )


class StoredSuggestions:
    """State tables for suggestions and the positions, follows and exchanges they derive from.

    Only users who moved or subscribed are rematched, and only against nearby users. The amount of
    data written by an update is proportional to those changes.
    """

    def __init__(self, spark: SparkSession, zones: Zones, path: str):
        self.spark, self.zones = spark, zones
        pair_schema = "user_left bigint, user_right bigint"
        position_schema = (
            "user_id bigint, lat double, lon double, position_ts timestamp_ntz"
        )
        follow_schema = "user_id bigint, channel_id bigint"
        suggestion_schema = f"{pair_schema}, zone_id bigint, distance_km double"
        self.positions = StateTable(
            spark, f"{path}/positions", position_schema, ["user_id"]
        )
        self.follows = StateTable(
            spark, f"{path}/follows", follow_schema, ["user_id", "channel_id"]
        )
        self.exchanges = StateTable(spark, f"{path}/exchanges", pair_schema, PAIR_KEYS)
        self.suggestions = StateTable(
            spark, f"{path}/suggestions", suggestion_schema, PAIR_KEYS
        )

    def read(self) -> DataFrame:
        return self.suggestions.read()

    def update(self, events: DataFrame, version: int) -> None:
        """Apply a batch of events from `select_suggestion_inputs`.

        The latest version can safely be rerun, including after an interruption. `events` is read
        several times, so materialize it first if it is expensive to compute.
        """
        new_positions = get_reported_positions(events)
        new_follows = follows(events)
        new_exchanges = get_first_exchanges(events).select(*PAIR_KEYS)
        changed_ids = (
            new_positions.select("user_id")
            .union(new_follows.select("user_id"))
            .distinct()
        )
        changed_users = Lookup(changed_ids.withColumn("changed", lit(True)), "user_id")
        updated_positions = latest(
            changed_users.join(self.positions.read(before=version), "semi").union(
                new_positions
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.positions.upsert(updated_positions, version),
            lambda: self.follows.upsert(new_follows, version),
            lambda: self.exchanges.upsert(new_exchanges, version),
        )

        positions = self.positions.read().drop("position_ts")
        nearby_users = Lookup(
            around(positions, changed_users.join(positions, "semi"), NEARBY_KM),
            "user_id",
        )
        followers = materialize(
            changed_users.join(nearby_users.join(self.follows.read()), "left"),
            "followers",
        )
        new_suggestions = self._match(followers).join(
            self.exchanges.read(), PAIR_KEYS, "anti"
        )
        previous_pairs = self.suggestions.read(before=version).select(*PAIR_KEYS)
        stale_pairs = previous_pairs.join(new_exchanges, PAIR_KEYS, "semi")
        for user_col in PAIR_KEYS:
            stale_pairs = stale_pairs.unionByName(
                changed_users.join(previous_pairs, "semi", user_id=user_col)
            )
        self.suggestions.upsert(new_suggestions, version, removed=stale_pairs)

    def _match(self, followers: DataFrame) -> DataFrame:
        """Find nearby follower pairs where at least one user changed, with the left user's zone."""
        is_canonical = col("left.user_id") < col("right.user_id")
        left_user = when(is_canonical, col("left")).otherwise(col("right"))
        pairs = (
            join_within_radius(
                followers.filter("changed"), followers, NEARBY_KM, ["channel_id"]
            )
            .filter(is_canonical | isnull("right.changed"))
            .groupBy(*canonical_pair("left.user_id", "right.user_id"))
            .agg(
                F.min(left_user["lat"]).alias("lat"),
                F.min(left_user["lon"]).alias("lon"),
                F.min("distance_km").alias("apart_km"),
            )
        )
        pair_distance = col("apart_km").alias("distance_km")
        return self.zones.locate(pairs).select(*PAIR_KEYS, "zone_id", pair_distance)
