"""Last known user positions, neighbour search and density-based clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from roamlens.functions.geo import has_position
from roamlens.operators.components import connected_components
from roamlens.operators.nearest import NearestPlace
from roamlens.operators.proximity import build_neighbour_groups, join_within_radius
from roamlens.operators.ranking import first_per_group, top_n_per_group
from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize

NEARBY_KM = 1.0

_POSITION_COLUMNS = ("lat", "lon")


def get_reported_positions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select `user_id`, `lat`, `lon` and `position_ts` from events of any type.

    Rows need a position, `event.user` and `event.datetime`. Sender ids, reactor ids and message
    timestamps are not used as fallbacks.
    """
    user = col("event.user")
    timestamp = col("event.datetime")
    return events.filter(
        has_position() & user.isNotNull() & timestamp.isNotNull()
    ).select(*by, user.alias("user_id"), "lat", "lon", timestamp.alias("position_ts"))


def latest(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per user, breaking ties by lowest `lat`, then `lon`."""
    return first_per_group(
        positions, [*by, "user_id"], [desc("position_ts"), *_POSITION_COLUMNS]
    )


def last_positions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each user's last known position."""
    return latest(get_reported_positions(events, by), by)


def all_last_positions(events: DataFrame) -> DataFrame:
    """Return all distinct positions that each user reported at their latest timestamp."""
    recency = rank().over(Window.partitionBy("user_id").orderBy(desc("position_ts")))
    ranked = get_reported_positions(events).distinct().withColumn("recency", recency)
    return ranked.filter("recency = 1").drop("recency")


def spots(positions: DataFrame) -> DataFrame:
    """Return distinct positions with their user count as `weight` and lowest user id as `id`."""
    totals = positions.groupBy(*_POSITION_COLUMNS).agg(
        F.min("user_id").alias("id"), count("*").alias("weight")
    )
    return materialize(totals, "spots")


def _add_nearby_user_count(points: DataFrame, radius_km: float) -> DataFrame:
    groups = build_neighbour_groups(points, [radius_km])
    return points.join(groups.groupBy("id").agg(F.sum("weight").alias("around")), "id")


def find_nearby_users(positions: DataFrame, radius_km: float = NEARBY_KM) -> DataFrame:
    """Count each user's neighbours within the radius and find the nearest user at any distance."""
    positions = materialize(
        positions.select("user_id", *_POSITION_COLUMNS), "positions"
    )
    density = _add_nearby_user_count(spots(positions), radius_km)
    counts = density.select(*_POSITION_COLUMNS, (col("around") - 1).alias("neighbours"))
    # Only the two lowest user ids at each position can be anyone's nearest neighbour.
    candidates = top_n_per_group(
        positions, _POSITION_COLUMNS, ["user_id"], 2, "place"
    ).drop("place")
    user_index = NearestPlace(
        candidates.toDF("nearest_user", "y", "x"), "nearest_user", "y", "x"
    )
    nearest = user_index.join(positions, other_than="user_id").select(
        "user_id", "nearest_user", col("distance_km").alias("nearest_km")
    )
    return (
        Lookup(counts, *_POSITION_COLUMNS)
        .join(positions)
        .drop(*_POSITION_COLUMNS)
        .join(nearest, "user_id", "left")
    )


def cluster_positions(
    positions: DataFrame, radius_km: float = NEARBY_KM, min_users: int = 5
) -> DataFrame:
    """Cluster user positions with DBSCAN.

    A user is a core point if at least `min_users` are within the radius, including themselves.
    Connected core points form a cluster, labelled with their lowest id. Other users are assigned
    to the cluster of the nearest core point within the radius, if any.
    """
    positions = materialize(
        positions.select("user_id", *_POSITION_COLUMNS), "positions"
    )
    points = _add_nearby_user_count(spots(positions), radius_km)
    points = materialize(
        points.withColumn("is_core", col("around") >= min_users), "density"
    )
    core = points.filter("is_core")
    non_core = points.filter("not is_core")
    edges = (
        build_neighbour_groups(core, [radius_km])
        .select("id", "witness")
        .toDF("source", "target")
    )
    clusters = connected_components(edges).select(
        "node", col("component_id").alias("cluster_id")
    )
    nearby_core = join_within_radius(non_core, core, radius_km).select(
        "left.id", col("right.id").alias("node"), "distance_km"
    )
    border = first_per_group(nearby_core, ["id"], ["distance_km", "node"]).drop(
        "distance_km"
    )
    membership = (
        core.select("id", col("id").alias("node")).union(border).join(clusters, "node")
    )
    labels = Lookup(points.join(membership, "id", "left"), *_POSITION_COLUMNS)
    sizes = labels.table.groupBy("cluster_id").agg(
        F.sum("weight").alias("cluster_size")
    )
    labelled = Lookup(sizes, "cluster_id").join(labels.join(positions), "left")
    return labelled.select("user_id", "is_core", "cluster_id", "cluster_size")
