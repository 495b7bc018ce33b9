"""Friend suggestions: nearby users who share a channel and have never exchanged a message.

Followers are joined on channel *and* location together, which avoids enumerating every pair in a
large channel or a dense area. Rankings and counts avoid enumerating even the matching pairs: users
with identical coordinates and channels are grouped and matched as a single *circle*.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from roamlens.events.facts import filter_delivered_by
from roamlens.events.locate import Zones
from roamlens.functions.geo import distance_km
from roamlens.mobility.positions import NEARBY_KM, last_positions, spots
from roamlens.operators.proximity import build_neighbour_groups, join_within_radius
from roamlens.operators.ranking import top_n_per_group
from roamlens.operators.skew import HotKeys, Lookup
from roamlens.scratch import materialize
from roamlens.social.relations import (
    PAIR_KEYS,
    canonical_pair,
    symmetrize_pairs,
    get_first_exchanges,
    follows,
)

BACKTEST_BANDS_M = (250, 500, 1000)


def with_ranked_zones(
    positions: DataFrame, zones: Zones, by: Sequence[str] = ()
) -> DataFrame:
    """Add `zone_id` and `zone_rank`, which ranks a user's positions by distance to their zone."""
    distance_window = Window.partitionBy(*by, "user_id").orderBy(
        "distance_km", "zone_id"
    )
    zone_rank = F.rank().over(distance_window).alias("zone_rank")
    return zones.locate(positions).select(*positions.columns, "zone_id", zone_rank)


def find_nearby_follower_pairs(
    subscriptions: DataFrame,
    positions: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find nearby user pairs who share a channel, with `distance_km` and `extra_aggs`.

    `extra_aggs` are evaluated over each pair's joined rows, which contain `channel_id` and the
    remaining columns of both users in the `left` and `right` structs.
    """
    followers = Lookup(positions.drop("position_ts"), *by, "user_id").join(
        subscriptions
    )
    followers = materialize(followers, "followers")
    user_cols = [
        col(f"{side}.user_id").alias(f"user_{side}") for side in ("left", "right")
    ]
    return (
        join_within_radius(followers, followers, NEARBY_KM, on=[*by, "channel_id"])
        .filter("left.user_id < right.user_id")
        .groupBy(*by, *user_cols)
        .agg(F.min("distance_km").alias("distance_km"), *extra_aggs)
    )


def left_user_zone() -> Column:
    """Return an aggregate for the `zone_id` closest to any matching position of the left user."""
    return min_by("left.zone_id", "left.zone_rank").alias("zone_id")


def find_suggested_pairs(
    events: DataFrame, positions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Find nearby follower pairs who have never exchanged a message."""
    pairs = find_nearby_follower_pairs(follows(events), positions, *extra_aggs)
    return pairs.join(get_first_exchanges(events), PAIR_KEYS, "anti")


def explode_as_of_dates(events: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Replicate each row for every `as_of` date by which it had arrived.

    This produces several point-in-time views from a single scan.
    """
    exploded = filter_delivered_by(events, max(as_of_dates)).withColumn(
        "as_of", explode(lit(list(as_of_dates)))
    )
    return exploded.filter("folder_date <= as_of")


def circles(
    subscriptions: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group users with identical coordinates and channels into circles, keyed by lowest user id.

    Return two DataFrames. The first maps each `user_id` to its `circle`. The second lists nearby
    circle pairs (`user_left` <= `user_right`) with their shared `channels`, `distance_km` and
    number of user `pairs`.
    """
    user_channels = subscriptions.groupBy("user_id").agg(
        sort_array(collect_list("channel_id"))
    )
    users = user_channels.toDF("user_id", "channels").join(positions, "user_id")
    users = materialize(
        users.selectExpr("user_id", "struct(lat, lon, channels) AS traits"), "users"
    )
    circle_aggs = F.min("user_id").alias("circle"), count("*").alias("weight")
    circle_lookup = Lookup(users.groupBy("traits").agg(*circle_aggs), "traits")
    circle_channels = circle_lookup.table.selectExpr(
        "circle",
        "weight",
        "traits.lat",
        "traits.lon",
        "explode(traits.channels) AS channel",
    )
    pair_count = when(
        col("left.circle") < col("right.circle"),
        col("left.weight") * col("right.weight"),
    ).otherwise(expr("left.weight * (left.weight - 1) div 2"))
    circle_pairs = (
        join_within_radius(circle_channels, circle_channels, NEARBY_KM, on=["channel"])
        .filter((col("left.circle") <= col("right.circle")) & (pair_count > 0))
        .groupBy(
            *canonical_pair("left.circle", "right.circle"), pair_count.alias("pairs")
        )
        .agg(
            sort_array(collect_list("channel")).alias("channels"),
            F.min("distance_km").alias("distance_km"),
        )
    )
    return materialize(
        circle_lookup.join(users).select("user_id", "circle"), "members"
    ), materialize(circle_pairs, "circles")


def get_top_suggestions(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's top suggestions, ranked by most shared channels, then shortest distance.

    Members of a circle share one ranking and exclude only themselves and users they have exchanged
    messages with. Each circle therefore gets a single candidate list, sized for the member with
    the most exclusions.
    """
    positions = Lookup(last_positions(events).drop("position_ts"), "user_id")
    members, circle_pairs = circles(follows(events), positions.table)
    messaged_pairs = materialize(
        _find_nearby_messaged_pairs(events, positions).select(*PAIR_KEYS), "writers"
    )
    exclusions = symmetrize_pairs(messaged_pairs, "other_user")
    user_limits = members.join(
        exclusions.groupBy("user_id").count(), "user_id", "left"
    ).select(
        "user_id", "circle", (zeroifnull("count") + top_n + 1).cast("int").alias("need")
    )
    circle_limits = Lookup(
        user_limits.groupBy("circle").agg(F.max("need").alias("need")), "circle"
    )

    def select_top_candidates(candidates: DataFrame, tie_breaker: str) -> DataFrame:
        order_by = [size("channels").desc(), "distance_km", tie_breaker]
        rank = row_number().over(Window.partitionBy("circle").orderBy(*order_by))
        return candidates.withColumn("place", rank).filter("place <= need")

    directed_pairs = array_distinct(
        array(array(*PAIR_KEYS), array(*reversed(PAIR_KEYS)))
    )
    candidates = circle_pairs.withColumn("ends", explode(directed_pairs)).selectExpr(
        "ends[0] AS circle", "ends[1] AS other_circle", "channels", "distance_km"
    )
    # Each higher-ranked circle supplies at least one better candidate, so fewer are needed here.
    member_ranks = explode(sequence(lit(1), col("need") - col("place") + 1))
    candidates = select_top_candidates(
        circle_limits.join(candidates), "other_circle"
    ).withColumn("seat", member_ranks)
    max_limit = circle_limits.table.agg(F.max("need")).first()[0] or 1
    other_members = members.toDF("other_user", "other_circle")
    ranked_members = top_n_per_group(
        other_members, ["other_circle"], ["other_user"], max_limit, "seat"
    )
    circle_candidates = select_top_candidates(
        Lookup(ranked_members, "other_circle", "seat").join(candidates), "other_user"
    ).drop("need")
    required_ranks = user_limits.withColumn("place", explode(sequence(lit(1), "need")))
    user_candidates = Lookup(circle_candidates, "circle", "place").join(required_ranks)
    eligible_pairs = user_candidates.filter("user_id != other_user").join(
        exclusions, exclusions.columns, "anti"
    )
    return top_n_per_group(
        eligible_pairs, ["user_id"], ["place"], top_n, "suggestion_rank"
    ).select("user_id", "suggestion_rank", "other_user", "channels", "distance_km")


def _find_nearby_messaged_pairs(events: DataFrame, positions: Lookup) -> DataFrame:
    """Find user pairs within `NEARBY_KM` who have exchanged a message."""
    messaged_pairs = positions.join(
        get_first_exchanges(events), user_id="user_left", lat="y", lon="x"
    )
    messaged_pairs = positions.join(messaged_pairs, user_id="user_right").select(
        *PAIR_KEYS,
        "first_folder",
        distance_km("y", "x", "lat", "lon").alias("distance_km"),
    )
    return messaged_pairs.filter(col("distance_km") <= NEARBY_KM)


def diff_suggestions(
    events: DataFrame, zones: Zones, old_day: date, new_day: date
) -> DataFrame:
    """Return the suggestions that changed between two dates, with the reason in `change_type`."""
    by = ["as_of"]
    history = explode_as_of_dates(events, [old_day, new_day])
    positions = with_ranked_zones(last_positions(history, by), zones, by)

    def get_zone_as_of(day: date) -> Column:
        not_yet_messaged = col("first_folder").isNull() | (col("first_folder") > day)
        return F.max(when((col("as_of") == day) & not_yet_messaged, col("zone_id")))

    old_zone = col("old_zone")
    new_zone = col("new_zone")
    change_type = (
        when(old_zone.isNull(), "added")
        .when(new_zone.isNotNull(), "rezoned")
        .when(col("first_folder") <= new_day, "messaged")
        .otherwise("moved_apart")
    )
    return (
        find_nearby_follower_pairs(
            follows(history, by), positions, left_user_zone(), by=by
        )
        .join(get_first_exchanges(events), PAIR_KEYS, "left")
        .groupBy(*PAIR_KEYS, "first_folder")
        .agg(
            get_zone_as_of(old_day).alias("old_zone"),
            get_zone_as_of(new_day).alias("new_zone"),
        )
        .filter(~old_zone.eqNullSafe(new_zone))
        .select(*PAIR_KEYS, change_type.alias("change_type"), old_zone, new_zone)
    )


def backtest(events: DataFrame, cutoff: date) -> DataFrame:
    """Measure how often nearby pairs with no messages as of `cutoff` messaged afterwards.

    Results are grouped by distance band and shared channel count. Only pairs who messaged are
    enumerated. All nearby pairs are first counted in aggregate as sharing no channels, pairs from
    nearby circles are reassigned to their shared channel count, and pairs who had already messaged
    are subtracted.
    """
    history = filter_delivered_by(events, cutoff)
    positions = Lookup(last_positions(history).drop("position_ts"), "user_id")
    radii_km = [metres / 1000 for metres in BACKTEST_BANDS_M]
    members, circle_pairs = circles(follows(history), positions.table)

    circle_lookup = Lookup(members, "user_id")
    messaged_pairs = circle_lookup.join(
        _find_nearby_messaged_pairs(events, positions), "left", user_id="user_left"
    )
    messaged_pairs = circle_lookup.join(
        messaged_pairs, "left", user_id="user_right", circle="other_circle"
    )
    # Users without channels have no circle. Fall back to their user id, which matches no circle.
    circle_keys = {"circle": coalesce("circle", "user_left")}
    circle_keys["other_circle"] = coalesce("other_circle", "user_right")
    messaged_pairs = messaged_pairs.withColumns(circle_keys).select(
        *canonical_pair(*circle_keys), "first_folder", "distance_km"
    )
    messaged_pairs = HotKeys.of(messaged_pairs, PAIR_KEYS).join(
        messaged_pairs, circle_pairs.select(*PAIR_KEYS, "channels"), "left"
    )

    band = sum((col("distance_km") > radius).cast("int") for radius in radii_km).alias(
        "band"
    )
    shared_channels = least(zeroifnull(array_size("channels")), lit(2))
    zero = lit(0)
    messaged_after_cutoff = (col("first_folder") > cutoff).cast("long")
    count_deltas = (
        _count_nearby_pairs(positions.table, radii_km).select(
            "band", zero, "pairs", zero
        ),
        circle_pairs.select(band, zero, -col("pairs"), zero),
        circle_pairs.select(band, shared_channels, "pairs", zero),
        messaged_pairs.select(
            band, shared_channels, messaged_after_cutoff - 1, messaged_after_cutoff
        ),
    )
    return (
        reduce(DataFrame.union, count_deltas)
        .toDF("band", "shared_channels", "pairs", "connected")
        .groupBy(
            get(lit(list(BACKTEST_BANDS_M)), "band").alias("band_m"), "shared_channels"
        )
        .agg(F.sum("pairs").alias("pairs"), F.sum("connected").alias("connected"))
        .filter("pairs > 0")
        .withColumn("rate", col("connected") / col("pairs"))
    )


def _count_nearby_pairs(positions: DataFrame, radii_km: Sequence[float]) -> DataFrame:
    locations = spots(positions)
    neighbours_by_band = build_neighbour_groups(locations, radii_km).groupBy(
        "id", "band"
    )
    neighbour_count = col("around") - when(col("band") == 0, 1).otherwise(0)
    return (
        neighbours_by_band.agg(F.sum("weight").alias("around"))
        .join(locations, "id")
        .groupBy("band")
        .agg(shiftright(F.sum(col("weight") * neighbour_count), 1).alias("pairs"))
    )
