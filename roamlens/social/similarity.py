"""Similarity and overlap metrics for users and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    desc,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    log,
    size,
    sort_array,
    when,
)

from roamlens.operators.overlap import jaccard, find_overlapping_pairs
from roamlens.operators.ranking import top_n_per_group
from roamlens.operators.skew import Lookup, block_join
from roamlens.scratch import materialize, materialize_with_count
from roamlens.social.relations import PAIR_KEYS

# Spark's default of 2^12 registers gives a standard error of 1.6% in about 2 kB per channel.
HLL_PRECISION = 12
MAX_BROADCAST_SKETCHES = 30_000
COLLECTOR_CHANNELS = 1_000


def _materialize_memberships(df: DataFrame, owner: str, item: str) -> DataFrame:
    return materialize(df.select(owner, item).toDF("owner", "item"), "memberships")


def find_similar_subscribers(follows: DataFrame, min_channels: int = 3) -> DataFrame:
    """Find user pairs who share at least `min_channels` channels, with their Jaccard similarity."""
    pairs = find_overlapping_pairs(
        _materialize_memberships(follows, "user_id", "channel_id"), min_channels
    )
    return pairs.select("left", "right", "shared", jaccard()).toDF(
        *PAIR_KEYS, "shared_channels", "jaccard"
    )


def compute_channel_overlap(
    follows: DataFrame, min_users: int = 2, count: int = 5
) -> DataFrame:
    """For each channel, return the top `count` channels by Jaccard similarity of their audiences.

    A few *collectors* (users following more than `COLLECTOR_CHANNELS` channels) could produce a
    near cross join of channels. Among channels with the same collectors, however, only the smallest
    can reach the top ranks through collectors alone. Collector-based pairs are therefore generated
    only for those candidates, and the result is still exact.
    """
    follows = materialize(follows.select("user_id", "channel_id"), "follows")
    high_degree_users = (
        follows.groupBy("user_id").count().filter(col("count") > COLLECTOR_CHANNELS)
    )
    collectors = Lookup(
        high_degree_users.selectExpr("user_id", "user_id AS collector"), "user_id"
    )
    flagged = collectors.join(follows, "left")
    channel_aggs = F.count("*").alias("size"), sort_array(
        collect_list("collector")
    ).alias("ids")
    channels = Lookup(flagged.groupBy("channel_id").agg(*channel_aggs), "channel_id")

    def build_channel_pairs(
        left: DataFrame, right: DataFrame, weight: int
    ) -> DataFrame:
        right = right.selectExpr("user_id", "channel_id AS other_channel")
        pairs = block_join(left, right, ["user_id"]).filter(
            "channel_id != other_channel"
        )
        return pairs.select("channel_id", "other_channel", lit(weight).alias("shared"))

    regular_follows = flagged.filter("collector is null")
    collector_follows = flagged.filter("collector is not null")
    matches = build_channel_pairs(regular_follows, regular_follows, 1)
    if collectors.size:
        smallest_channels = top_n_per_group(
            channels.table, ["ids"], ["size", "channel_id"], count + 1, "seat"
        )
        candidate_follows = Lookup(smallest_channels, "channel_id").join(
            collector_follows, "semi"
        )
        matches = matches.union(
            build_channel_pairs(collector_follows, candidate_follows, 0)
        )
    pairs = matches.groupBy("channel_id", "other_channel").agg(
        F.sum("shared").alias("shared")
    )
    pairs = channels.join(
        materialize(pairs, "channel-pairs"), size="left_size", ids="left_ids"
    )
    scored_pairs = (
        channels.join(pairs, channel_id="other_channel", size="right_size")
        .withColumn("shared", col("shared") + size(array_intersect("left_ids", "ids")))
        .filter(col("shared") >= min_users)
        .withColumns({"shared_users": col("shared"), "jaccard": jaccard()})
    )
    order_by = [desc("jaccard"), "other_channel"]
    return top_n_per_group(
        scored_pairs, ["channel_id"], order_by, count, "channel_rank"
    ).select("channel_id", "channel_rank", "other_channel", "shared_users", "jaccard")


def common_contacts(contacts: DataFrame, min_contacts: int = 2) -> DataFrame:
    """Find pairs who share at least `min_contacts` contacts, with their Adamic-Adar `score`.

    Each common contact contributes 1 / log(degree), so high-degree contacts count for less.
    """
    edges = _materialize_memberships(contacts, "user_id", "contact")
    degrees = edges.groupBy("item").count().filter("count > 1")
    weights = Lookup(degrees.select("item", (1 / log("count")).alias("weight")), "item")
    pairs = find_overlapping_pairs(
        materialize(weights.join(edges), "memberships"), min_contacts
    )
    return pairs.select("left", "right", "shared", "weight").toDF(
        *PAIR_KEYS, "common_contacts", "score"
    )


def estimate_channel_peers(follows: DataFrame) -> DataFrame:
    """Count each user's `channels` and estimate how many other users follow any of them.

    Each channel's audience is a HyperLogLog sketch, and a user's peers are estimated from the union
    of their channels' sketches. Large channels have both large sketches and hot keys. The size
    threshold bounds how many there can be, so their sketches are broadcast and merged after the
    shuffle by user.
    """
    follows, follow_count = materialize_with_count(follows, "follows")
    audiences = follows.groupBy("channel_id").agg(
        hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"),
        (F.count("*") > follow_count / MAX_BROADCAST_SKETCHES).alias("is_large"),
    )
    audiences = materialize(audiences, "audiences")
    large_channels = broadcast(audiences.filter("is_large"))
    small_channel_follows = follows.join(large_channels, "channel_id", "anti").join(
        audiences, "channel_id"
    )
    user_sketches = (
        follows.join(large_channels, "channel_id", "semi")
        .unionByName(small_channel_follows, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("channels"),
            hll_union_agg("sketch").alias("small"),
            collect_list(when(isnull("sketch"), col("channel_id"))).alias("large_ids"),
        )
    )
    approx_user_count = hll_sketch_estimate(
        hll_union(hll_union_agg("small"), hll_union_agg("sketch"))
    )
    return (
        user_sketches.withColumn("channel_id", explode_outer("large_ids"))
        .join(large_channels, "channel_id", "left")
        .groupBy("user_id", "channels")
        .agg(greatest(approx_user_count - 1, lit(0)).alias("peers"))
    )
