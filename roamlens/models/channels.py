"""Channel recommendations based on association rules between co-followed channels."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    stack,
    when,
    zeroifnull,
)

from roamlens.events.facts import filter_delivered_by
from roamlens.operators.overlap import find_overlapping_pairs
from roamlens.operators.ranking import with_global_rank, top_n_per_group
from roamlens.operators.skew import Lookup, block_join
from roamlens.scratch import materialize, materialize_with_metric
from roamlens.social.relations import follows

MIN_SUPPORT = 2
# Pseudo-count added to each channel's follower count to shrink the confidence of small channels.
SHRINKAGE = 10
# The most popular channel gets a boost comparable to one weak rule.
POPULARITY_WEIGHT = 0.02
# Number of rules read per channel in the first pass. Affects performance only, never the result.
FIRST_DEPTH = 32

_DEPTH_GROWTH_FACTOR = 4
# Widens score bounds by more than the rounding error.
_SCORE_TOLERANCE = 1e-9
_FOLLOW_KEY = ["user_id", "channel_id"]
# During scoring, channels are identified by their popularity rank (`place`).
_CANDIDATE_KEY = ["user_id", "place"]


def mine_association_rules(user_follows: DataFrame) -> DataFrame:
    """Mine association rules from `channel_id` to `target`.

    Confidence is the smoothed fraction of the channel's followers who also follow the target.
    """
    followers = user_follows.select("channel_id", "user_id").toDF("owner", "item")
    directions = stack(
        lit(2), "left", "right", "left_size", "right", "left", "right_size"
    )
    return (
        find_overlapping_pairs(followers, MIN_SUPPORT)
        .select(directions.alias("channel_id", "target", "size"), "shared")
        .select("channel_id", "target", col("shared") / (col("size") + SHRINKAGE))
        .toDF("channel_id", "target", "confidence")
    )


def recommend(
    user_follows: DataFrame, count: int = 10, min_confidence: float = 0.0
) -> DataFrame:
    """Return the `count` highest-scoring channels that each user does not already follow.

    A channel's score is the total confidence of the rules that lead to it from the user's channels,
    plus a small popularity boost. All rules are used unless `min_confidence` is raised.

    A large channel has many followers and many rules, so joining them all is too expensive. As in
    Fagin's threshold algorithm, rules are read in descending order of confidence until the rest
    cannot move another channel into the user's top results. The remaining rules are then looked up
    only for the shortlisted candidates, so ranks and scores are exact.
    """
    user_follows = materialize(user_follows, "follows")
    follower_counts = user_follows.groupBy("channel_id").agg(
        F.count("*").alias("followers")
    )
    ranks = with_global_rank(follower_counts, "followers", "channel_id", "place").drop(
        "followers"
    )
    rank_lookup = Lookup(ranks, "channel_id")
    rules = materialize(
        mine_association_rules(user_follows).filter(
            col("confidence") >= min_confidence
        ),
        "rules",
    )
    by_confidence = Window.partitionBy("channel_id").orderBy(
        desc("confidence"), "place"
    )
    rules = rank_lookup.join(rules, channel_id="target").drop("target")
    rules = materialize(
        rules.withColumn("rule_rank", row_number().over(by_confidence)), "ranked-rules"
    )
    candidates = _build_shortlists(
        rank_lookup.join(user_follows), rules, rank_lookup.size, count
    )
    scored = candidates.withColumn(
        "score", F.round(col("confidence") + _popularity_score("place"), 12)
    )
    top_n = top_n_per_group(
        scored, ["user_id"], [desc("score"), "place"], count, "channel_rank"
    )
    recommendations = Lookup(rank_lookup.table, "place").join(
        materialize(top_n, "best-channels")
    )
    return recommendations.select("user_id", "channel_rank", "channel_id", "score")


def _popularity_score(place: Column | str) -> Column:
    return POPULARITY_WEIGHT / sqrt(place)


def _build_shortlists(
    user_follows: DataFrame, rules: DataFrame, num_channels: int, count: int
) -> DataFrame:
    """Build a shortlist per user that includes the top `count` channels, with exact `confidence`."""
    partial_sums = []
    probes = []
    depth = max(FIRST_DEPTH, count)
    while True:
        next_rules = rules.filter(col("rule_rank") == depth + 1)
        bounds = Lookup(
            next_rules.selectExpr("channel_id", "confidence as unread"), "channel_id"
        )
        user_follows = materialize(
            bounds.join(user_follows, "left").fillna(0, ["unread"]), "open-follows"
        )
        candidates, pending_count = materialize_with_metric(
            _prune_candidates(
                _generate_candidates(user_follows, rules, num_channels, depth),
                depth,
                count,
            ),
            "contenders",
            count_if(~col("settled")),
        )
        converged = candidates.filter("settled")
        partial_sums.append(converged.select(*_CANDIDATE_KEY, "confidence"))
        partly_read = user_follows.filter("unread > 0").select("user_id", "channel_id")
        probes.append(
            converged.select(*_CANDIDATE_KEY, lit(depth).alias("depth")).join(
                partly_read, "user_id"
            )
        )
        if not pending_count:
            break
        user_follows = user_follows.drop("unread").join(
            candidates.filter("not settled"), "user_id", "semi"
        )
        depth *= _DEPTH_GROWTH_FACTOR
    matched = Lookup(rules, "channel_id", "place").join(reduce(DataFrame.union, probes))
    partial_sums.append(
        matched.filter("rule_rank > depth").select(*_CANDIDATE_KEY, "confidence")
    )
    by_candidate = reduce(DataFrame.union, partial_sums).groupBy(*_CANDIDATE_KEY)
    return by_candidate.agg(F.sum("confidence").alias("confidence"))


def _generate_candidates(
    user_follows: DataFrame, rules: DataFrame, num_channels: int, depth: int
) -> DataFrame:
    """Generate candidates from popular channels and each followed channel's top `depth` rules.

    Channels the user already follows are excluded. In `user_follows`, `unread` is the confidence of
    each channel's strongest unread rule. Its per-user sum, `slack`, bounds how much a score can
    still grow. A candidate cannot gain the `spent` part, from channels that already contributed.
    """
    matched_rules = block_join(
        user_follows.select(*_FOLLOW_KEY, col("unread").alias("spent")),
        rules.filter(col("rule_rank") <= depth),
        ["channel_id"],
    )
    top_ranks = sequence(lit(1), least(col("count") + depth, lit(num_channels)))
    popular = (
        user_follows.groupBy("user_id")
        .count()
        .select("user_id", explode(top_ranks).alias("place"))
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in ("confidence", "spent"))
    return (
        matched_rules.select(*_CANDIDATE_KEY, "confidence", "spent")
        .unionByName(popular, allowMissingColumns=True)
        .unionByName(
            user_follows.select(*_CANDIDATE_KEY, "unread"), allowMissingColumns=True
        )
        .groupBy(*_CANDIDATE_KEY)
        .agg(*totals, F.max("unread").alias("unread"))
        .withColumn("slack", F.sum("unread").over(Window.partitionBy("user_id")))
        .filter("unread is null")
    )


def _prune_candidates(candidates: DataFrame, depth: int, count: int) -> DataFrame:
    """Keep the candidates that can still reach the top `count` for each `settled` user.

    A user is settled once few candidates remain and no unseen channel can qualify. Unsettled users
    keep a single row.
    """
    lower_bound = col("least")
    slack = col("slack")
    by_user = Window.partitionBy("user_id")
    rank = row_number().over(by_user.orderBy(lower_bound.desc(), "place"))
    # Null with fewer than `count` candidates, which then cover every channel not yet followed.
    threshold = (
        F.max(when(col("rank") == count, lower_bound)).over(by_user)
        * (1 - _SCORE_TOLERANCE)
        - _SCORE_TOLERANCE
    )
    is_complete = slack + _popularity_score(lit(depth + 1)) < col("bar")
    is_within_limit = F.count("*").over(by_user) <= depth * _DEPTH_GROWTH_FACTOR
    return (
        candidates.withColumn("least", col("confidence") + _popularity_score("place"))
        .withColumn("rank", rank)
        .withColumn("bar", threshold)
        .filter(isnull("bar") | (lower_bound + slack - col("spent") >= col("bar")))
        .withColumn(
            "settled", isnull("bar") | (slack == 0) | (is_complete & is_within_limit)
        )
        .filter("settled or rank = 1")
        .select(*_CANDIDATE_KEY, "confidence", "settled")
    )


def backtest_recommendations(events: DataFrame, cutoff: date) -> DataFrame:
    """Recommend from follows delivered by the cutoff; `hit` flags channels followed after it."""
    predictions = recommend(follows(filter_delivered_by(events, cutoff)))
    holdout = follows(events.filter(col("folder_date") > cutoff)).withColumn(
        "hit", lit(True)
    )
    return (
        predictions.join(holdout, _FOLLOW_KEY, "left")
        .select(*predictions.columns, "hit")
        .fillna(False)
    )
