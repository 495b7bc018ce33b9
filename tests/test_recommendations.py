"""Test that recommendations stay exact when only a large channel's top association rules are expanded."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from roamlens.models import channels
from roamlens.operators import skew
from roamlens.operators.ranking import with_global_rank
from tests.builders import make_df

SUBSCRIPTION_SCHEMA = "user_id bigint, channel_id bigint"


def assert_top_channels_match_brute_force(spark, subscriptions, top_k):
    subscriptions_df = make_df(spark, subscriptions, SUBSCRIPTION_SCHEMA)
    popularity_df = with_global_rank(
        subscriptions_df.groupBy("channel_id").count(), "count", "channel_id", "place"
    )
    popularity_ranks = dict(popularity_df.select("channel_id", "place").collect())
    subscriber_counts = Counter(channel for _, channel in subscriptions)
    channels_by_user = defaultdict(set)
    for user, channel in subscriptions:
        channels_by_user[user].add(channel)
    pair_counts = Counter(
        pair
        for subscribed in channels_by_user.values()
        for pair in permutations(subscribed, 2)
    )
    rules = {
        pair: support / (subscriber_counts[pair[0]] + channels.SHRINKAGE)
        for pair, support in pair_counts.items()
        if support >= channels.MIN_SUPPORT
    }

    def compute_score(subscribed, target):
        confidence = sum(rules.get((channel, target), 0) for channel in subscribed)
        return round(
            confidence
            + channels.POPULARITY_WEIGHT / math.sqrt(popularity_ranks[target]),
            12,
        )

    expected = {}
    for user, subscribed in channels_by_user.items():
        ranking = sorted(
            (-compute_score(subscribed, target), popularity_ranks[target], target)
            for target in popularity_ranks.keys() - subscribed
        )
        for rank, (negated_score, _, channel) in enumerate(ranking[:top_k], start=1):
            expected[user, rank, channel] = -negated_score
    actual = {
        row[:3]: row.score
        for row in channels.recommend(subscriptions_df, top_k).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-11)


def test_large_channel_does_not_cause_join_explosion(spark, monkeypatch):
    num_users, join_row_counts = 800, []

    def block_join_spy(*args):
        join_row_counts.append((joined_df := skew.block_join(*args)).count())
        return joined_df

    monkeypatch.setattr(channels, "block_join", block_join_spy)
    subscriptions = [
        (user, channel) for user in range(num_users) for channel in (-1, user // 2)
    ]
    assert_top_channels_match_brute_force(spark, subscriptions, 10)
    assert sum(join_row_counts) < 50 * num_users


@pytest.mark.parametrize("count", [1, 5])
def test_low_confidence_rules_contribute_to_ranks_and_scores(spark, monkeypatch, count):
    monkeypatch.setattr(channels, "FIRST_DEPTH", 1)
    rng, channel_ids = random.Random(5), range(60)
    subscriptions = {
        (user, channel)
        for user in range(300)
        for channel in rng.choices(
            channel_ids, [1 / (n + 3) for n in channel_ids], k=1 + user % 9
        )
    }
    subscriptions |= {
        (-num_skipped - 1, channel)
        for num_skipped in (0, 2, 20)
        for channel in channel_ids[num_skipped:]
    }
    assert_top_channels_match_brute_force(spark, sorted(subscriptions), count)
