"""User relationships derived from events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
)

from roamlens.events.facts import deduplicate_core_events, is_direct_message

PAIR_KEYS = ["user_left", "user_right"]


def canonical_pair(first_col: str, second_col: str) -> list[Column]:
    """Normalize two user columns into a pair with the lower id as `user_left`."""
    return [
        least(first_col, second_col).alias("user_left"),
        greatest(first_col, second_col).alias("user_right"),
    ]


def symmetrize_pairs(pairs: DataFrame, other_col: str) -> DataFrame:
    """Emit each pair in both directions as `user_id` and `other_col`, keeping non-key columns."""
    directed_pair = stack(lit(2), *PAIR_KEYS, *reversed(PAIR_KEYS)).alias(
        "user_id", other_col
    )
    return pairs.select(directed_pair, *pairs.drop(*PAIR_KEYS).columns)


def follows(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct `user_id` and `channel_id` pairs from subscription events."""
    user = col("event.user")
    channel = col("event.subscription_channel")
    is_follow = (
        (col("event_type") == "subscription") & user.isNotNull() & channel.isNotNull()
    )
    subscriptions = events.filter(is_follow).select(
        *by, user.alias("user_id"), channel.alias("channel_id")
    )
    return subscriptions.distinct()


def direct_messages(events: DataFrame) -> DataFrame:
    """Filter raw events to messages from one user to another."""
    return events.filter(is_direct_message())


def get_first_exchanges(events: DataFrame) -> DataFrame:
    """Return pairs with a message in either direction and their earliest partition, `first_folder`."""
    return (
        direct_messages(events)
        .groupBy(*canonical_pair("event.message_from", "event.message_to"))
        .agg(F.min("folder_date").alias("first_folder"))
    )


def count_messages(events: DataFrame) -> DataFrame:
    """Count the deduplicated `messages` from each `sender` to each `recipient`."""
    return (
        deduplicate_core_events(direct_messages(events), "message_to")
        .groupBy(col("user_id").alias("sender"), col("message_to").alias("recipient"))
        .agg(count("*").alias("messages"))
    )


def aggregate_messaged_pairs(events: DataFrame) -> DataFrame:
    """Return each pair's message counts by direction and its first and last message timestamps."""
    is_left_to_right = col("user_id") < col("message_to")
    return (
        deduplicate_core_events(direct_messages(events), "message_to")
        .groupBy(*canonical_pair("user_id", "message_to"))
        .agg(
            count_if(is_left_to_right).alias("left_to_right"),
            count_if(~is_left_to_right).alias("right_to_left"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def get_contact_pairs(events: DataFrame) -> DataFrame:
    """Return contact pairs: users who have each messaged the other."""
    is_left_to_right = col("event.message_from") < col("event.message_to")
    return (
        direct_messages(events)
        .groupBy(*canonical_pair("event.message_from", "event.message_to"))
        .agg((bool_or(is_left_to_right) & bool_or(~is_left_to_right)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
    )


def contacts(events: DataFrame) -> DataFrame:
    """Return the symmetric contact edge list, with one row per `user_id` and `contact`."""
    return symmetrize_pairs(get_contact_pairs(events), "contact")
