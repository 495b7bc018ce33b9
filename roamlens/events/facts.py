"""Helpers to extract the user and timestamp from raw events, and to flatten and deduplicate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

# The event types that count as activity. Logins, profile edits and misspelt types are excluded.
CORE_TYPES = ("message", "reaction", "subscription", "registration")

# Composite key that uniquely identifies an event.
EVENT_KEY = ("user_id", "event_type", "event_ts", "lat", "lon", "fingerprint")


def is_core() -> Column:
    return expr(f"event_type in {CORE_TYPES}")


def is_direct_message() -> Column:
    """True for a message from one user to another."""
    return expr("event_type = 'message' and event.message_from != event.message_to")


def event_user_id() -> Column:
    """Return the acting user's id, whose source field depends on the event type."""
    return expr("coalesce(event.message_from, event.user, event.reaction_from)")


def event_time() -> Column:
    return expr("coalesce(event.datetime, event.message_ts)")


def count_by_type() -> list[Column]:
    """Return the count aggregates `messages`, `reactions`, `subscriptions` and `registrations`."""
    return [
        count_if(col("event_type") == event_type).alias(f"{event_type}s")
        for event_type in CORE_TYPES
    ]


def filter_delivered_by(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the rows delivered on or before `cutoff_date`."""
    return events.filter(col("folder_date") <= cutoff_date)


def flatten(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten events to `user_id`, `event_type`, `event_ts`, `lat`, `lon` and `extra_cols`."""
    return events.select(
        event_user_id().alias("user_id"),
        "event_type",
        event_time().alias("event_ts"),
        "lat",
        "lon",
        *extra_cols,
    )


def fingerprint(events: DataFrame) -> Column:
    """Return a hash of each event's full content, for deduplication.

    Events have no id, and their texts are too large to shuffle just for comparison.
    The 64-bit hash is only compared between events with the same user and timestamp.
    Spark's hash skips nulls, so null indicators are hashed as well.
    """
    event_fields = (f"event.`{name}`" for name in events.schema["event"].dataType.names)
    hash_cols = ["event_type", "lat", "lon", *event_fields]
    null_flags = [f"isnull({column})" for column in ("event", *hash_cols)]
    return expr(f"xxhash64({', '.join(null_flags + hash_cols)})").alias("fingerprint")


def flatten_with_fingerprint(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten events and add `fingerprint`, so that all `EVENT_KEY` columns are present."""
    return flatten(events, fingerprint(events), *extra_cols)


def flatten_core_events(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten core events without deduplicating, which suffices for jobs that do not count them."""
    return flatten(events.filter(is_core()), *extra_cols)


def deduplicate_core_events(events: DataFrame, *fields: str) -> DataFrame:
    """Flatten and deduplicate core events, including the given `fields` of the event struct."""
    extra_cols = [f"event.{name}" for name in fields]
    return (
        flatten_with_fingerprint(events.filter(is_core()), *extra_cols)
        .distinct()
        .drop("fingerprint")
    )


def filter_with_user_and_time(df: DataFrame) -> DataFrame:
    """Keep the flattened rows with a non-null `user_id` and `event_ts`."""
    return df.filter("user_id is not null and event_ts is not null")
