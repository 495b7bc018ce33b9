"""Run the streaming jobs by replaying historical events from a snapshot."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from roamlens.scratch import new_scratch_path, staging_scope
from roamlens.sources import files
from roamlens.sources.day_folders import DatePartitionedTable, folder_name
from roamlens.sources.snapshot import Snapshot
from roamlens.streaming import complete, timely
from roamlens.streaming.job import StreamJob


def replay(
    snapshot: Snapshot, job_class: type[StreamJob], num_batches: int = 3
) -> StreamJob:
    """Replay a snapshot's daily partitions through a new job in `num_batches` batches, oldest first.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = snapshot.spark
    output_path = new_scratch_path(snapshot.spark, "stream")
    with staging_scope(spark):
        backlog = snapshot.export_day_folders()
        source = DatePartitionedTable(spark, new_scratch_path(spark, "inbox"))
        days = backlog.days()
        job = job_class(
            source,
            snapshot.zones,
            output_path,
            days_per_batch=len(days) // num_batches + 1,
        )
        boundaries = sorted(
            {i * len(days) // num_batches for i in range(num_batches + 1)}
        )
        for start, end in pairwise(boundaries):
            files.move_entries(
                spark, map(folder_name, days[start:end]), backlog.path, source.path
            )
            job.catch_up()
    return job


def stream_located_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated events with their nearest city, appended as partitions arrive."""
    return replay(Snapshot(spark, folder), complete.LocatedEvents).read()


def stream_user_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest and home city, updated incrementally from out-of-order events."""
    return replay(Snapshot(spark, folder), complete.UserCities).read()


def stream_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return friend suggestions, which are retracted when users message each other or move apart."""
    return replay(Snapshot(spark, folder), complete.FriendSuggestions).read()


def stream_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of on-time events per zone."""
    return replay(Snapshot(spark, folder), timely.ZoneCounts).read()


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return user sessions, including open ones, with the zone where each started."""
    return replay(Snapshot(spark, folder), timely.UserSessions).read()


def stream_message_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages with their replies and the distance between the two users."""
    return replay(Snapshot(spark, folder), timely.MessageReplies).read()
