"""Streaming jobs with a lateness threshold, which keeps their state bounded.

A row is on time if its event date equals its partition date or is up to three days earlier.
Lateness is measured against the partition date rather than other events, so future timestamps
from clock skew cannot advance the watermark, and results do not depend on batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    reverse,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from roamlens.events.facts import (
    CORE_TYPES,
    event_user_id,
    count_by_type,
    flatten_with_fingerprint,
    is_core,
)
from roamlens.events.quality import days_late
from roamlens.functions.geo import distance_km, has_position
from roamlens.functions.times import (
    utc_ntz_to_timestamp,
    timestamp_to_utc_ntz,
    interval_literal,
    time_slot,
)
from roamlens.operators.intervals import merge_intervals
from roamlens.operators.skew import deduplicate_within_batches
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize, materialize_with_metric
from roamlens.social.relations import direct_messages
from roamlens.sources.batch_folders import BatchPartitionedTable
from roamlens.sources.state_table import StateTable
from roamlens.streaming.job import StreamJob

MAX_DAYS_LATE = 3
SESSION_GAP = timedelta(minutes=30)
REPLY_WINDOW = timedelta(hours=1)


def is_on_time() -> Column:
    return coalesce(days_late().between(0, MAX_DAYS_LATE), lit(False))


def filter_on_time_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated, on-time core events with `folder_date` and a watermarked `instant`.

    The watermark delay is one day longer than the lateness threshold, so it never drops an on-time
    row. It only lets the state store evict events whose duplicates can no longer arrive on time.
    """
    on_time_events = flatten_with_fingerprint(
        events.filter(is_core() & is_on_time()), "folder_date", *extra_cols
    )
    return (
        deduplicate_within_batches(on_time_events, "user_id", "event_ts", "fingerprint")
        .withColumn("instant", utc_ntz_to_timestamp("event_ts"))
        .withWatermark("instant", f"{MAX_DAYS_LATE + 1} days")
        .dropDuplicates(["user_id", "instant", "fingerprint"])
        .drop("fingerprint")
    )


class ZoneCounts(StreamJob):
    """Count events per zone and hour. Rows that are not on time go to a side output unchanged."""

    _MEASURES = [f"{event_type}s" for event_type in CORE_TYPES]

    @property
    def counts(self) -> StateTable:
        measures_ddl = ", ".join(f"{name} bigint" for name in self._MEASURES)
        schema = f"zone_id bigint, hour_start timestamp_ntz, {measures_ddl}"
        return StateTable(
            self.spark, f"{self.path}/counts", schema, ["zone_id", "hour_start"]
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        side_writer = events.filter(~is_on_time()).writeStream.format("parquet")
        return super().writers(events) | {
            "side": side_writer.option("path", f"{self.path}/untimely")
        }

    def prepare(self, events: DataFrame) -> DataFrame:
        located_events = self.zones.locate(
            filter_on_time_events(events.filter(has_position()))
        )
        counts = located_events.groupBy("zone_id", window("instant", "1 hour")).agg(
            *count_by_type()
        )
        hour_start = timestamp_to_utc_ntz("window.start").alias("hour_start")
        return counts.select("zone_id", hour_start, *self._MEASURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals for the hourly windows that changed."""
        self.counts.upsert(materialize(batch_df, "batch"), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def read_untimely(self) -> DataFrame:
        return self.spark.read.schema(self.source.schema).parquet(
            f"{self.path}/untimely"
        )


class _FinalizingJob(StreamJob):
    """A job whose rows stay pending until late events can no longer change them.

    Each batch recomputes only the pending rows, then writes both pending and finalized (`settled`)
    rows to its own partition. The result is the union of the finalized rows from all batches and
    the pending rows from the latest batch.
    """

    schema: str

    @property
    def table(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.path}/rows", f"{self.schema}, settled int"
        )

    @abstractmethod
    def rework(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a micro-batch into the pending rows."""

    @abstractmethod
    def open_until(self) -> Column:
        """Return the latest event time that could still change a row."""

    def is_result(self) -> Column:
        """Return a predicate that is false for rows kept only as intermediate state."""
        return lit(True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store requires each batch to be fully evaluated exactly once.
        batch_df, max_partition_date = materialize_with_metric(
            batch_df.drop("instant"), "batch", F.max("folder_date")
        )
        cutoff_ts = (lit(max_partition_date).cast("date") - MAX_DAYS_LATE).cast(
            "timestamp_ntz"
        )
        finalized_flag = when(self.open_until() < cutoff_ts, 1).otherwise(0)
        pending_df = (
            self.table.read_latest(batch_id).filter("settled = 0").drop("settled")
        )
        merged_df = self.rework(pending_df, batch_df).withColumn(
            "settled", finalized_flag
        )
        output_df = merged_df.filter(self.is_result() | (col("settled") == 0))
        self.table.write(output_df, batch_id, "settled", regroup=False)

    def stored(self) -> DataFrame:
        pending_df = self.table.read_latest().filter("settled = 0")
        return (
            self.table.read_all()
            .filter("settled = 1")
            .union(pending_df)
            .filter(self.is_result())
        )


class UserSessions(_FinalizingJob):
    """Sessionize user events on gaps over 30 minutes, and record each session's starting zone.

    Events are pre-aggregated to one interval per user, zone and half hour. Unlike `session_window`,
    this never sends all of a high-volume user's events to one task, and open sessions can be read.
    """

    schema = """
        user_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, events bigint,
        first_fix struct<event_ts: timestamp_ntz, zone_id: bigint>
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_on_time_events(events.filter(event_user_id().isNotNull())).drop(
            "event_type"
        )

    def rework(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        start_ts = F.min("event_ts")
        first_location = when(
            isnotnull("zone_id"), struct(start_ts.alias("event_ts"), "zone_id")
        )
        intervals = (
            self.zones.locate(batch_df, how="left")
            .groupBy(
                "user_id", "zone_id", time_slot("event_ts", SESSION_GAP).alias("slot")
            )
            .agg(start_ts, F.max("event_ts"), count("*"), first_location)
            .drop("zone_id", "slot")
        )
        session_aggs = F.sum("events").alias("events"), F.min("first_fix").alias(
            "first_fix"
        )
        max_gap = interval_literal(SESSION_GAP)
        return merge_intervals(
            pending_df.union(intervals),
            ["user_id"],
            "start_ts",
            "end_ts",
            max_gap,
            *session_aggs,
        )

    def open_until(self) -> Column:
        return col("end_ts") + interval_literal(SESSION_GAP)

    def read(self) -> DataFrame:
        return self.stored().select(
            "user_id", "start_ts", "end_ts", "events", "first_fix.zone_id"
        )


class MessageReplies(_FinalizingJob):
    """Match each message to the first reply sent within an hour.

    A stream-stream join would pair every message with every reply in that hour. Instead, each
    conversation is scanned once in reverse order, split into time slices if its volume is high.
    """

    schema = """
        message_from bigint, message_to bigint, sent_ts timestamp_ntz, lat double, lon double,
        reply struct<sent_ts: timestamp_ntz, lat: double, lon: double>
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_on_time_events(
            direct_messages(events).filter(has_position()), "event.message_to"
        )

    def rework(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        new_messages = batch_df.select(
            "user_id", "message_to", "event_ts", "lat", "lon"
        )
        messages = with_next_reply(pending_df.drop("reply").union(new_messages))
        in_reply_window = col("reply.sent_ts") <= self.open_until()
        return messages.withColumn("reply", when(in_reply_window, col("reply")))

    def open_until(self) -> Column:
        return col("sent_ts") + interval_literal(REPLY_WINDOW)

    def is_result(self) -> Column:
        return isnotnull("reply.sent_ts")

    def read(self) -> DataFrame:
        return self.stored().select(
            "message_from",
            "message_to",
            "sent_ts",
            col("reply.sent_ts").alias("reply_ts"),
            distance_km("lat", "lon", "reply.lat", "reply.lon").alias("distance_km"),
        )


def with_next_reply(messages: DataFrame) -> DataFrame:
    """Add `reply`: the `sent_ts`, `lat` and `lon` of the first later message in the other direction.

    Ties are broken by the lowest (lat, lon). Each message is exploded into two rows: a candidate
    reply keyed by (sender, recipient), and a lookup row with the key reversed. Timestamps are
    negated so that a running max finds the next reply.
    """
    is_answer = col("is_answer")
    direction = array("message_from", "message_to")
    negated_ts = timestamp_to_utc_ntz(
        timestamp_micros(-unix_micros(utc_ntz_to_timestamp("sent_ts")))
    )
    exploded_df = messages.withColumn("is_answer", explode(lit([False, True]))).select(
        "*",
        when(is_answer, direction).otherwise(reverse(direction)).alias("user_id"),
        negated_ts.alias("event_ts"),
    )
    payload = struct("sent_ts", "lat", "lon").alias("sent")
    candidate = when(is_answer, struct("event_ts", -col("lat"), -col("lon"), payload))
    matched_df = Timeline(
        exploded_df, SlicingPlan.of(exploded_df), ["is_answer"]
    ).running_max("answer", candidate)
    return matched_df.filter(~is_answer).select(
        *messages.columns, col("answer.sent").alias("reply")
    )
