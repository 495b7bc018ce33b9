"""Streaming jobs that accept arbitrarily late events.

Their state cannot be bounded by a watermark, so it is kept in Parquet tables instead of a state
store. Each micro-batch is merged into those tables with the same operators as the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from roamlens.events.facts import (
    flatten_core_events,
    filter_with_user_and_time,
    is_core,
)
from roamlens.events.ledger import EventLedger, deliveries
from roamlens.functions.geo import has_position
from roamlens.scratch import materialize
from roamlens.social.stored_suggestions import (
    StoredSuggestions,
    select_suggestion_inputs,
)
from roamlens.sources import files
from roamlens.sources.sinks import overwrite_folders
from roamlens.sources.state_table import StateTable
from roamlens.streaming.job import StreamJob
from roamlens.visits import homes


class LocatedEvents(StreamJob):
    """Write each geolocated event exactly once, partitioned by its first delivery date."""

    _SCHEMA = """
        user_id bigint, event_type string, event_ts timestamp_ntz, zone_id bigint, city string,
        distance_km double, first_folder date
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_core() & has_position())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = EventLedger(self.spark, f"{self.path}/ledger").admit(
            deliveries(batch_df), batch_id
        )
        located_events = (
            self.zones.locate(new_events)
            .drop("lat", "lon")
            .withColumn("batch", lit(batch_id))
        )
        overwrite_folders(
            located_events, f"{self.path}/events", "first_folder", "batch"
        )

    def read(self) -> DataFrame:
        table_path = f"{self.path}/events"
        partitions = files.list_partition_values(
            self.spark, table_path, "first_folder", "first_folder={}".format
        )
        return files.read_partitions(
            self.spark, table_path, partitions, self._SCHEMA
        ).drop("batch")


class UserCities(StreamJob):
    """Maintain each user's latest and home city. State holds streaks, which late events can merge."""

    _USERS = f"""
        user_id bigint, act_city string, last_ts timestamp_ntz, home_city string,
        streaks {homes.SPAN_ARRAY_TYPE}
    """

    @property
    def users(self) -> StateTable:
        return StateTable(self.spark, f"{self.path}/users", self._USERS, ["user_id"])

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_with_user_and_time(
            flatten_core_events(events.filter(has_position()))
        ).drop("event_type")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_spans = materialize(
            homes.build_daily_spans(self.zones.locate(batch_df)), "days"
        )
        changed_users = daily_spans.select("user_id").distinct()
        previous_state = self.users.read(before=batch_id).join(
            changed_users, "user_id", "semi"
        )
        spans = previous_state.select("user_id", inline("streaks")).unionByName(
            daily_spans
        )
        streaks = homes.compact_spans(homes.extend_to_streak_start(spans))
        updated_users = homes.user_cities(streaks, streaks=homes.collect_spans()).drop(
            "zone_id"
        )
        self.users.upsert(updated_users, batch_id)

    def read(self) -> DataFrame:
        return self.users.read().drop("streaks")


class FriendSuggestions(StreamJob):
    """Maintain friend suggestions, recomputing them only for users who moved or subscribed."""

    @property
    def stored(self) -> StoredSuggestions:
        return StoredSuggestions(self.spark, self.zones, self.path)

    def prepare(self, events: DataFrame) -> DataFrame:
        return select_suggestion_inputs(events)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stored.update(materialize(batch_df, "batch"), batch_id)

    def read(self) -> DataFrame:
        return self.stored.read()
