"""Marts that are updated incrementally, one date partition at a time.

An update reads the new partition and the job's stored state, never earlier event partitions.
Updates are idempotent and can be retried after a failure at any point.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from roamlens.events.ledger import EventLedger, deliveries
from roamlens.events.locate import Zones, sightings
from roamlens.functions.times import DateRange, week_number
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import SlicingPlan
from roamlens.plans import marts
from roamlens.scratch import staging_scope
from roamlens.social.stored_suggestions import (
    StoredSuggestions,
    select_suggestion_inputs,
)
from roamlens.sources.batch_folders import BatchPartitionedTable
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.sinks import overwrite_folders, read_back
from roamlens.sources.state_table import StateTable
from roamlens.visits import homes, travel

_INITIAL_LOAD_ID = 0
_USER_WEEK_KEYS = ["user_id", "week"]


class IncrementalMart(ABC):
    """Base class for incremental marts. Each daily update uses the date's ordinal as batch ID."""

    def __init__(self, source: DatePartitionedTable, zones: Zones):
        self.spark = source.spark
        self.source = source
        self.zones = zones

    def load(self, end_date: date) -> None:
        """Run the initial load of all partitions through `end_date`. Call once, before updates."""
        with staging_scope(self.spark):
            self._take(
                self.source.read(DateRange(date.min, end_date)), _INITIAL_LOAD_ID
            )

    def update(self, day: date) -> None:
        """Ingest the partition for `day`. This is a no-op if the partition is missing."""
        if day in self.source.days():
            with staging_scope(self.spark):
                self._take(self.source.read(DateRange(day, day)), day.toordinal())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored mart."""

    @abstractmethod
    def _take(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of newly delivered events to the mart."""


class IncrementalZoneMart(IncrementalMart):
    """The zone mart, partitioned by month and week. An update overwrites the affected months.

    The state consists of a ledger of counted events and the counts added by each batch.
    """

    def __init__(self, source: DatePartitionedTable, zones: Zones, path: str):
        super().__init__(source, zones)
        self.mart_path = f"{path}/mart"
        self.ledger = EventLedger(self.spark, f"{path}/ledger", "zone_id bigint")
        measures_ddl = ", ".join(f"{measure} bigint" for measure in marts.ZONE_MEASURES)
        self.counts = BatchPartitionedTable(
            self.spark,
            f"{path}/counts",
            f"month int, week int, zone_id bigint, {measures_ddl}",
        )

    def read(self) -> DataFrame:
        return read_back(
            marts.build_zone_mart_from_counts(self.counts.read([])), self.mart_path
        )

    def _take(self, events: DataFrame, batch_id: int) -> None:
        # Assign zones before the shuffle, because a zone ID is much smaller than coordinates.
        located_df = self.zones.locate(deliveries(events), how="left")
        new_events = self.ledger.admit(located_df, batch_id).filter(
            "zone_id is not null"
        )
        new_counts = self.counts.write(marts.count_weekly_events(new_events), batch_id)
        affected_months = new_counts.agg(collect_set("month")).first()[0]
        affected_counts = self.counts.read_all().filter(
            col("month").isin(affected_months)
        )
        overwrite_folders(
            marts.build_zone_mart_from_counts(affected_counts),
            self.mart_path,
            *marts.ZONE_PARTITION_COLUMNS,
        )


class IncrementalUserMart(IncrementalMart):
    """The user mart, upserted by `user_id`. Only users in the new partition are recomputed.

    The job stores each user's stays, split at week boundaries. A late event may split a stay, so
    the weeks in which a user has new events are rebuilt from the stored sightings and written
    under a new version. Stays from all other weeks are reused without being rewritten.

    Every zone needs a `tz_name`, so the zones must not be built in strict mode.
    """

    _SIGHTINGS = (
        "user_id bigint, event_ts timestamp_ntz, zone_id bigint, city string, week int"
    )
    _STAYS = """
        user_id bigint, city string, zone_id bigint, first_day date, last_ts timestamp_ntz,
        week int, version int
    """
    _USERS = """
        user_id bigint, act_city string, home_city string, travel_count bigint,
        travel_array array<string>, local_time timestamp_ntz
    """

    def __init__(
        self,
        source: DatePartitionedTable,
        zones: Zones,
        path: str,
        home_days: int = homes.HOME_DAYS,
    ):
        super().__init__(source, zones)
        self.home_days = home_days
        self.sightings = BatchPartitionedTable(
            self.spark, f"{path}/sightings", self._SIGHTINGS
        )
        self.stays = BatchPartitionedTable(self.spark, f"{path}/stays", self._STAYS)
        self.users = StateTable(self.spark, f"{path}/mart", self._USERS, ["user_id"])

    def read(self) -> DataFrame:
        return self.users.read().select(*marts.USER_COLUMNS)

    def _take(self, events: DataFrame, batch_id: int) -> None:
        new_sightings = sightings(events, self.zones).withColumn("week", week_number())
        # A date partition holds rows from only a few weeks.
        new_sightings = self.sightings.write(
            new_sightings, batch_id, "week", regroup=False
        )
        version = self.users.version()
        if version is None:
            self._store_users(
                self._store_stays(new_sightings, SlicingPlan.of(new_sightings), 0), 0
            )
            return
        affected_keys = Lookup(
            new_sightings.select(*_USER_WEEK_KEYS).distinct(), *_USER_WEEK_KEYS
        )
        affected_weeks = self.sightings.partitions(batch_id, "week")
        history = self.sightings.read_all().filter(col("week").isin(affected_weeks))
        self._store_stays(
            affected_keys.join(history, "semi"), SlicingPlan.of(history), version + 1
        )
        stays = self.stays.read_all()
        latest_versions = stays.groupBy(*_USER_WEEK_KEYS).agg(
            F.max("version").alias("version")
        )
        current_keys = Lookup(
            latest_versions.join(affected_keys.table, "user_id", "semi"),
            *_USER_WEEK_KEYS,
            "version",
        )
        self._store_users(current_keys.join(stays, "semi"), version + 1)

    def _store_stays(
        self, sightings_df: DataFrame, slicing: SlicingPlan, version: int
    ) -> DataFrame:
        timeline = travel.build_sighting_timeline(sightings_df.drop("week"), slicing)
        stays = travel.stays(timeline, weekly=True).select(
            "user_id", *homes.SPAN_FIELDS
        )
        versioned_stays = stays.withColumns(
            {"week": week_number("last_ts"), "version": lit(version)}
        )
        return self.stays.write(versioned_stays, version)

    def _store_users(self, stays: DataFrame, version: int) -> None:
        self.users.upsert(
            marts.build_user_mart_from_stays(stays, self.zones, self.home_days), version
        )


class IncrementalSuggestions(IncrementalMart):
    """Incrementally updated suggestions for the pair mart, each with its zone and distance."""

    def __init__(self, source: DatePartitionedTable, zones: Zones, path: str):
        super().__init__(source, zones)
        self.stored = StoredSuggestions(self.spark, zones, path)

    def read(self) -> DataFrame:
        return self.stored.read()

    def _take(self, events: DataFrame, batch_id: int) -> None:
        version = self.stored.suggestions.version()
        self.stored.update(
            select_suggestion_inputs(events), 0 if version is None else version + 1
        )
