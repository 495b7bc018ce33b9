"""Ledger of ingested events, used to detect duplicates no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, lit
from pyspark.sql.types import StructType

from roamlens.events.facts import flatten_with_fingerprint, is_core
from roamlens.functions.geo import has_position
from roamlens.functions.times import week_number
from roamlens.operators import skew
from roamlens.sources.batch_folders import BatchPartitionedTable

# The fingerprint covers the position and the rest of the row.
_DEDUP_KEY = ("user_id", "event_type", "event_ts", "fingerprint")
_SCHEMA = """
    user_id bigint, event_type string, event_ts timestamp_ntz, {details},
    fingerprint bigint, first_folder date, event_week int
"""


def deliveries(events: DataFrame) -> DataFrame:
    """Flatten the core events that have a position into the ledger's input schema."""
    return flatten_with_fingerprint(
        events.filter(is_core() & has_position()), "folder_date"
    )


class EventLedger:
    """Stores the core events that have a position, partitioned by batch and event-time week.

    A duplicate has the same timestamp as its original, so a batch is compared only with the weeks
    it contains rather than the full history. `details` is the DDL for any additional columns the
    job needs; their values must be identical across all duplicates of an event.
    """

    def __init__(
        self, spark: SparkSession, path: str, details: str = "lat double, lon double"
    ):
        self.folders = BatchPartitionedTable(
            spark, path, _SCHEMA.format(details=details)
        )
        self.details = StructType.fromDDL(details).names

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the events not seen in any other batch, with their `first_folder`."""
        df = batch_df.select(
            *_DEDUP_KEY, *self.details, "folder_date", lit(False).alias("known")
        )
        if self.folders.latest() is not None:
            existing_keys = self._suspects(batch_df, batch_id).withColumn(
                "known", lit(True)
            )
            df = df.unionByName(existing_keys, allowMissingColumns=True)
        # Deduplicate within the batch and against other batches in a single shuffle.
        details = (F.min(name).alias(name) for name in self.details)
        new_events = (
            df.groupBy(*_DEDUP_KEY)
            .agg(
                *details,
                F.min("folder_date").alias("first_folder"),
                F.max("known").alias("old"),
            )
            .filter("not old")
            .select(
                *_DEDUP_KEY,
                *self.details,
                "first_folder",
                week_number().alias("event_week"),
            )
        )
        written_df = self.folders.write(
            new_events, batch_id, "event_week", regroup=False
        )
        return written_df.drop("fingerprint", "event_week")

    def _suspects(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys from other batches that rows in `batch_df` may duplicate."""
        weeks, row_count = batch_df.agg(collect_set(week_number()), count("*")).first()
        existing_df = self.folders.read_all(but=batch_id).filter(
            col("event_week").isin(weeks)
        )
        if row_count <= skew.MAX_BROADCAST_ROWS:
            # Prefilter with a broadcast semi join to avoid shuffling the ledger for a small batch.
            existing_df = existing_df.join(
                broadcast(batch_df.select("fingerprint")), "fingerprint", "semi"
            )
        return existing_df.select(*_DEDUP_KEY)
