"""Base class for streaming jobs: file source, checkpointing and exactly-once micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roamlens.events.locate import Zones
from roamlens.scratch import staging_scope
from roamlens.session import session_settings
from roamlens.sources import files
from roamlens.sources.day_folders import DatePartitionedTable

DAYS_PER_BATCH = 7

_STREAM_SETTINGS = {
    # Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Skip empty micro-batches, since no job emits output when only the watermark advances.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Every batch lists the daily partitions. Listing up to a year does not justify a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "366",
}


class StreamJob(ABC):
    """A streaming job that consumes daily partitions, which must arrive in date order.

    Tables and checkpoints are stored under `path`. On restart, Spark replays the unfinished batch
    with the same batch ID, and `apply` writes only to the directories for that ID, so no rows are
    lost or duplicated.
    """

    def __init__(
        self,
        source: DatePartitionedTable,
        zones: Zones,
        path: str,
        days_per_batch: int = DAYS_PER_BATCH,
    ):
        self.spark = source.spark
        self.source = source
        self.zones = zones
        self.path = path
        self.days_per_batch = days_per_batch

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filtering, deduplication and windowed counts."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.prepare(events).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(self._apply_batch)}

    def start(
        self, last_day: date | None = None, **trigger_options
    ) -> list[StreamingQuery]:
        """Start or resume the job, passing `trigger_options` to `DataStreamWriter.trigger`."""
        with session_settings(self.spark, _STREAM_SETTINGS):
            return [
                writer.trigger(**trigger_options).start(
                    checkpointLocation=f"{self.path}/checkpoint/{name}"
                )
                for name, writer in self.writers(self.source.stream(last_day)).items()
            ]

    def catch_up(self) -> None:
        """Process the partitions that have arrived since the last run, then stop.

        The watermark advances only between batches, so a backlog is processed in date order,
        `days_per_batch` partitions at a time. Spark's built-in rate limit orders files by
        modification time, which could leave rows behind the watermark.
        """
        progress_path = f"{self.path}/admitted"
        processed_days = files.list_partition_values(
            self.spark, progress_path, "day", date.fromisoformat
        )
        pending_days = [
            day
            for day in self.source.days()
            if not processed_days or day > processed_days[-1]
        ]
        for last_day in pending_days[
            self.days_per_batch - 1 : -1 : self.days_per_batch
        ]:
            self._run_batch(last_day)
            files.mark(self.spark, f"{progress_path}/day={last_day}")
        self._run_batch(None)
        if pending_days:
            files.mark(self.spark, f"{progress_path}/day={pending_days[-1]}")

    def _run_batch(self, last_day: date | None) -> None:
        queries = self.start(last_day, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for streams. Re-enable it, since foreachBatch runs batch queries.
        aqe_settings = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_settings, staging_scope(self.spark):
            self.apply(batch_df, batch_id)
