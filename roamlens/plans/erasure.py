"""In-place erasure of dormant accounts from the date-partitioned event table.

Partitions cannot be replaced atomically, so the job first writes a write-ahead journal with the
retained, already redacted rows of the affected partitions. Once the journal is marked complete,
the partitions are overwritten from it. A run that finds a complete journal replays it. The journal
is truncated at the end, so it holds no copies of rows that a later run erases.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from roamlens.events.facts import event_user_id
from roamlens.operators.skew import Lookup
from roamlens.scratch import staging_scope
from roamlens.sources import files
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.sinks import overwrite, publish

RETENTION_DAYS = 56
USER_FIELDS = ("message_from", "message_to", "user", "reaction_from")

_COMPLETION_MARKER = ".complete"


class ErasureJob:
    """Erases dormant accounts from `source`, storing the journal and report under `work_path`.

    Requires exclusive write access to the source partitions until a run has finished.
    """

    def __init__(self, source: DatePartitionedTable, work_path: str):
        self.spark = source.spark
        self.source = source
        self.work_path = work_path
        self._accounts, self._counts, self._kept = (
            f"{work_path}/{name}" for name in ("accounts", "counts", "kept")
        )

    def run(self, end_date: date, keep_days: int = RETENTION_DAYS) -> DataFrame:
        """Erase users whose last activity is in a partition at least `keep_days` before `end_date`.

        Their own events are deleted, and references to them in other events are set to null.
        Returns a report per `folder_date` with the `deleted` and `redacted` row counts, and the
        remaining `row_count` and distinct `users`. If an earlier run was interrupted, that run is
        resumed instead.
        """
        if keep_days < 1:
            raise ValueError("keep_days must be at least 1")
        files.validate_paths(self.spark, [self.source.path], [self.work_path])
        with staging_scope(self.spark):
            if not files.exists(self.spark, f"{self._kept}/{_COMPLETION_MARKER}"):
                self._write_journal(end_date, keep_days)
            return self._apply_journal()

    def _write_journal(self, end_date: date, keep_days: int) -> None:
        partition_dates = self.source.days()
        if partition_dates and end_date > partition_dates[-1]:
            raise files.InputError(f"no folder is as late as {end_date}")
        events = self.source.as_stored().read()
        last_activity = events.groupBy(event_user_id().alias("user_id")).agg(
            F.max("folder_date").alias("day")
        )
        is_dormant = col("day") <= end_date - timedelta(days=keep_days)
        dormant_users = publish(
            last_activity.filter(is_dormant).select("user_id").dropna(), self._accounts
        )

        dormant_lookup = Lookup(dormant_users.withColumn("gone", lit(True)), "user_id")
        flagged = events
        for field in USER_FIELDS:
            with_join_key = flagged.withColumn("_named", col(f"event.{field}"))
            flagged = dormant_lookup.join(
                with_join_key, "left", user_id="_named", gone=f"_{field}"
            )
        redacted_event = col("event")
        for field in USER_FIELDS:
            redacted_event = redacted_event.withField(
                field, when(~_is_erased(field), col(f"event.{field}"))
            )
        dormant_actor_checks = (
            _is_erased(name) & (col(f"event.{name}") == event_user_id())
            for name in USER_FIELDS
        )
        is_deleted = greatest(*dormant_actor_checks)
        is_affected = greatest(*map(_is_erased, USER_FIELDS))

        counts = flagged.groupBy("folder_date").agg(
            count("*").alias("rows_before"),
            count_if(is_deleted).alias("deleted"),
            count_if(is_affected & ~is_deleted).alias("redacted"),
        )
        affected_dates = _collect_partition_dates(
            publish(counts, self._counts).filter("deleted + redacted > 0")
        )
        retained_events = flagged.filter(
            col("folder_date").isin(affected_dates) & ~is_deleted
        )
        overwrite(
            retained_events.withColumn("event", redacted_event).select(*events.columns),
            self._kept,
        )
        files.mark(self.spark, f"{self._kept}/{_COMPLETION_MARKER}")

    def _apply_journal(self) -> DataFrame:
        journal_paths = (self._accounts, self._counts, self._kept)
        dormant_users, counts, retained_events = map(
            self.spark.read.parquet, journal_paths
        )
        self.source.replace_days(
            retained_events,
            emptied=_collect_partition_dates(counts.filter("deleted = rows_before")),
        )

        stored_events = self.source.read()
        user_ids = explode(array(*(f"event.{field}" for field in USER_FIELDS))).alias(
            "user_id"
        )
        referenced_users = (
            stored_events.select("folder_date", user_ids).dropna().distinct()
        )
        user_counts = (
            referenced_users.join(
                dormant_users.withColumn("gone", lit(True)), "user_id", "left"
            )
            .groupBy("folder_date")
            .agg(count("*").alias("users"), count("gone").alias("still_named"))
        )
        row_counts = stored_events.groupBy("folder_date").agg(
            count("*").alias("row_count")
        )
        audit = counts.join(row_counts, "folder_date", "left").join(
            user_counts, "folder_date", "left"
        )
        audit = publish(audit.fillna(0), f"{self.work_path}/report")
        if failed_dates := _collect_partition_dates(
            audit.filter("still_named > 0 or deleted + row_count != rows_before")
        ):
            raise RuntimeError(
                f"unexpected rows in the folders of {', '.join(map(str, failed_dates))}"
            )

        for df, path in (
            (retained_events, self._kept),
            (dormant_users, self._accounts),
        ):
            overwrite(files.create_empty_df(self.spark, df.schema), path)
        return audit.select("folder_date", "deleted", "redacted", "row_count", "users")


def _is_erased(field: str) -> Column:
    return isnotnull(f"_{field}")


def _collect_partition_dates(df: DataFrame) -> list[date]:
    return sorted(row.folder_date for row in df.select("folder_date").collect())
