"""Ingestion jobs that turn raw events into clean, date-partitioned inputs for the marts.

Each job overwrites its output, making it idempotent, and returns a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roamlens.events import quality, text
from roamlens.events.facts import flatten
from roamlens.session import run_concurrently
from roamlens.sources.day_folders import DatePartitionedTable, needs_repartition
from roamlens.sources.sinks import overwrite


def validate(events: DataFrame, output: str) -> DataFrame:
    """Split rows into `accepted` date partitions and a `quarantine` table; report per partition."""
    accepted_table = DatePartitionedTable(events.sparkSession, f"{output}/accepted")
    run_concurrently(
        events.sparkSession,
        lambda: accepted_table.write(
            quality.accepted(events), regroup=needs_repartition(events)
        ),
        lambda: overwrite(quality.quarantined(events), f"{output}/quarantine"),
    )
    return quality.build_validation_report(events)


def deduplicate(events: DataFrame, output: str) -> DataFrame:
    """Write each event once, to its earliest partition, and return a report of duplicates."""
    return quality.build_duplicate_report(
        _write_day_partitions(quality.get_first_deliveries(events), output)
    )


def normalize(text_events: DataFrame, output: str) -> DataFrame:
    """Write the text feed as typed events and return the written rows with their parse errors."""
    written_df = _write_day_partitions(text.normalize(text_events), output)
    detail_cols = "event.message_to", "event.subscription_channel", "faults"
    flat_df = flatten(written_df, *detail_cols, "folder_date")
    leading_cols = ["folder_date", "event_type"]
    return flat_df.select(*leading_cols, *flat_df.drop(*leading_cols).columns)


def _write_day_partitions(df: DataFrame, output: str) -> DataFrame:
    return (
        DatePartitionedTable(df.sparkSession, output, df.schema.toDDL())
        .write(df)
        .read()
    )
