"""Nightly job that publishes the three full-history marts as plain Parquet at fixed paths.

Incremental state is stored under `state`, with one directory per version of the zones. Editing the
city file therefore triggers a full rebuild from all event partitions. State directories of earlier
versions are not cleaned up and can be deleted manually.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from roamlens.events.locate import Zones
from roamlens.events.time_zones import zones_with_clocks
from roamlens.plans import marts
from roamlens.plans.incremental import (
    IncrementalSuggestions,
    IncrementalUserMart,
    IncrementalZoneMart,
)
from roamlens.plans.marts_job import get_mart_paths, get_processing_time
from roamlens.scratch import staging_scope
from roamlens.session import run_concurrently
from roamlens.sources import directory, files
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.sinks import overwrite
from roamlens.visits.homes import HOME_DAYS


def read_published_marts(spark: SparkSession, output_path: str) -> dict[str, DataFrame]:
    """Read the published marts as plain Parquet, as a downstream consumer would."""
    return {
        name: spark.read.parquet(path)
        for name, path in get_mart_paths(output_path).items()
    }


@dataclass(frozen=True)
class NightlyJob:
    """Parameters of a nightly run."""

    date: date
    events_path: str
    output_path: str
    cities_path: str
    time_zones_path: str | None = None
    home_days: int = HOME_DAYS

    def run(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Ingest new partitions through the run date, publish the marts and read them back.

        Invalid inputs raise an `InputError` before anything is written. The run can be retried
        after a failure at any point.
        """
        mart_paths = get_mart_paths(self.output_path)
        state_root = f"{self.output_path}/state"
        input_paths = (self.events_path, self.cities_path, self.time_zones_path)
        files.validate_paths(spark, input_paths, [*mart_paths.values(), state_root])
        with staging_scope(spark):
            time_zones = directory.load_time_zones(spark, self.time_zones_path)
            zones = zones_with_clocks(
                directory.load_zones(spark, self.cities_path), time_zones
            )
            user_mart, zone_mart, pairs = self._catch_up(
                spark, zones, f"{state_root}/{self._edition(zones)}"
            )
            pairs = marts.build_pair_mart_from_pairs(
                pairs, zones, get_processing_time(self.date)
            )
            # An empty partitioned write produces no data files to infer the schema from.
            partition_cols = () if zone_mart.isEmpty() else marts.ZONE_PARTITION_COLUMNS
            run_concurrently(
                spark,
                lambda: overwrite(user_mart, mart_paths["user"]),
                lambda: overwrite(zone_mart, mart_paths["zone"], *partition_cols),
                lambda: overwrite(pairs, mart_paths["pair"]),
            )
        return read_published_marts(spark, self.output_path)

    def _edition(self, zones: Zones) -> str:
        """Return a fingerprint of everything the stored state depends on, other than the events."""
        digest = zones.table.agg(
            bit_xor(xxhash64(*sorted(zones.table.columns)))
        ).first()[0]
        return f"zones-{(digest or 0) % 2**64:016x}-home-{self.home_days}"

    def _catch_up(
        self, spark: SparkSession, zones: Zones, state_path: str
    ) -> list[DataFrame]:
        source = DatePartitionedTable(spark, self.events_path)
        progress_path = f"{state_path}/taken"
        processed_dates = set(
            files.list_partition_values(spark, progress_path, "day", date.fromisoformat)
        )
        if processed_dates and max(processed_dates) > self.date:
            raise files.InputError(
                f"the marts already hold {max(processed_dates)}, and cannot go back"
            )
        pending_dates = [
            day
            for day in source.days()
            if day <= self.date and day not in processed_dates
        ]
        incremental_marts = (
            IncrementalUserMart(source, zones, f"{state_path}/user", self.home_days),
            IncrementalZoneMart(source, zones, f"{state_path}/zone"),
            IncrementalSuggestions(source, zones, f"{state_path}/pair"),
        )
        if not processed_dates:
            run_concurrently(
                spark, *(partial(mart.load, self.date) for mart in incremental_marts)
            )
        for day in pending_dates:
            if processed_dates:
                run_concurrently(
                    spark, *(partial(mart.update, day) for mart in incremental_marts)
                )
            files.mark(spark, f"{progress_path}/day={day}")
        return [mart.read() for mart in incremental_marts]
