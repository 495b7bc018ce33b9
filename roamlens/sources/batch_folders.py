"""Batch-partitioned Parquet tables for incremental and streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roamlens.sources import files
from roamlens.sources.sinks import overwrite

_PARTITION_COLUMN = "batch"
# Use a custom marker because Hadoop's `_SUCCESS` marker can be disabled.
_COMPLETION_MARKER = ".complete"


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table with one `batch=N` partition per batch, committed by a completion marker.

    A batch writes only its own partition and never uses it as input, so it can safely be retried
    after a failure at any point.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(
        self, df: DataFrame, batch_id: int, *partition_cols: str, regroup: bool = True
    ) -> DataFrame:
        """Write and commit a batch, then return its rows read back from storage."""
        overwrite(
            df,
            f"{self.path}/{_PARTITION_COLUMN}={batch_id}",
            *partition_cols,
            regroup=regroup,
        )
        files.mark(
            self.spark,
            f"{self.path}/{_PARTITION_COLUMN}={batch_id}/{_COMPLETION_MARKER}",
        )
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        partition_names = [f"{_PARTITION_COLUMN}={batch_id}" for batch_id in batch_ids]
        return files.read_partitions(
            self.spark, self.path, partition_names, self.schema
        ).drop(_PARTITION_COLUMN)

    def read_all(self, but: int | None = None) -> DataFrame:
        """Read all committed batches except `but`, the id of a batch being retried."""
        return self.read(batch_id for batch_id in self._numbers() if batch_id != but)

    def partitions(self, batch_id: int, partition_col: str) -> list[int]:
        """List the values of an integer partition column within a batch."""
        return files.list_partition_values(
            self.spark,
            f"{self.path}/{_PARTITION_COLUMN}={batch_id}",
            partition_col,
            int,
        )

    def latest(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch id below `before`, or None if there is none."""
        return max(
            (batch_id for batch_id in self._numbers() if batch_id < before),
            default=None,
        )

    def read_latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch below `before`, or return an empty DataFrame."""
        batch_id = self.latest(before)
        return self.read([] if batch_id is None else [batch_id])

    def _numbers(self) -> list[int]:
        markers = files.glob_files(
            self.spark, self.path, f"{_PARTITION_COLUMN}=*/{_COMPLETION_MARKER}"
        )
        return [int(dir_name.partition("=")[2]) for dir_name, _ in markers]
