"""Keyed state tables on plain Parquet, with upserts for incremental and streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from roamlens.operators.ranking import first_per_group
from roamlens.sources import files
from roamlens.sources.sinks import overwrite

# Once this many change sets accumulate, the next upsert compacts them into a new snapshot.
MAX_CHANGE_SETS = 16

_SNAPSHOT_SLOTS = ("a", "b")
_VERSION_MARKER = ".version"


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    Between compactions, an upsert writes only its changes. It writes to a directory the previous
    version does not use and commits with a version marker, so it is safe to retry after a failure
    at any point. Directories are reused in rotation, so old versions do not accumulate.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def version(self) -> int | None:
        """Return the latest committed version, if any."""
        return max(self._marked(), default=None)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version, considering only versions earlier than `before`."""
        return self._merged(self._folders(before))

    def upsert(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """Commit `version` on top of the previous one: delete the `removed` keys and upsert `df`."""
        active_dirs = self._folders(before=version)
        changes = df.withColumn("_present", lit(True))
        if removed is not None:
            changes = changes.unionByName(removed, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version).cast("long"))
        if 0 < len(active_dirs) <= MAX_CHANGE_SETS:
            slots = [f"changes-{i}" for i in range(MAX_CHANGE_SETS)]
        else:
            slots, changes = _SNAPSHOT_SLOTS, (
                self._merged(active_dirs, changes) if active_dirs else df
            )
        target_path = (
            f"{self.path}/{next(name for name in slots if name not in active_dirs)}"
        )
        overwrite(changes, target_path)
        files.mark(self.spark, f"{target_path}/{_VERSION_MARKER}={version}")

    def _marked(self) -> dict[int, str]:
        markers = files.glob_files(self.spark, self.path, f"*/{_VERSION_MARKER}=*")
        return {int(marker.partition("=")[2]): dir_name for dir_name, marker in markers}

    def _folders(self, before: float) -> list[str]:
        """List the directories of the latest snapshot and its change sets, earlier than `before`."""
        active_dirs = []
        for version, dir_name in sorted(self._marked().items()):
            if version < before and (active_dirs or dir_name in _SNAPSHOT_SLOTS):
                active_dirs = (
                    [dir_name]
                    if dir_name in _SNAPSHOT_SLOTS
                    else [*active_dirs, dir_name]
                )
        return active_dirs

    def _merged(
        self, active_dirs: list[str], changes: DataFrame | None = None
    ) -> DataFrame:
        if not active_dirs:
            return files.create_empty_df(self.spark, self.schema)
        snapshot_path, *change_paths = (
            f"{self.path}/{dir_name}" for dir_name in active_dirs
        )
        snapshot = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if change_paths:
            reader = self.spark.read.schema(
                f"{self.schema}, _present boolean, _version bigint"
            )
            stored_changes = reader.parquet(*change_paths)
            changes = (
                stored_changes
                if changes is None
                else stored_changes.unionByName(changes)
            )
        if changes is None:
            return snapshot
        latest_changes = first_per_group(
            changes, self.keys, [desc("_version"), desc("_present")]
        )
        unchanged_df = snapshot.join(changes, list(self.keys), "anti").select(
            *snapshot.columns
        )
        return unchanged_df.union(
            latest_changes.filter("_present").select(*snapshot.columns)
        )
