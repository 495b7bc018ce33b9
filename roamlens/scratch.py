"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that feed the next iteration of a loop, are materialized there as
Parquet. This protects them from executor loss, truncates their lineage, and lets Spark plan
downstream queries from their actual size rather than an estimate.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from roamlens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roamlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for this application under the shared directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_shared_dir(spark)}/roamlens-{app_id}/{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once by writing it to a scratch table, and return that table."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and observe an aggregate `metric` during the write to avoid a second pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    return materialize_with_metric(df, label, count(lit(1)))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the `with` block on exit.

    They would otherwise accumulate in jobs that write their results, especially streaming jobs.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
