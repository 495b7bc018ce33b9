"""Idempotent Parquet sinks: retrying after a failure does not duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _write(
    df: DataFrame,
    path: str,
    partition_cols: tuple[str, ...],
    overwrite_mode: str,
    regroup: bool,
) -> None:
    # Rebalancing avoids small files while still splitting a skewed partition across tasks.
    output_df = (
        df.hint("rebalance", *partition_cols) if partition_cols and regroup else df
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_cols).parquet(path)


def overwrite(
    df: DataFrame, path: str, *partition_cols: str, regroup: bool = True
) -> None:
    """Overwrite the entire table, including stale partitions and partial output.

    Set `regroup=False` to avoid a shuffle when each task writes to only a few partitions.
    """
    _write(df, path, partition_cols, "static", regroup)


def overwrite_folders(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    _write(df, path, partition_cols, "dynamic", regroup=True)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` using the schema and column order of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    overwrite(df, path, *partition_cols)
    return read_back(df, path)
