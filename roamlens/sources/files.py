"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import combinations, product
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")


class InputError(ValueError):
    """Raised when a job cannot start because its inputs are missing or would be overwritten."""


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def validate_paths(
    spark: SparkSession, inputs: Iterable[str | None], outputs: Iterable[str]
) -> None:
    """Check that all specified inputs exist and no output overlaps an input or another output."""
    input_paths = [path for path in inputs if path]
    outputs = list(outputs)
    if missing := [path for path in input_paths if not exists(spark, path)]:
        raise InputError(f"no such input: {', '.join(missing)}")
    for source, target in (*product(input_paths, outputs), *combinations(outputs, 2)):
        source_uri = _canonicalize_path(spark, source)
        target_uri = _canonicalize_path(spark, target)
        if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
            raise InputError(f"writing to {target} would replace data of {source}")


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI of a path with a trailing slash, resolving local symlinks."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    resolved_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getHost() or uri.getAuthority()}{resolved_path.rstrip('/')}/"


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def move_entries(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move entries between directories on the same file system, failing rather than overwriting."""
    (fs, source_dir), (_, target_dir) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_dir)
    for name in names:
        source_path = source_dir.suffix(f"/{name}")
        target_path = target_dir.suffix(f"/{name}")
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {name} from {source} to {target}")


def list_partition_values(
    spark: SparkSession, table: str, column: str, parse: Callable[[str], T]
) -> list[T]:
    """Return the sorted values of a table's `column=value` entries, or [] if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, table)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    name_parts = (name.partition("=") for name in names)
    return sorted(parse(value) for key, _, value in name_parts if key == column)


def glob_files(spark: SparkSession, table: str, pattern: str) -> list[tuple[str, str]]:
    """Return (directory name, file name) for each match of a `directory/file` glob under a table."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{table}/{pattern}")
    matches = fs.globStatus(hadoop_path) or []
    return [tuple(status.getPath().toString().split("/")[-2:]) for status in matches]


def read_partitions(
    spark: SparkSession, table: str, names: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given partitions of a Parquet table without listing its other directories."""
    if not names:
        return create_empty_df(spark, schema)
    partition_paths = [f"{table}/{name}" for name in names]
    return spark.read.schema(schema).option("basePath", table).parquet(*partition_paths)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema. `limit(0)` tells the optimizer it is empty."""
    return spark.createDataFrame([], schema).limit(0)
