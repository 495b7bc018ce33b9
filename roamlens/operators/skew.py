"""Skew-aware joins that salt hot keys so no task gets all rows for one user, channel or place."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from roamlens.scratch import materialize_with_count
from roamlens.session import run_concurrently

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_PIECE = 500_000
ROWS_PER_BLOCK = 500
ROWS_PER_TASK = 250_000

# Larger hot-key tables use a shuffle join, which is itself salted for the most frequent keys.
MAX_BROADCAST_KEYS = 500_000

_SAMPLES_PER_SALT_BUCKET = 25
_SKEW_FACTOR = 8


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that are too frequent for one task, with a salt bucket count for each.

    Salt that table with `scatter`, `replicate` the other side, and join on the keys plus the salt.
    """

    keys: tuple[str, ...]
    pieces: DataFrame | None = None
    hottest: HotKeys | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], piece_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a sample. The estimates affect only partitioning, never results."""
        piece_rows = piece_rows or ROWS_PER_PIECE
        fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / piece_rows)
        # Match keys by hash so that null keys can also be detected as hot and salted.
        hash_col = f"_key_{piece_rows}"
        count_col = f"_pieces_{piece_rows}"
        hashed = df.select(xxhash64(*keys).alias(hash_col))
        num_buckets = ceil(count("*") / (piece_rows * fraction)).cast("int")
        bucket_counts = (
            hashed.sample(fraction=fraction, seed=1)
            .groupBy(hash_col)
            .agg(num_buckets.alias(count_col))
        )
        hot_keys, num_hot_keys = materialize_with_count(
            bucket_counts.filter(col(count_col) > 1), "hot-keys"
        )
        if num_hot_keys == 0:
            return cls(tuple(keys))
        if num_hot_keys <= MAX_BROADCAST_KEYS:
            return cls(tuple(keys), broadcast(hot_keys), cls((hash_col,)))
        return cls(
            tuple(keys), hot_keys, cls.of(hashed, [hash_col], piece_rows * _SKEW_FACTOR)
        )

    def __bool__(self) -> bool:
        return self.pieces is not None

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column that is true where the row's key is hot."""
        if not self:
            return df.withColumn(name, lit(False))
        return (
            self._with_pieces(df).withColumn(name, col("_pieces") > 1).drop("_pieces")
        )

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row and its partition id, so identical rows from different tasks
        are still distributed. It must be deterministic across task retries, so floating-point
        columns are excluded: a recomputed sum may differ in its last bit.
        """
        if not self:
            return df.withColumn(salt_col, lit(0))
        hash_inputs = [
            _to_hashable(*field)
            for field in df.dtypes
            if field[1] not in ("float", "double")
        ]
        salt = pmod(F.hash(spark_partition_id(), *hash_inputs), col("_pieces"))
        return self._with_pieces(df).withColumn(salt_col, salt).drop("_pieces")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(df).withColumn(salt_col, all_salts).drop("_pieces")

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed `df` with a table that has few rows per key, salting any hot keys."""
        if not self:
            return df.join(table, list(self.keys), how)
        salted = self.scatter(df, "_salt")
        replicated = self.replicate(table, "_salt")
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hash_col, count_col = self.pieces.columns
        joined = self.hottest.join(
            df.withColumn(hash_col, xxhash64(*self.keys)), self.pieces, "left"
        )
        return joined.withColumn("_pieces", coalesce(count_col, lit(1))).drop(
            hash_col, count_col
        )


class Lookup:
    """A materialized lookup table with one or a few rows per key, for joining to skewed data.

    It is broadcast if its row count is small enough; otherwise the other side's hot keys are salted.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table, self.size = materialize_with_count(table, "lookup")
        self.keys = list(keys)

    def join(self, df: DataFrame, how: str = "inner", **renames: str) -> DataFrame:
        """Join the lookup's columns to `df`. Keyword arguments rename them first, keys included."""
        table = self.table.withColumnsRenamed(renames)
        join_keys = [renames.get(key, key) for key in self.keys]
        if self.size <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(table), join_keys, how)
        return HotKeys.of(df, join_keys).join(df, table, how)


class SkewedTable:
    """A large materialized table with precomputed hot keys, for reuse in iterative joins."""

    def __init__(self, df: DataFrame, *keys: str):
        self.rows, row_count = materialize_with_count(df, "skewed")
        self._hot = (
            HotKeys.of(self.rows, keys) if row_count > ROWS_PER_PIECE else HotKeys(keys)
        )

    def join(self, values: DataFrame) -> DataFrame:
        """Join `values` (one row per key). A shuffle hash join avoids sorting the large side."""
        return self._hot.join(self.rows, values.hint("shuffle_hash"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the session's configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by byte size, which hurts when a small input is
    expensive to process. An explicit partition count prevents this.
    """
    spark = df.sparkSession
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count needed to use all cores and fit each partition in memory."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, -(-df.count() // ROWS_PER_TASK))


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key from each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` does no map-side deduplication, so all duplicates of a row would
    otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "_n": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_n", "min")]
            )
            yield batch.take(first_indices["_n_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema)


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on both sides.

    Each hot key's cross product is split into blocks of about `ROWS_PER_BLOCK` rows per side,
    which are distributed across tasks. Both inputs are scanned twice, so materialize them first
    if they are expensive to compute.
    """
    hot_left, hot_right = run_concurrently(
        left.sparkSession,
        lambda: HotKeys.of(left, keys, ROWS_PER_BLOCK),
        lambda: HotKeys.of(right, keys, ROWS_PER_BLOCK),
    )
    join_keys = list(keys)
    if hot_left or hot_right:
        join_keys += ["_row", "_column"]
        left = hot_right.replicate(hot_left.scatter(left, "_row"), "_column")
        right = hot_left.replicate(hot_right.scatter(right, "_column"), "_row")
    # Force a sort-merge join: Spark's size estimates ignore `explode` and could trigger a broadcast.
    matches = spread(left, *join_keys).join(
        spread(right, *join_keys).hint("merge"), join_keys
    )
    return matches.drop("_row", "_column")


def _to_hashable(name: str, kind: str) -> Column:
    """Cast the column to string if its type contains a map or variant, which Spark cannot hash."""
    return (
        col(name).cast("string")
        if re.search(r"\b(map<|variant\b)", kind)
        else col(name)
    )
