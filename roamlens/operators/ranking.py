"""Top-N per group and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod

_RANK_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows
    even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_global_rank(
    df: DataFrame, count_col: str, key: str, rank_col: str
) -> DataFrame:
    """Number all rows from 1 by descending `count_col`, avoiding a single-partition sort.

    Counts that sum to n have at most sqrt(2n) distinct values. Rows are numbered within window
    partitions defined by the count and a hash bucket of the unique `key`, so only the cumulative
    sum of the partition sizes needs a global ordering.
    """
    partition_cols = [count_col, "_bucket"]
    bucketed = df.withColumn("_bucket", pmod(F.hash(key), lit(_RANK_BUCKETS)))
    global_window = Window.orderBy(desc(count_col), "_bucket")
    offsets = (
        bucketed.groupBy(*partition_cols)
        .agg(count("*").alias("_rows"))
        .select(
            *partition_cols,
            (F.sum("_rows").over(global_window) - col("_rows")).alias("_offset"),
        )
    )
    rank = col("_offset") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(key)
    )
    return bucketed.join(offsets, partition_cols).select(
        *df.columns, rank.alias(rank_col)
    )
