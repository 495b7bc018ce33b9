"""Exact medians of groups that are too large to be sorted by one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, posexplode, shiftright

from roamlens.operators.skew import Lookup

MAX_SORTED_ROWS = 200_000
BUCKETS = 4_096


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the exact `median` of a bigint column for each group.

    Even-sized groups use the mean of the two middle values. The value range containing each middle
    rank is narrowed with successively finer histograms until it has few enough rows to sort.
    Keys must not be null. `df` is scanned once per iteration.
    """
    row_count = col("_rows")
    middle_ranks = array(shiftright(row_count + 1, 1), shiftright(row_count, 1) + 1)
    group_stats = df.groupBy(*keys).agg(*_range_aggregates(value))
    ranges = Lookup(
        group_stats.select("*", posexplode(middle_ranks).alias("_side", "_rank")), *keys
    )
    needs_narrowing = (row_count > MAX_SORTED_ROWS) & (col("_low") < col("_high"))
    offset = col(value) - col("_low")
    width = col("_high") - col("_low") + 1
    while not ranges.table.filter(needs_narrowing).isEmpty():
        ranges = Lookup(
            _narrow_ranges(df, ranges, value, floor(offset / width * BUCKETS)), *keys
        )
    middle_values = _narrow_ranges(df, ranges, value, offset)
    return middle_values.groupBy(*keys).agg(avg("_low").alias("median"))


def _range_aggregates(value: str) -> list[Column]:
    return [
        count("*").alias("_rows"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    ]


def _narrow_ranges(
    df: DataFrame, ranges: Lookup, value: str, bucket: Column
) -> DataFrame:
    """Narrow each range to the histogram bucket containing the target rank."""
    range_keys = [*ranges.keys, "_side", "_rank"]
    histogram = (
        ranges.join(df)
        .filter(col(value).between(col("_low"), col("_high")))
        .groupBy(*range_keys, bucket.alias("_bucket"))
        .agg(*_range_aggregates(value))
    )
    rank_offset = F.sum("_rows").over(
        Window.partitionBy(*range_keys).orderBy("_bucket")
    ) - col("_rows")
    return (
        histogram.withColumn("_rank", col("_rank") - rank_offset)
        .filter(col("_rank").between(1, col("_rows")))
        .drop("_bucket")
    )
