"""Merge overlapping or nearly adjacent intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_merged_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: Column | str,
    max_gap: Column | int,
) -> DataFrame:
    """Set each `start` to the start of its island: a run of same-key intervals at most `max_gap` apart.

    Each key is sorted in a single task, so pre-aggregate events to one interval per day or time slot.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    merge_limit = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    island_start = when(col(start) <= merge_limit, None).otherwise(col(start))
    return (
        intervals.withColumn("_opening", island_start)
        .withColumn(start, F.max("_opening").over(window))
        .drop("_opening")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: Column | int,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per merged interval with the keys, `start`, `end` and `aggregates` over its rows."""
    islands = with_merged_start(intervals, keys, start, end, max_gap)
    return islands.groupBy(*keys, start).agg(F.max(end).alias(end), *aggregates)
