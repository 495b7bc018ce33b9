"""Skew-aware window functions over each user's rows in time order.

A plain window sends all of a user's rows to one task, and one user may own a third of all rows.
Hot users are therefore detected by sampling, and their rows are split into time slices that are
shuffled and sorted independently. All other users keep a single window partition. State crosses
slice boundaries through a summary with one row per slice, whose size is bounded by the time range.
Rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lag,
    lead,
    lit,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from roamlens.functions.times import time_slot
from roamlens.operators.skew import HotKeys, estimate_num_partitions
from roamlens.scratch import materialize

SLICE_DURATION = timedelta(minutes=15)
HOT_SLICE_DURATION = timedelta(seconds=1)

_PRECEDING_FRAME = Window.unboundedPreceding, -1
_NEXT_ROW_FRAME = 1, 1

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class SlicingPlan:
    """Hot users that need slicing (`busy_users`) and their still oversized slots (`floods`)."""

    busy_users: HotKeys = HotKeys(("user_id",))
    floods: HotKeys = HotKeys(("user_id", "_slot"))

    @classmethod
    def of(cls, df: DataFrame, user_cols: Sequence[str] = ("user_id",)) -> SlicingPlan:
        """Detect hot users and `event_ts` slots, counting a row once for each of `user_cols`.

        Pass the cheapest DataFrame that has the same skew, such as events before zone assignment.
        """
        user = explode(array(*user_cols))
        slot = time_slot("event_ts", SLICE_DURATION)
        user_slots = df.select(user.alias("user_id"), slot.alias("_slot")).dropna(
            subset="user_id"
        )
        hot_users = HotKeys.of(user_slots, ["user_id"])
        return (
            cls(hot_users, HotKeys.of(user_slots, ["user_id", "_slot"]))
            if hot_users
            else cls()
        )

    def __bool__(self) -> bool:
        return bool(self.busy_users)

    def cut(self, df: DataFrame, time_col: str = "event_ts") -> DataFrame:
        """Add the hot-key flags `_busy` and `_flooded`, and `_slice`, the slice start in seconds.

        Users who are not hot have all their rows in slice 0.
        """
        flagged = self.busy_users.flag(df, "_busy").withColumn(
            "_slot", time_slot(time_col, SLICE_DURATION)
        )
        slice_start = (
            when(~col("_busy"), 0)
            .when(col("_flooded"), time_slot(time_col, HOT_SLICE_DURATION))
            .otherwise(col("_slot") * (SLICE_DURATION // HOT_SLICE_DURATION))
        )
        return (
            self.floods.flag(flagged, "_flooded")
            .withColumn("_slice", slice_start)
            .drop("_slot")
        )


class Timeline:
    """Rows partitioned by `user_id` and ordered by `time_col`, then by `tiebreakers`.

    With `distinct`, exact duplicates are dropped using the sort the window already needs. Without
    it all rows are kept, so enable it wherever a row may be heavily duplicated.
    """

    def __init__(
        self,
        df: DataFrame,
        slicing: SlicingPlan,
        tiebreakers: Sequence[str],
        time_col: str = "event_ts",
        distinct: bool = False,
        num_partitions: int | None = None,
    ):
        self.slicing = slicing
        self.ties = tiebreakers
        self.time = time_col
        self.columns = df.columns
        self._given, self._distinct = df, distinct
        self._piece = ["user_id", "_slice"] if slicing else ["user_id"]
        window = Window.partitionBy(self._piece)
        self._in_order = window.orderBy(time_col, *tiebreakers)
        self._so_far = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._with_copies = self._rows = slicing.cut(df, time_col)
        if distinct and slicing.floods:
            # Time slicing cannot split up duplicates, so drop them before the window shuffle.
            hot_slot_rows = self._rows.filter("_flooded").distinct()
            self._rows = self._rows.filter("not _flooded").union(hot_slot_rows)
        if num_partitions:
            self._rows = self._rows.repartition(num_partitions, *self._piece)
        if distinct:
            dedup_window = window.orderBy(
                time_col,
                *tiebreakers,
                *df.drop("user_id", time_col, *tiebreakers).columns,
            )
            is_duplicate = row_number().over(dedup_window) > rank().over(dedup_window)
            self._rows = self._rows.withColumn("_is_copy", is_duplicate).filter(
                "not _is_copy"
            )

    def rows(self) -> DataFrame:
        return self._rows.select(*self.columns)

    def in_small_tasks(self) -> Timeline:
        """Repartition into fixed-size partitions, for operations with high per-row memory use."""
        num_partitions = estimate_num_partitions(self._given)
        return Timeline(
            self._given,
            self.slicing,
            self.ties,
            self.time,
            self._distinct,
            num_partitions,
        )

    def tallies(self, keys: Column) -> DataFrame:
        """Return the `events` count, `first_ts` and `last_ts` per user and key.

        `keys` is a generator expression that yields several keys per row. Only the aggregates of
        hot users are shuffled again, to combine their slices.
        """
        key_cols = self._rows.select(keys).columns

        def aggregate_by_key(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            grouped = df.select(*partition_cols, self.time, keys).groupBy(
                *partition_cols, *key_cols
            )
            time_bounds = F.min(self.time).alias("first_ts"), F.max(self.time).alias(
                "last_ts"
            )
            return grouped.agg(count("*").alias("events"), *time_bounds).drop("_slice")

        # Recompute the flag after the shuffle so the exchange has the same columns for all readers.
        flagged = self.slicing.busy_users.flag(self._rows, "_busy")
        unsliced_counts = aggregate_by_key(flagged.filter("not _busy"), self._piece)
        return unsliced_counts.union(
            aggregate_by_key(flagged.filter("_busy"), ["user_id"])
        )

    def derive(self, df: DataFrame, time_col: str | None = None) -> Timeline:
        """Build a timeline from derived rows, materializing them if slicing will read them twice."""
        df = materialize(df, "timeline") if self.slicing else df
        return Timeline(df, self.slicing, self.ties, time_col or self.time)

    def with_next(self, *columns: str) -> DataFrame:
        """Add a `next` struct with the following row's `columns`, null for a user's last row."""
        row = struct(*columns)
        with_lead = self._rows.withColumn("_next", lead(row).over(self._in_order))
        sortable_row = struct(self.time, *self.ties, row.alias("row"))
        with_lead = self._carry(
            with_lead, self._with_copies, F.min, sortable_row, _NEXT_ROW_FRAME
        )
        return with_lead.select(
            *self.columns, coalesce("_next", "_carried.row").alias("next")
        )

    def running_sum(self, output_col: str, amount: Column) -> DataFrame:
        """Add the running sum of the non-null `amount`, including the current row."""
        slice_sums = self._rows.withColumn("_own", F.sum(amount).over(self._so_far))
        with_carry = self._carry(
            slice_sums, self._rows, F.sum, amount, _PRECEDING_FRAME
        )
        return with_carry.select(
            *self.columns, (col("_own") + zeroifnull("_carried")).alias(output_col)
        )

    def running_max(self, output_col: str, value: Column) -> DataFrame:
        """Add the running maximum of `value`, including the current row.

        If `value` is a struct whose first field is the timestamp, this acts as an as-of join.
        """
        slice_max = self._rows.withColumn("_own", F.max(value).over(self._so_far))
        with_carry = self._carry(
            slice_max, self._with_copies, F.max, value, _PRECEDING_FRAME
        )
        return with_carry.select(
            *self.columns, greatest("_own", "_carried").alias(output_col)
        )

    def stretches(self, column: str, cut: Column) -> DataFrame:
        """Collapse each run of equal `column` values to its last row, with `first_ts` and `events`.

        A run also ends at a slice boundary and wherever `cut`, which may reference `next_ts`, is
        true. This leaves one row per slice and value change, regardless of a user's event count.
        """
        window = self._in_order
        run_ends = self._rows.withColumns(
            {
                "_seen": row_number().over(window),
                "_after": lead(column).over(window),
                "next_ts": lead(self.time).over(window),
                "first_ts": first(self.time).over(self._so_far),
            }
        ).filter(~col(column).eqNullSafe(col("_after")) | cut)
        return run_ends.select(
            *self.columns,
            coalesce(lag("next_ts").over(window), "first_ts").alias("first_ts"),
            (col("_seen") - lag("_seen", 1, 0).over(window)).alias("events"),
        )

    def _carry(
        self,
        df: DataFrame,
        source_df: DataFrame,
        agg_func: Aggregate,
        value: Column,
        frame: tuple[int, int],
    ) -> DataFrame:
        """Add `_carried`: `value` aggregated over the user's slices in `frame`, or null if none."""
        if not self.slicing:
            return df.withColumn("_carried", when(lit(False), value))
        slice_window = (
            Window.partitionBy("user_id").orderBy("_slice").rowsBetween(*frame)
        )
        slice_summary = (
            source_df.filter("_busy")
            .groupBy("_slice", "user_id")
            .agg(agg_func(value).alias("_carried"))
            .withColumn("_carried", agg_func(col("_carried")).over(slice_window))
        )
        return df.join(slice_summary, ["user_id", "_slice"], "left")
