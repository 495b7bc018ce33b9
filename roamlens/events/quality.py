"""Data quality checks for missing partitions, invalid rows, late arrivals and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    when,
)

from roamlens.events.facts import (
    EVENT_KEY,
    event_user_id,
    event_time,
    flatten_with_fingerprint,
    flatten,
    is_core,
)
from roamlens.functions.geo import has_position, has_plausible_position
from roamlens.functions.times import DateRange, day_of
from roamlens.operators.skew import HotKeys, estimate_num_partitions


def build_delivery_report(events: DataFrame, period: DateRange) -> DataFrame:
    """Return partition statistics for each day of the period, including days with no partition."""
    is_usable = is_core() & has_position()
    daily_stats = events.groupBy("folder_date").agg(
        count("*").alias("row_count"),
        count_if(is_usable).alias("usable_rows"),
        count_distinct(when(is_usable, event_user_id())).alias("users"),
        F.min(when(is_usable, event_time())).alias("first_ts"),
        F.max(when(is_usable, event_time())).alias("last_ts"),
    )
    date_spine = events.sparkSession.range(1).select(
        period.each_day().alias("folder_date")
    )
    return (
        date_spine.join(daily_stats, "folder_date", "left")
        .select(
            "folder_date",
            isnull("row_count").alias("missing"),
            *daily_stats.columns[1:],
        )
        .fillna(0)
    )


def _quarantine_conditions() -> dict[str, Column]:
    """Return the conditions that quarantine a row, keyed by name. They never evaluate to null."""

    def null_to_false(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    return {
        "other_type": ~null_to_false(is_core()),
        "no_position": ~null_to_false(has_position()),
        "bad_position": null_to_false(has_position() & ~has_plausible_position()),
        "no_actor": event_user_id().isNull(),
        "no_time": event_time().isNull(),
        "future_time": null_to_false(days_late() < 0),
    }


def days_late() -> Column:
    """Return the number of days from the event date to its partition date."""
    return datediff("folder_date", day_of(event_time()))


def accepted(events: DataFrame) -> DataFrame:
    """Return the rows that pass all validation checks."""
    return events.filter(~greatest(*_quarantine_conditions().values()))


def quarantined(events: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the names of their failed checks in `faults`."""
    conditions = _quarantine_conditions()
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in conditions.items()))
    )
    return events.filter(greatest(*conditions.values())).withColumn(
        "faults", failed_checks
    )


def build_validation_report(events: DataFrame) -> DataFrame:
    """Report row counts, failures per check and the lateness of accepted rows, by partition."""
    conditions = _quarantine_conditions()
    is_invalid = greatest(*conditions)
    delay = when(~is_invalid, col("days_late")).otherwise(0)
    return (
        events.withColumns(conditions | {"days_late": days_late()})
        .groupBy("folder_date")
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in conditions),
            count_if(is_invalid).alias("quarantined"),
            count_if(~is_invalid).alias("accepted"),
            count_if(delay > 0).alias("late_rows"),
            F.max(delay).alias("max_days_late"),
        )
    )


def compute_delivery_delays(events: DataFrame) -> DataFrame:
    """Count core events by type and first-arrival delay (`days_late`), with the cumulative share.

    Events with no timestamp, or dated after their earliest partition, are excluded.
    """
    delay_counts = (
        flatten_with_fingerprint(
            events.filter(is_core()), days_late().alias("days_late")
        )
        .groupBy(*EVENT_KEY)
        .agg(F.min("days_late").alias("days_late"))
        .filter("days_late >= 0")
        .groupBy("event_type", "days_late")
        .agg(count("*").alias("events"))
    )
    type_window = Window.partitionBy("event_type")
    total = F.sum("events")
    cumulative_share = total.over(type_window.orderBy("days_late")) / total.over(
        type_window
    )
    return delay_counts.withColumn("share_arrived", cumulative_share)


def get_first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping all columns and the earliest partition date.

    Adds the occurrence count as `deliveries` and the latest partition date as `last_folder`.

    Most events are unique, so map-side aggregation would hold a whole input split in memory for
    no benefit. Rows are repartitioned into fixed-size partitions first instead. Only hot keys,
    with too many duplicates for one task, are aggregated map-side.
    """
    key_cols = events.drop("folder_date").columns

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            count("*").alias("deliveries"),
            F.max("folder_date").alias("last_folder"),
            F.min("folder_date").alias("folder_date"),
        )

    flagged_df = HotKeys.of(events, key_cols).flag(events, "_flooded")
    non_skewed_df = flagged_df.filter("not _flooded").repartition(
        estimate_num_partitions(events), *key_cols
    )
    return aggregate_duplicates(non_skewed_df).union(
        aggregate_duplicates(flagged_df.filter("_flooded"))
    )


def build_duplicate_report(first_deliveries: DataFrame) -> DataFrame:
    """Return one row per event that was delivered more than once."""
    first_folder = col("folder_date").alias("first_folder")
    duplicates = first_deliveries.filter("deliveries > 1")
    report = flatten(
        duplicates, "event.message_id", "deliveries", first_folder, "last_folder"
    )
    return report.drop("lat", "lon")
