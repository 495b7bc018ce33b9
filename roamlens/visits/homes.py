"""Compute users' latest and home cities. Home is the city of the most recent long enough streak.

A *span* records that a user was in a `city` on every day from `first_day` through an event at
`last_ts` in `zone_id`. A *streak* is a maximal span of consecutive days; events in other cities on
the same days do not interrupt it. Events with a null timestamp produce spans with null dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from roamlens.functions.times import day_of
from roamlens.operators.intervals import with_merged_start

HOME_DAYS = 27

SPAN_FIELDS = ("city", "zone_id", "first_day", "last_ts")
SPAN_ARRAY_TYPE = "array<struct<city: string, zone_id: bigint, first_day: date, last_ts: timestamp_ntz>>"

_USER_KEYS = ("user_id",)


def daily_visits(located_events: DataFrame) -> DataFrame:
    """Return the latest timestamp and event count per user, city and day."""
    return located_events.groupBy("user_id", "city", day_of().alias("visit_day")).agg(
        F.max("event_ts").alias("last_ts"), count("*").alias("events")
    )


def build_daily_spans(
    sightings: DataFrame, keys: Sequence[str] = _USER_KEYS
) -> DataFrame:
    """Build one span per user, zone and day, which bounds the row count for high-volume users."""
    grouped = sightings.groupBy(*keys, "city", "zone_id", day_of().alias("first_day"))
    return grouped.agg(F.max("event_ts").alias("last_ts"))


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans with the same user, zone and date range, keeping the latest `last_ts`."""
    grouped = spans.groupBy(
        "user_id", *SPAN_FIELDS[:-1], day_of("last_ts").alias("last_day")
    )
    return grouped.agg(F.max("last_ts").alias("last_ts")).drop("last_day")


def extend_to_streak_start(
    spans: DataFrame, keys: Sequence[str] = _USER_KEYS
) -> DataFrame:
    """Extend each span back to the first day of its streak.

    Spans are repartitioned by user once, so downstream per-user operations need no extra shuffle.
    """
    partitioned_spans = spans.repartition(*keys)
    return with_merged_start(
        partitioned_spans, [*keys, "city"], "first_day", day_of("last_ts"), 1
    )


def compact_spans(spans: DataFrame) -> DataFrame:
    """Compact extended spans to one row per streak and zone, without losing streak information."""
    return spans.groupBy("user_id", *SPAN_FIELDS[:-1]).agg(
        F.max("last_ts").alias("last_ts")
    )


def collect_spans() -> Column:
    """Aggregate a user's spans into a `SPAN_ARRAY_TYPE` value to store in the user's row."""
    return collect_list(struct(*SPAN_FIELDS))


def span_days() -> Column:
    return datediff(day_of("last_ts"), "first_day") + 1


def aggregate_streaks(spans: DataFrame) -> DataFrame:
    """Aggregate extended spans to one row per streak, with its date range, length and `last_ts`."""
    streaks = spans.groupBy("user_id", "city", "first_day").agg(
        F.max("last_ts").alias("last_ts")
    )
    date_cols = "first_day", day_of("last_ts").alias("last_day")
    return streaks.select(
        "user_id", "city", *date_cols, span_days().alias("days"), "last_ts"
    )


def latest_home(home_days: int = HOME_DAYS) -> Column:
    """Aggregate extended spans to a struct with the home `city`, or null if none lasts `home_days`."""
    return F.max(when(span_days() >= home_days, struct("last_ts", "zone_id", "city")))


def user_cities(
    spans: DataFrame,
    home_days: int = HOME_DAYS,
    keys: Sequence[str] = _USER_KEYS,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate extended spans to each user's last location and time, `home_city` and `extra_aggs`."""
    latest = F.max(struct("last_ts", "zone_id", "city"))
    return spans.groupBy(*keys).agg(
        latest["city"].alias("act_city"),
        latest["last_ts"].alias("last_ts"),
        latest["zone_id"].alias("zone_id"),
        latest_home(home_days)["city"].alias("home_city"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def get_home_cities(spans: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Return `user_id` and `home_city` from extended spans, omitting users with no home city."""
    qualifying_spans = spans.filter(span_days() >= home_days)
    return user_cities(qualifying_spans, home_days).select("user_id", "home_city")


def build_home_history(spans: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Build each user's home history by merging consecutive qualifying streaks in the same city."""
    streak_window = Window.partitionBy("user_id").orderBy("last_event")
    city_changed = ~col("city").eqNullSafe(lag("city").over(streak_window))
    last_day = day_of("last_event.last_ts")
    periods = (
        spans.filter(span_days() >= home_days)
        .groupBy("user_id", "city", "first_day")
        .agg(F.max(struct("last_ts", "zone_id")).alias("last_event"))
        .withColumn("moved", city_changed)
        .withColumn("period_no", count_if("moved").over(streak_window).cast("int"))
        .groupBy("user_id", "period_no", col("city").alias("home_city"))
        .agg(F.min("first_day").alias("first_day"), F.max(last_day).alias("last_day"))
    )
    period_window = Window.partitionBy("user_id").orderBy("period_no")
    return periods.withColumns(
        {
            "previous_city": lag("home_city").over(period_window),
            "is_current": lead("period_no").over(period_window).isNull(),
        }
    )


def sweep_home_days(spans: DataFrame, max_home_days: int = 60) -> DataFrame:
    """Evaluate each `home_days` threshold up to `max_home_days` in one pass over extended spans.

    `users` counts users with a home city at that threshold. Of these, `at_home` counts those last
    seen there, and `other_home` those whose home differs at the default threshold. A streak sets
    the home for the thresholds that it meets and no later streak does, so it is exploded only into
    those thresholds.
    """
    user_window = Window.partitionBy("user_id")
    recency_window = user_window.orderBy(desc("last_ts"), desc("zone_id"))
    max_later_days = F.max(span_days()).over(
        recency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    streaks = compact_spans(spans).select(
        (zeroifnull(max_later_days) + 1).alias("from_rule"),
        least(span_days(), lit(max_home_days)).alias("to_rule"),
        (col("city") == first("city").over(recency_window)).alias("at_home"),
        (col("city") != latest_home().over(user_window)["city"]).alias("other_home"),
    )
    thresholds = spans.sparkSession.range(1, max_home_days + 1).selectExpr(
        "int(id) AS home_days"
    )
    threshold_counts = (
        streaks.filter("from_rule <= to_rule")
        .withColumn("home_days", explode(sequence("from_rule", "to_rule")))
        .groupBy("home_days")
        .agg(
            count("*").alias("users"),
            count_if("at_home").alias("at_home"),
            count_if("other_home").alias("other_home"),
        )
    )
    return thresholds.join(threshold_counts, "home_days", "left").fillna(0)
