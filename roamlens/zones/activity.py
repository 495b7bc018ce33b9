"""Event volume and trends per zone.

Events are pre-aggregated before any window partitioned by zone, so the window's input size is
bounded by the number of zones and dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count_distinct,
    expr,
    extract,
    greatest,
    hour,
    isnotnull,
    lag,
    lit,
    size,
    struct,
    transform,
    weekday,
    weekofyear,
    when,
)

from roamlens.events.facts import (
    CORE_TYPES,
    flatten_core_events,
    filter_with_user_and_time,
    count_by_type,
    deduplicate_core_events,
    fingerprint,
    is_direct_message,
)
from roamlens.events.locate import Zones
from roamlens.functions.arrays import array_median
from roamlens.functions.geo import distance_km, has_position
from roamlens.functions.times import (
    DateRange,
    day_of,
    month_start,
    utc_to_local_time,
    week_start,
)
from roamlens.operators.ranking import first_per_group
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import SlicingPlan, Timeline


def daily_counts(
    located_events: DataFrame, zones: Zones, period: DateRange
) -> DataFrame:
    """Count `events` per zone and `report_day` in the period, filling missing days with 0."""
    counts = located_events.groupBy("zone_id", day_of().alias("report_day")).agg(
        F.count("*").alias("events")
    )
    date_spine = zones.table.select("zone_id", period.each_day().alias("report_day"))
    return date_spine.join(counts, ["zone_id", "report_day"], "left").fillna(0)


def compute_weekly_trend(
    located_events: DataFrame, zones: Zones, period: DateRange
) -> DataFrame:
    """Count events by type per zone and week, with the week-over-week change and zone rank."""
    counts = located_events.groupBy("zone_id", week_start().alias("week_start")).agg(
        *count_by_type()
    )
    week_spine = zones.table.select(
        "zone_id", period.each_week().alias("week_start")
    ).withColumns(
        {
            "iso_year": extract(lit("yearofweek"), "week_start"),
            "iso_week": weekofyear("week_start"),
        }
    )
    total = sum(col(f"{event_type}s") for event_type in CORE_TYPES)
    previous_total = lag(total).over(
        Window.partitionBy("zone_id").orderBy("week_start")
    )
    rank = F.rank().over(Window.partitionBy("week_start").orderBy(total.desc()))
    return (
        week_spine.join(counts, ["zone_id", "week_start"], "left")
        .fillna(0)
        .withColumns({"week_change": total - previous_total, "zone_rank": rank})
    )


def build_activity_rollup(located_events: DataFrame) -> DataFrame:
    """Count events and exact distinct users by zone, month and type, with all subtotals."""
    return (
        located_events.groupBy(
            "zone_id", month_start().alias("month_start"), "event_type", "user_id"
        )
        .count()
        .cube("zone_id", "month_start", "event_type")
        .agg(F.sum("count").alias("events"), count_distinct("user_id").alias("users"))
    )


def aggregate_by_local_hour(located_events: DataFrame) -> DataFrame:
    """Count events and users per zone, local weekday (1 is Monday) and local hour.

    Requires a `tz_name` column.
    """
    return (
        located_events.withColumn("local_ts", utc_to_local_time("event_ts"))
        .groupBy(
            "zone_id",
            (weekday("local_ts") + 1).alias("local_weekday"),
            hour("local_ts").alias("local_hour"),
        )
        .agg(F.count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def detect_spikes(
    daily_activity: DataFrame, history_days: int = 28, min_score: float = 5.0
) -> DataFrame:
    """Find days more than `min_score` median absolute deviations above the trailing median."""
    trailing_window = (
        Window.partitionBy("zone_id")
        .orderBy("report_day")
        .rowsBetween(-history_days, -1)
    )
    deviations = transform("history", lambda count: F.abs(count - col("baseline")))
    score = (col("events") - col("baseline")) / greatest("spread", lit(1.0))
    return (
        daily_activity.withColumn(
            "history", collect_list("events").over(trailing_window)
        )
        .filter(size("history") == history_days)
        .withColumn("baseline", array_median("history"))
        .withColumn("spread", array_median(deviations))
        .withColumn("score", score)
        .filter(col("score") > min_score)
        .drop("history")
    )


def compute_message_flows(events: DataFrame, zones: Zones) -> DataFrame:
    """Count messages between zones, using the recipient's last known zone at send time.

    Each message is added to its recipient's timeline and matched to the latest sighting. This
    implements an as-of join in a single pass over the events.
    """
    recipient = when(is_direct_message(), col("event.message_to")).alias("recipient")
    core_events = filter_with_user_and_time(
        flatten_core_events(events, recipient, fingerprint(events))
    )
    slicing = SlicingPlan.of(core_events, ["user_id", "recipient"])
    sighting_fields = "user_id, false, null, null"
    delivery_fields = "recipient, true, user_id, fingerprint"
    entries = zones.locate(core_events).selectExpr(
        f"stack(2, {sighting_fields}, {delivery_fields}) as (user_id, is_delivery, sender, fingerprint)",
        "event_ts",
        "zone_id",
    )
    sighting = when(~col("is_delivery"), struct("event_ts", "zone_id"))
    return (
        Timeline(
            entries.filter("user_id is not null"),
            slicing,
            ["is_delivery"],
            distinct=True,
        )
        .running_max("last_seen", sighting)
        .filter("is_delivery")
        .groupBy(
            col("zone_id").alias("from_zone"), col("last_seen.zone_id").alias("to_zone")
        )
        .agg(
            F.count("*").alias("messages"),
            count_distinct("sender").alias("senders"),
            count_distinct("user_id").alias("recipients"),
        )
    )


def compute_reaction_reach(events: DataFrame, zones: Zones) -> DataFrame:
    """Measure the geographic reach of each zone's messages from their reactions.

    Returns, per zone, the number of `messages` with reactions, the number of `reactions`, the
    fraction from the same zone (`local_share`) and their mean distance from the message
    (`mean_km`). Messages are deduplicated by id, keeping the earliest. A viral message is a hot
    join key, so `Lookup` is used to mitigate skew.
    """
    geotagged_events = events.filter(has_position() & isnotnull("event.message_id"))
    messages = flatten_core_events(geotagged_events, "event.message_id").filter(
        "event_type = 'message'"
    )
    order_by = [asc_nulls_last("event_ts"), "lat", "lon"]
    origins = zones.locate(first_per_group(messages, ["message_id"], order_by))
    origins = Lookup(
        origins.select("message_id", "zone_id", "lat", "lon"), "message_id"
    )
    reactions = deduplicate_core_events(
        geotagged_events.filter("event_type = 'reaction'"), "message_id"
    )
    reactions_with_origin = zones.locate(
        origins.join(reactions, zone_id="origin", lat="y", lon="x")
    )
    return reactions_with_origin.groupBy(col("origin").alias("zone_id")).agg(
        count_distinct("message_id").alias("messages"),
        F.count("*").alias("reactions"),
        avg(expr("zone_id = origin").cast("int")).alias("local_share"),
        avg(distance_km("y", "x", "lat", "lon")).alias("mean_km"),
    )
