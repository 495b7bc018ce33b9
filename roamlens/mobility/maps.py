"""Aggregate activity by grid cell or locality rather than by city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    struct,
    weekday,
    when,
)

from roamlens.events.facts import CORE_TYPES, count_by_type
from roamlens.functions.geo import grid_cell, has_valid_coordinates
from roamlens.functions.times import day_of, utc_to_local_time
from roamlens.operators.nearest import NearestPlace
from roamlens.operators.ranking import first_per_group

ANCHOR_CELLS_PER_DEGREE = 128


def build_activity_heatmap(
    activity: DataFrame, zooms: Sequence[int] = (0, 3, 6)
) -> DataFrame:
    """Compute the event count, user count and most frequent event type per grid cell.

    Zoom `z` has 2^z cells per degree. Events are counted once at the finest zoom, then rolled up.
    """
    max_zoom = max(zooms)
    per_user = activity.filter(has_valid_coordinates()).groupBy(
        *grid_cell(2**max_zoom), "user_id"
    )
    parent_cell = {
        name: floor(col(name) / F.pow(2, max_zoom - col("zoom"))).cast("int")
        for name in ("cell_y", "cell_x")
    }
    totals = {event_type: F.sum(f"{event_type}s") for event_type in CORE_TYPES}
    type_sort_keys = [
        struct((-total).alias("deficit"), lit(event_type).alias("kind"))
        for event_type, total in totals.items()
    ]
    return (
        per_user.agg(*count_by_type())
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumns(parent_cell)
        .groupBy("zoom", "cell_y", "cell_x")
        .agg(
            sum(totals.values()).alias("events"),
            count_distinct("user_id").alias("users"),
            least(*type_sort_keys)["kind"].alias("top_type"),
        )
    )


def aggregate_locality_activity(
    activity: DataFrame, localities: DataFrame
) -> DataFrame:
    """Aggregate events by nearest locality: event count, user count, and mean and max distance."""
    locality_index = NearestPlace(
        localities, "locality_id", "locality_lat", "locality_lon"
    )
    totals = (
        locality_index.join(activity.select("user_id", "lat", "lon"))
        .groupBy("locality_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            avg("distance_km").alias("mean_km"),
            F.max("distance_km").alias("max_km"),
        )
    )
    all_localities = localities.select("locality_id").join(
        totals, "locality_id", "left"
    )
    return all_localities.fillna(0, ["events", "users"])


def find_night_day_anchors(located_events: DataFrame) -> DataFrame:
    """Find each user's top night and working-hours cells, ranked by distinct local dates.

    `located_events` must include the `tz_name` of each event's zone. Night is 20:00 to 07:00, and
    working hours are 09:00 to 17:00 from Monday to Friday.
    """
    hour = F.hour("local_ts")
    period = when(~hour.between(7, 19), "night").when(
        hour.between(9, 16) & (weekday("local_ts") < 5), "work"
    )
    # Drop other hours after aggregating; filtering earlier would repeat the time zone conversion.
    cells = (
        located_events.filter(has_valid_coordinates())
        .withColumn("local_ts", utc_to_local_time("event_ts"))
        .withColumn("kind", period)
        .groupBy("user_id", "kind", *grid_cell(ANCHOR_CELLS_PER_DEGREE))
        .agg(
            count_distinct(day_of("local_ts")).alias("days"),
            count("kind").alias("events"),
        )
        .filter("events > 0")
    )
    order = [desc("days"), desc("events"), "cell_y", "cell_x"]
    return first_per_group(cells, ["user_id", "kind"], order)
