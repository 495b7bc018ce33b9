"""Find co-located users, either at the same time or across their location history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from roamlens.functions.geo import distance_km, grid_cell, has_valid_coordinates
from roamlens.functions.times import day_of, interval_literal, time_slot
from roamlens.operators.overlap import jaccard, find_overlapping_pairs
from roamlens.operators.proximity import (
    cube_id_expr,
    with_cartesian_coords,
    explode_nearby_cubes,
)
from roamlens.operators.ranking import first_per_group
from roamlens.operators.skew import Lookup, block_join
from roamlens.scratch import materialize, materialize_with_metric
from roamlens.social.relations import PAIR_KEYS, canonical_pair

FOOTPRINT_CELLS_PER_DEGREE = 32

# Approximate event count at which a user is treated as a hot key within a space-time cell.
REGULAR_EVENTS = 40
_HOT_USER_SAMPLES = 4

# Sentinel outside the range of real cell ids (-2^28 to 2^28).
_NO_CELL = 1 << 40


def find_user_encounters(
    points: DataFrame, radius_km: float = 0.1, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find pairs of users with events that are close in both space and time.

    A user's events at one position in one time slot of length `within` are aggregated into a
    *visit*, and only visits are compared. An encounter is dated by its earlier event, so each visit
    only probes forward in time, into the space-time cells within range.
    """
    side_km = 5 * radius_km
    slot_length = 4 * within
    max_gap = interval_literal(within)
    slot = struct(day_of().alias("day"), time_slot("event_ts", within).alias("number"))
    visit_key = struct("user_id", "lat", "lon", slot.alias("slot"))
    visit_events = points.select(visit_key.alias("visit"), "event_ts")
    bounds = F.min("event_ts").alias("event_ts"), F.max("event_ts").alias("until")
    visit_cols = ["user_id", "event_ts", "until", "lat", "lon"]
    visits = (
        visit_events.groupBy("visit")
        .agg(*bounds)
        .select("*", "visit.*")
        .select(*visit_cols)
    )
    visits = with_cartesian_coords(materialize(visits, "visits"))

    horizon = col("until") + max_gap
    first_slot = time_slot("event_ts", slot_length)
    last_slot = time_slot(horizon, slot_length)
    probes = explode_nearby_cubes(
        visits.withColumn("slot", explode(sequence(first_slot, last_slot))),
        side_km,
        radius_km,
    ).select(xxhash64("cube", "slot").alias("cell"), *visit_cols)
    targets = visits.select(
        xxhash64(cube_id_expr(side_km), first_slot), *visit_cols
    ).toDF("cell", "other", "other_ts", "other_until", "other_lat", "other_lon")
    probes, targets = _isolate_hot_users(probes, targets)
    in_window = expr("user_id != other and other_ts >= event_ts") & (
        col("other_ts") <= horizon
    )
    distance = when(in_window, distance_km("lat", "lon", "other_lat", "other_lon"))

    # A visit may start too early to match the other visit. Its time bounds don't identify the
    # first matching event, so that is resolved with an as-of join.
    earliest_ts = col("other_ts") - max_gap
    asof_key = struct(visit_key.alias("visit"), earliest_ts.alias("ts"))
    pending_key = when(col("event_ts") < earliest_ts, asof_key)
    encounters = (
        block_join(probes, targets, ["cell"])
        .filter(distance <= radius_km)
        .groupBy(
            *canonical_pair("user_id", "other"),
            day_of().alias("day"),
            pending_key.alias("doubt"),
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max(least("until", "other_until")).alias("last_ts"),
            F.min(distance).alias("min_km"),
        )
    )
    encounters, pending_count = materialize_with_metric(
        encounters, "meetings", count("doubt")
    )
    if pending_count:
        resolved = _asof_join_first_event(
            encounters.filter("doubt is not null"), visit_events
        )
        encounters = encounters.filter("doubt is null").unionByName(resolved)
    return encounters.groupBy(*PAIR_KEYS).agg(
        count_distinct("day").alias("days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("min_km").alias("min_km"),
    )


def _asof_join_first_event(encounters: DataFrame, visit_events: DataFrame) -> DataFrame:
    """Set `first_ts` to the time of the first event in `doubt.visit` at or after `doubt.ts`."""
    probes = encounters.withColumns(
        {"visit": col("doubt.visit"), "event_ts": col("doubt.ts")}
    )
    candidate_events = visit_events.distinct().join(probes, "visit", "semi")
    is_event = isnull("doubt")
    latest_first = Window.partitionBy("visit").orderBy(desc("event_ts"))
    return (
        probes.unionByName(candidate_events, allowMissingColumns=True)
        .withColumn(
            "first_ts", F.min(when(is_event, col("event_ts"))).over(latest_first)
        )
        .filter(~is_event)
        .select(*encounters.columns)
    )


def _isolate_hot_users(
    probes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each cell's hottest user a separate join key that only other users probe.

    This avoids comparing a hot user's events with each other. Self-comparisons for any other user
    cost no more than comparing that user with the hot one. Hot users are chosen from a sample; the
    choice affects only performance, never which encounters are found.
    """
    sampled = targets.sample(fraction=_HOT_USER_SAMPLES / REGULAR_EVENTS, seed=1)
    counts = sampled.groupBy("cell", col("other").alias("regular")).count()
    hot_counts = counts.filter(col("count") >= _HOT_USER_SAMPLES)
    top_per_cell = first_per_group(hot_counts, ["cell"], [desc("count"), "regular"])
    hot_users = Lookup(top_per_cell.drop("count"), "cell")
    if hot_users.size == 0:
        return probes, targets
    cell, hot_cell = col("cell"), xxhash64("cell")
    probe_keys = when(expr("user_id != regular"), array(cell, hot_cell)).otherwise(
        array(cell)
    )
    target_key = when(expr("other = regular"), hot_cell).otherwise(cell)
    return (
        hot_users.join(probes, "left")
        .withColumn("cell", explode(probe_keys))
        .drop("regular"),
        hot_users.join(targets, "left").withColumn("cell", target_key).drop("regular"),
    )


def find_similar_footprints(points: DataFrame) -> DataFrame:
    """Find user pairs whose footprints (sets of 3+ grid cells) have a Jaccard index of 0.5 or more.

    Uses prefix filtering: such a pair shares at least half of each footprint, so it shares three
    cells among the rarest `size // 2 + 3` of each. Candidates are generated from these triples and
    then verified, with no false negatives.
    """
    cell_y, cell_x = grid_cell(FOOTPRINT_CELLS_PER_DEGREE)
    cells = points.filter(has_valid_coordinates() & col("user_id").isNotNull()).select(
        col("user_id").alias("owner"),
        (cell_y.cast("long") * 65_536 + cell_x).alias("item"),
    )
    cells = materialize(cells.distinct(), "cells")
    cell_counts = Lookup(cells.groupBy("item").agg(count("*").alias("owners")), "item")
    by_user = Window.partitionBy("owner")
    ranked = cell_counts.join(cells).select(
        "owner",
        "item",
        count("*").over(by_user).alias("size"),
        row_number().over(by_user.orderBy("owners", "item")).alias("rarity"),
    )
    ranked = materialize(ranked.filter("size >= 3"), "footprints")
    sizes = ranked.filter("rarity = 1").select("owner", "size")
    # Two three-cell footprints only need to share two cells; pad with a sentinel to reach three.
    padding = sizes.filter("size = 3").select("owner", lit(_NO_CELL).alias("item"))
    prefixes = (
        ranked.filter("rarity <= size div 2 + 3").select("owner", "item").union(padding)
    )
    candidates = find_overlapping_pairs(prefixes, min_shared=3).select("left", "right")
    size_lookup = Lookup(sizes, "owner")
    pairs = size_lookup.join(
        materialize(candidates, "candidates"), owner="left", size="left_size"
    )
    pairs = size_lookup.join(pairs, owner="right", size="right_size")
    size_filtered = pairs.filter(
        "left_size <= 2 * right_size and right_size <= 2 * left_size"
    )
    return (
        block_join(size_filtered, cells.withColumnRenamed("owner", "left"), ["left"])
        .join(cells.withColumnRenamed("owner", "right"), ["right", "item"], "semi")
        .groupBy("left", "right", "left_size", "right_size")
        .agg(count("*").alias("shared"))
        .select("left", "right", "shared", jaccard())
        .toDF("user_left", "user_right", "shared_cells", "jaccard")
        .filter("jaccard >= 0.5")
    )
