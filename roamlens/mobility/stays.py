"""Stay point detection on user tracks.

Tracks are segmented greedily: an event anchors a group, later events join it while they are within
the radius of the anchor, and the first one outside it anchors the next group. Each boundary depends
on the previous one, which window functions can't express, so sorted tracks go through `mapInArrow`.

A hot user's track is split into blocks that are scanned in parallel. Each block assumes an initial
anchor and is rescanned if the preceding blocks end with a different one. If that still does not
converge, as on a long slow walk, the blocks up to the next long hop are merged and scanned
together. No event is therefore scanned more than three times.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from roamlens.events.facts import fingerprint, flatten
from roamlens.functions.geo import EARTH_RADIUS_KM, arc_to_chord_km, distance_km
from roamlens.functions.times import interval_literal
from roamlens.mobility.tracks import POINT_COLUMNS, get_track_points
from roamlens.operators import point_index
from roamlens.operators.point_index import to_unit_vectors
from roamlens.operators.skew import spread
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize, materialize_with_metric

cloudpickle.register_pickle_by_value(point_index)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENTS_PER_BLOCK = 250_000

_BLOCK_KEY = ["user_id", "block"]
_LAST_SCAN = 2
_EVENTS_PER_STEP = 256


def detect_stay_points(
    events: DataFrame,
    radius_km: float = 0.2,
    min_stay: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Return the event groups that last at least `min_stay`, each with its anchor's position."""
    slicing_plan = SlicingPlan.of(flatten(events))
    points = get_track_points(events, fingerprint(events))
    sliced = slicing_plan.cut(points)
    normal_points = sliced.filter("not _busy").select(*points.columns)
    timeline = Timeline(normal_points, SlicingPlan(), ["lat", "lon"], distinct=True)
    ordered = (
        timeline.rows()
        .repartition("user_id")
        .sortWithinPartitions("user_id", *POINT_COLUMNS)
    )
    groups = _scan(ordered.withColumns({"block": lit(0), "events": lit(1)}), radius_km)
    if slicing_plan:
        hot_points = materialize(
            sliced.filter("_busy").distinct().drop("fingerprint"), "tracks"
        )
        groups = groups.unionByName(
            _scan_until_converged(_split_into_blocks(hot_points), radius_km)
        )
    return groups.filter(
        col("leave_ts") - col("event_ts") >= interval_literal(min_stay)
    ).select(
        "user_id",
        col("event_ts").alias("arrive_ts"),
        "leave_ts",
        "lat",
        "lon",
        "events",
    )


def _split_into_blocks(points: DataFrame) -> DataFrame:
    sliced = points.withColumnRenamed("_slice", "slice")
    offset = F.sum("count").over(Window.partitionBy("user_id").orderBy("slice")) - col(
        "count"
    )
    blocks = (
        sliced.groupBy("user_id", "slice")
        .count()
        .select("user_id", "slice", floor(offset / EVENTS_PER_BLOCK).alias("block"))
    )
    assigned = sliced.join(blocks, ["user_id", "slice"])
    return materialize(
        assigned.select(*_BLOCK_KEY, *POINT_COLUMNS, lit(1).alias("events")), "blocks"
    )


def _scan_until_converged(points: DataFrame, radius_km: float) -> DataFrame:
    point = struct(*POINT_COLUMNS)
    by_block = Window.partitionBy("user_id").orderBy("block")
    bounds = points.groupBy(*_BLOCK_KEY).agg(
        F.min(point).alias("head"), F.max(point).alias("tail")
    )
    # A hop longer than twice the radius always starts a new group, regardless of the anchor.
    may_continue = (
        distance_km("tail.lat", "tail.lon", "head.lat", "head.lon") <= 2 * radius_km
    )
    initial_anchor = when(may_continue, col("head")).alias("assumed")
    blocks = bounds.withColumn("tail", lag("tail").over(by_block)).select(
        *_BLOCK_KEY, initial_anchor
    )
    blocks = materialize(
        blocks.withColumns({"scan_no": lit(0), "lead": col("block")}), "assumptions"
    )
    scans = []
    for scan_no in range(_LAST_SCAN + 1):
        scan = _scan_blocks(points, blocks.filter(col("scan_no") == scan_no), radius_km)
        scans.append(materialize(scan.withColumn("scan_no", lit(scan_no)), "groups"))
        groups = reduce(DataFrame.union, scans).join(
            blocks, [*_BLOCK_KEY, "scan_no"], "semi"
        )
        if scan_no == _LAST_SCAN:
            break
        revised = _mark_blocks_for_rescan(blocks, groups, scan_no + 1)
        blocks, max_scan_no = materialize_with_metric(
            revised, "assumptions", F.max("scan_no")
        )
        if max_scan_no != scan_no + 1:
            break
    return groups.groupBy("user_id", *POINT_COLUMNS).agg(
        F.min("block").alias("block"),
        F.max("leave_ts").alias("leave_ts"),
        F.sum("events").alias("events"),
        bool_or("opened").alias("opened"),
    )


def _scan_blocks(points: DataFrame, blocks: DataFrame, radius_km: float) -> DataFrame:
    """Scan blocks that share a `lead` together, prepending a seed row for the assumed anchor."""
    lead_blocks = blocks.filter("block = lead and assumed is not null")
    anchors = lead_blocks.select(*_BLOCK_KEY, "assumed.*", lit(0).alias("events"))
    merged = points.join(blocks.select(*_BLOCK_KEY, "lead"), _BLOCK_KEY).withColumn(
        "block", col("lead")
    )
    rows = spread(merged.drop("lead").unionByName(anchors), *_BLOCK_KEY)
    return _scan(
        rows.sortWithinPartitions(*_BLOCK_KEY, "events", *POINT_COLUMNS), radius_km
    )


def _mark_blocks_for_rescan(
    blocks: DataFrame, groups: DataFrame, scan_no: int
) -> DataFrame:
    """Return all blocks, marking those that assumed the wrong anchor for a rescan."""
    by_block = Window.partitionBy("user_id").orderBy("block")
    last_anchor = F.max(struct(*POINT_COLUMNS)).alias("left_open")
    block_anchors = groups.filter("opened").groupBy(*_BLOCK_KEY).agg(last_anchor)
    prev_anchor = F.max("left_open").over(
        by_block.rowsBetween(Window.unboundedPreceding, -1)
    )
    checked = blocks.join(block_anchors, _BLOCK_KEY, "left").withColumns(
        {
            "correction": when(col("assumed") != prev_anchor, prev_anchor),
            "stretch": count_if(isnull("assumed")).over(by_block),
        }
    )
    lead_block = when(isnotnull("correction"), col("block"))
    if scan_no == _LAST_SCAN:
        lead_block = F.min(lead_block).over(
            Window.partitionBy("user_id", "stretch").orderBy("block")
        )
    return checked.select(
        *_BLOCK_KEY,
        coalesce("correction", "assumed").alias("assumed"),
        when(lead_block.isNotNull(), scan_no)
        .otherwise(col("scan_no"))
        .alias("scan_no"),
        coalesce(lead_block, "block").alias("lead"),
    )


def _scan(sorted_points: DataFrame, radius_km: float) -> DataFrame:
    """Return each block's groups, keyed by anchor. `opened` is false for an assumed anchor."""
    singletons = sorted_points.select(
        *_BLOCK_KEY,
        *POINT_COLUMNS,
        col("event_ts").alias("leave_ts"),
        col("events").cast("long").alias("events"),
        (col("events") > 0).alias("opened"),
    )
    limit = (arc_to_chord_km(radius_km) / EARTH_RADIUS_KM) ** 2
    return singletons.mapInArrow(
        partial(_merge_into_groups, limit=limit), singletons.schema.toNullable()
    )


def _merge_into_groups(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into groups, carrying each batch's last group over to the next batch."""
    carryover = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        user, block, events = (
            batch[name].to_numpy() for name in (*_BLOCK_KEY, "events")
        )
        is_new_block = np.append(
            True, (user[1:] != user[:-1]) | (block[1:] != block[:-1])
        )
        starts = _find_anchor_rows(
            to_unit_vectors(batch["lat"], batch["lon"]), is_new_block, limit
        )
        columns = dict(zip(batch.column_names, batch.take(starts).columns))
        columns["leave_ts"] = batch["leave_ts"].take(
            np.append(starts[1:], len(batch)) - 1
        )
        columns["events"] = np.add.reduceat(events, starts)
        groups = pa.record_batch(columns, schema=batch.schema)
        carryover = [groups[-1:]]
        yield groups[:-1]
    yield from carryover


def _find_anchor_rows(
    vectors: np.ndarray, is_new_block: np.ndarray, limit: float
) -> np.ndarray:
    """Return the indices of the rows that start a group.

    A hop longer than twice the radius always starts one, which splits the batch into independent
    segments. The search for the next anchor is vectorised across these segments.
    """
    is_anchor = is_new_block | np.append(
        True, (np.diff(vectors) ** 2).sum(axis=0) > 4.001 * limit
    )
    anchor = np.flatnonzero(is_anchor)
    cursor = anchor + 1
    end = np.append(anchor[1:], len(is_anchor))
    while (is_active := cursor < end).any():
        anchor = anchor[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        width = 1 + _EVENTS_PER_STEP // len(anchor)
        lookahead = np.minimum(cursor[:, None] + np.arange(width), end[:, None] - 1)
        is_outside = ((vectors[:, lookahead] - vectors[:, anchor, None]) ** 2).sum(
            axis=0
        ) > limit
        has_new_anchor = is_outside.any(axis=1)
        anchor = np.where(has_new_anchor, cursor + is_outside.argmax(axis=1), anchor)
        cursor = np.where(has_new_anchor, anchor + 1, cursor + width)
        is_anchor[anchor] = True
    return np.flatnonzero(is_anchor)
