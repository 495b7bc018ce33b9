"""Learn zones from events by refitting zone centres or clustering grid cells into new regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    stack,
    struct,
)

from roamlens.events.facts import filter_with_user_and_time, deduplicate_core_events
from roamlens.events.locate import Zones
from roamlens.functions.geo import has_plausible_position
from roamlens.operators.kmeans import spherical_kmeans
from roamlens.operators.ranking import first_per_group
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize, materialize_with_metric
from roamlens.social.relations import get_contact_pairs

REGION_CELLS_PER_DEGREE = 4

_GRID_COLUMNS = 360 * REGION_CELLS_PER_DEGREE


def fit_centres(activity: DataFrame, zones: Zones, iterations: int = 10) -> DataFrame:
    """Refit zone centres with spherical k-means and report event count and mean distance per zone."""
    points = materialize(
        activity.filter(has_plausible_position()).select("lat", "lon"), "points"
    )
    centres = zones.table.select("zone_id", "city_lat", "city_lon")
    zones = Zones(spherical_kmeans(points, centres, iterations))
    fit_metrics = (
        zones.locate(points)
        .groupBy("zone_id")
        .agg(
            count("*").alias("events"), F.round(avg("distance_km"), 3).alias("mean_km")
        )
    )
    fitted_centres = zones.table.toDF("zone_id", "centre_lat", "centre_lon")
    return fitted_centres.join(fit_metrics, "zone_id", "left").fillna(0, ["events"])


def build_regions(events: DataFrame, zones: Zones, min_residents: int = 1) -> DataFrame:
    """Cluster grid cells into contiguous regions with more internal than cross-region traffic.

    Each cell with events starts as its own region. Adjacent regions merge while that increases the
    modularity of the movement and messaging graph. Returns one row per cell with its `region_id`,
    `events`, most frequent current `zone_id`, and `region_name` (the city of the region's busiest cell).

    A user's home cell is the one with the most of their events. A region below `min_residents` merges
    into a neighbour even if modularity drops. If it is isolated, such as a highway stop, it takes its
    `main_region_id` and name from the nearest large enough region. All other regions map to themselves.
    """
    points = zones.locate(
        filter_with_user_and_time(
            deduplicate_core_events(events.filter(has_plausible_position()))
        )
    )
    points = materialize(
        points.select("user_id", "event_ts", _cell_id(), "zone_id", "city"), "cells"
    )
    cell_zone_counts = points.groupBy("cell", "zone_id", "city").count()
    with_totals = cell_zone_counts.withColumn(
        "events", F.sum("count").over(Window.partitionBy("cell"))
    )
    cells = first_per_group(with_totals, ["cell"], [desc("count"), "zone_id"])

    user_cell_counts = points.groupBy("user_id", "cell").count()
    home_cells = first_per_group(
        user_cell_counts, ["user_id"], [desc("count"), "cell"]
    ).drop("count")
    home_lookup = Lookup(home_cells, "user_id")
    cell_edges = _build_cell_edges(points, home_lookup, get_contact_pairs(events))
    residents = home_lookup.table.groupBy("cell").agg(count("*").alias("residents"))
    cells = materialize(
        cells.join(residents, "cell", "left").fillna(0, ["residents"]), "cells"
    )

    assignments = materialize(
        cells.join(_merge_regions(cells, cell_edges, min_residents), "cell"), "regions"
    )
    busiest_cells = first_per_group(
        assignments, ["region_id"], [desc("events"), "cell"]
    )
    region_names = busiest_cells.select("region_id", "city").toDF(
        "main_region_id", "region_name"
    )
    named_regions = _map_to_main_regions(assignments, min_residents).join(
        region_names, "main_region_id"
    )
    return assignments.join(named_regions, "region_id").select(
        floor(col("cell") / _GRID_COLUMNS).cast("int").alias("cell_y"),
        (pmod("cell", _GRID_COLUMNS) - _GRID_COLUMNS // 2).cast("int").alias("cell_x"),
        "region_id",
        "region_name",
        "zone_id",
        "events",
        "main_region_id",
    )


def _cell_id() -> Column:
    """Return the grid cell ID. Columns wrap so that cells across the antimeridian are adjacent."""
    row, column = (
        floor(col(coord) * REGION_CELLS_PER_DEGREE) for coord in ("lat", "lon")
    )
    return (
        row * _GRID_COLUMNS + pmod(column + _GRID_COLUMNS // 2, _GRID_COLUMNS)
    ).alias("cell")


def _map_to_main_regions(assignments: DataFrame, min_residents: int) -> DataFrame:
    """Map each region to the nearest one meeting `min_residents`, or the most populous if none does."""
    sizes = assignments.groupBy("region_id").agg(F.sum("residents").alias("residents"))
    sizes, max_size = materialize_with_metric(sizes, "residents", F.max("residents"))
    main_regions = sizes.filter(
        col("residents") >= min(min_residents, max_size or 0)
    ).select("region_id")
    lat = (floor(col("cell") / _GRID_COLUMNS) + 0.5) / REGION_CELLS_PER_DEGREE
    lon = (pmod("cell", _GRID_COLUMNS) + 0.5) / REGION_CELLS_PER_DEGREE - 180
    cell_centres = assignments.select(
        "region_id", "cell", lat.alias("lat"), lon.alias("lon")
    )
    main_cells = cell_centres.join(main_regions, "region_id", "semi")
    main_zones = Zones(
        main_cells.toDF("main_region_id", "zone_id", "city_lat", "city_lon")
    )
    nearest = first_per_group(
        main_zones.locate(cell_centres), ["region_id"], ["distance_km", "zone_id"]
    )
    return nearest.select("region_id", "main_region_id")


def _build_cell_edges(
    points: DataFrame, home_lookup: Lookup, contacts: DataFrame
) -> DataFrame:
    """Build edges whose `weight` counts users moving between two cells and contacts living in them.

    Counting users and mutual contacts instead of events prevents a single account from defining a
    region. The output size is bounded by the grid.
    """
    timeline = Timeline(
        points.drop("zone_id", "city"), SlicingPlan.of(points), ["cell"], distinct=True
    )
    transitions = timeline.with_next("cell")
    moves = transitions.select(
        "user_id", col("cell").alias("origin"), "next.cell"
    ).dropna()
    contact_edges = home_lookup.join(contacts, user_id="user_left", cell="origin")
    contact_edges = home_lookup.join(contact_edges, user_id="user_right")
    edges = (
        moves.distinct().drop("user_id").union(contact_edges.select("origin", "cell"))
    )
    symmetric_edges = stack(lit(2), "origin", "cell", "cell", "origin").alias(
        "region_id", "other"
    )
    return (
        edges.select(symmetric_edges)
        .groupBy("region_id", "other")
        .agg(count("*").alias("weight"))
    )


def _merge_regions(
    cells: DataFrame, cell_edges: DataFrame, min_residents: int
) -> DataFrame:
    """Merge regions until convergence and return the `region_id` of each `cell`.

    In each iteration, a region merges into the higher-strength neighbour with the best modularity
    gain, unless that neighbour has its own merge target. Requiring adjacency keeps regions contiguous.
    """
    offsets = lit([-1, 0, 1])
    row = floor(col("cell") / _GRID_COLUMNS) + col("up")
    adjacency = (
        cells.withColumn("up", explode(offsets))
        .withColumn("across", explode(offsets))
        .select(
            "cell",
            row * _GRID_COLUMNS + pmod(col("cell") + col("across"), _GRID_COLUMNS),
        )
        .withColumns({"weight": lit(0), "touches": lit(True)})
    )
    edges = cell_edges.withColumn("touches", lit(False)).union(adjacency)
    assignments = cells.select("cell", col("cell").alias("region_id"))
    # Store each region's resident count on its self-loop.
    self_loops = cells.selectExpr("cell AS region_id", "cell AS other", "residents")
    edges = edges.unionByName(self_loops, allowMissingColumns=True)
    while True:
        edges = edges.groupBy("region_id", "other").agg(
            F.sum("weight").alias("weight"),
            bool_or("touches").alias("touches"),
            F.sum("residents").alias("residents"),
        )
        edges, total_weight = materialize_with_metric(edges, "links", F.sum("weight"))
        merges = Lookup(
            _select_merges(edges, total_weight or 1, min_residents), "joining"
        )
        if merges.size == 0:
            return assignments
        edges = _relabel_regions(
            _relabel_regions(edges, "region_id", merges), "other", merges
        )
        assignments = _relabel_regions(assignments, "region_id", merges)


def _relabel_regions(df: DataFrame, column: str, merges: Lookup) -> DataFrame:
    joined = merges.join(df, "left", joining=column)
    return joined.withColumn(column, coalesce("host", column)).drop("host")


def _select_merges(
    edges: DataFrame, total_weight: int, min_residents: int
) -> DataFrame:
    strengths = edges.groupBy("region_id").agg(
        F.sum("weight").cast("double").alias("strength"),
        (F.sum("residents") < min_residents).alias("is_small"),
    )
    modularity_gain = (
        col("weight") - col("strength") * col("other_strength") / total_weight
    )
    has_lower_strength = struct("strength", "region_id") < struct(
        "other_strength", "other"
    )
    candidates = (
        edges.filter("touches")
        .join(strengths, "region_id")
        .join(strengths.drop("is_small").toDF("other", "other_strength"), "other")
        .filter(((modularity_gain > 0) | col("is_small")) & has_lower_strength)
    )
    proposed_merges = first_per_group(
        candidates, ["region_id"], [modularity_gain.desc(), "other"]
    )
    proposed_merges = proposed_merges.select("region_id", "other").toDF(
        "joining", "host"
    )
    return proposed_merges.join(
        proposed_merges.select(col("joining").alias("host")), "host", "anti"
    )
