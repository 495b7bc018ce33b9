"""Exact nearest-neighbour join on the sphere, for places tables of any size.

The join strategy depends on the number of places. All strategies use the same tie-breaking rule,
and their results match whenever two distances differ by more than a few micrometres.

- Small: precompute candidates per grid cube and run the join entirely in the JVM.
- Medium: broadcast a k-d tree to every task. Like the grid, this avoids shuffling the points.
- Large: partition the places into tiles of roughly equal size and route each distinct position
  only to the tiles that may contain its nearest place.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roamlens.functions.geo import to_cartesian, distance_km, has_position
from roamlens.operators import point_index
from roamlens.operators.candidate_grid import CandidateGrid
from roamlens.operators.point_index import (
    LEAF_SIZE,
    TIE_TOLERANCE,
    PlaceIndex,
    to_unit_vectors,
)
from roamlens.operators.ranking import first_per_group, top_n_per_group
from roamlens.operators.skew import HotKeys, Lookup
from roamlens.scratch import materialize

cloudpickle.register_pickle_by_value(point_index)

MAX_GRID_PLACES = 500
MAX_BROADCAST_PLACES = 500_000
PLACES_PER_TILE = 100_000

_QUERY_COLUMNS = ("_question.lat", "_question.lon", "_question.barred")


class NearestPlace:
    """A places table prepared for reuse across nearest-place joins.

    `key` names a unique bigint column. `lat` and `lon` name the columns with each place's centre
    coordinates, which must be finite.
    """

    def __init__(self, places: DataFrame, key: str, lat: str, lon: str):
        self.key, self.centre = key, (lat, lon)
        other_columns = [name for name in places.columns if name not in (key, lat, lon)]
        self.places = places.select(key, lat, lon, *other_columns)
        self._head = self.places.limit(MAX_GRID_PLACES + 1).toArrow()
        self.is_small = self._head.num_rows <= MAX_GRID_PLACES
        if self.is_small:
            self.places = places.sparkSession.createDataFrame(
                self._head, self.places.schema
            )
        else:
            self.places = materialize(self.places, "places")

    @cached_property
    def _grid(self) -> CandidateGrid:
        return CandidateGrid(self.places.sparkSession, self._head)

    @cached_property
    def _tree(self) -> PlaceIndex | None:
        """The k-d tree over all places, or None if there are too many to broadcast."""
        if self.is_small:
            return PlaceIndex(self._head)
        can_broadcast = self.places.count() <= MAX_BROADCAST_PLACES
        return PlaceIndex(self.places.toArrow()) if can_broadcast else None

    def join(
        self, points: DataFrame, how: str = "inner", other_than: str | None = None
    ) -> DataFrame:
        """Add the nearest place's columns and `distance_km` to each point, with no distance limit.

        Ties are broken by lowest key. `other_than` names a column with a place key to exclude for
        that point. Points with no position or no eligible place are dropped by an `inner` join
        and get nulls in a `left` join.
        """
        query_points = points.filter(has_position()) if how == "inner" else points
        if self._head.num_rows == 0:
            joined = query_points.join(self.places, lit(False), how)
        elif self.is_small and not other_than:
            joined = self._grid.join(query_points, how)
        else:
            joined = self._search(query_points, other_than)
            joined = joined.dropna(subset=[self.key]) if how == "inner" else joined
        distance = distance_km("lat", "lon", *self.centre).alias("distance_km")
        return joined.select(*points.columns, *self.places.columns, distance)

    def _search(self, points: DataFrame, other_than: str | None) -> DataFrame:
        excluded_id = col(other_than) if other_than else lit(None).cast("long")
        query = when(has_position(), struct("lat", "lon", excluded_id.alias("barred")))
        query_points = points.withColumn("_question", query)
        if self._tree:
            return self._join_in_place(query_points)
        return self._join_by_tile(query_points, copies_needed=2 if other_than else 1)

    def _join_in_place(self, points: DataFrame) -> DataFrame:
        index = self._tree

        @arrow_udf(self.places.schema.toNullable())
        def nearest_place(
            lat: pa.Array, lon: pa.Array, excluded_ids: pa.Array
        ) -> pa.Array:
            return index.nearest_rows(lat, lon, excluded_ids)

        # Expand the struct with a generator so that downstream filters do not re-evaluate the UDF.
        return points.select("*", inline(array(nearest_place(*_QUERY_COLUMNS))))

    def _join_by_tile(self, points: DataFrame, copies_needed: int) -> DataFrame:
        # Among co-located places only the lowest keys can match; drop the rest to avoid tile skew.
        eligible_places = top_n_per_group(
            self.places, self.centre, [self.key], copies_needed, "_copy"
        )
        router, tiled_places = self._cut_into_tiles(
            materialize(eligible_places.drop("_copy"), "places")
        )

        @arrow_udf("array<bigint>")
        def candidate_tiles(
            lat: pa.Array, lon: pa.Array, excluded_ids: pa.Array
        ) -> pa.Array:
            query_idx, tiles = router.candidate_leaves(
                to_unit_vectors(lat, lon), router.index_of(excluded_ids)
            )
            offsets = np.append(0, np.bincount(query_idx).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, tiles[np.argsort(query_idx)])

        points = materialize(points, "points")
        queries = points.select("_question").dropna().distinct()
        tiles = explode(candidate_tiles(*_QUERY_COLUMNS))
        tile_queries = materialize(queries.withColumn("_tile", tiles), "tile-requests")
        candidates = self._search_tiles(tile_queries, tiled_places)
        query_xyz = to_cartesian(1.0, *_QUERY_COLUMNS[:2])
        place_xyz = to_cartesian(1.0, *self.centre)
        dx, dy, dz = (query_xyz[axis] - place_xyz[axis] for axis in "xyz")
        candidates = candidates.withColumn("_chord", sqrt(dx * dx + dy * dy + dz * dz))
        candidates = candidates.withColumn(
            "_least", F.min("_chord").over(Window.partitionBy("_question"))
        )
        tied = candidates.filter(col("_chord") <= col("_least") + TIE_TOLERANCE).drop(
            "_chord", "_least"
        )
        matches = first_per_group(tied, ["_question"], [self.key])
        return Lookup(matches, "_question").join(points, "left")

    def _cut_into_tiles(self, places: DataFrame) -> tuple[PlaceIndex, DataFrame]:
        """Partition places into tiles, one per leaf of a k-d tree built on a bounded sample.

        Return the tree and the places with a `_tile` column added.
        """
        num_places = places.count()
        sample_size = min(
            LEAF_SIZE * (num_places // PLACES_PER_TILE + 1), MAX_BROADCAST_PLACES
        )
        is_sampled = pmod(xxhash64(self.key), lit(num_places)) < sample_size
        sample = places.filter(is_sampled).limit(2 * sample_size).toArrow()
        router = PlaceIndex(sample if sample.num_rows else places.limit(1).toArrow())

        @arrow_udf("bigint")
        def assign_tile(lat: pa.Array, lon: pa.Array) -> pa.Array:
            return pa.array(router.leaf_of(to_unit_vectors(lat, lon)))

        tiled_places = materialize(
            places.withColumn("_tile", assign_tile(*self.centre)), "tiles"
        )
        coords = to_cartesian().values()
        bounding_boxes = (
            tiled_places.select("_tile", *self.centre)
            .toDF("tile", "lat", "lon")
            .groupBy("tile")
            .agg(array(*map(F.min, coords)), array(*map(F.max, coords)))
        )
        router.widen_leaves(*map(np.array, zip(*bounding_boxes.collect())))
        return router, tiled_places

    def _search_tiles(
        self, tile_queries: DataFrame, tiled_places: DataFrame
    ) -> DataFrame:
        """Find the nearest places for each (query, tile) pair, salting hot tiles across tasks."""
        place_columns = self.places.columns

        def search_tile(query_table: pa.Table, tile: pa.Table) -> pa.Table:
            if not (query_table.num_rows and tile.num_rows):
                return pa.table({})
            queries = query_table["_question"].combine_chunks()
            index, (lat, lon, excluded_ids) = (
                PlaceIndex(tile.select(place_columns)),
                queries.flatten(),
            )
            query_idx, place_idx = index.all_nearest(
                to_unit_vectors(lat, lon), index.index_of(excluded_ids)
            )
            result_columns = [
                queries.take(query_idx),
                *index.rows.take(place_idx).flatten(),
            ]
            return pa.table(result_columns, names=["_question", *place_columns])

        hot_tiles = HotKeys.of(tile_queries, ["_tile"])
        schema = StructType(
            [tile_queries.schema["_question"], *tiled_places.drop("_tile").schema]
        )
        query_groups = hot_tiles.scatter(tile_queries, "_piece").groupBy(
            "_tile", "_piece"
        )
        place_groups = hot_tiles.replicate(tiled_places, "_piece").groupBy(
            "_tile", "_piece"
        )
        return (
            query_groups.cogroup(place_groups)
            .applyInArrow(search_tile, schema)
            .dropna(subset=[self.key])
        )
