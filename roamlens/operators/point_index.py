"""Vectorized k-d tree for the batched, executor-side queries of the nearest-place join.

This module depends only on NumPy and Arrow and is shipped to executors with each task. Vectors are
stored as the columns of an array of shape (3, n).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LEAF_SIZE = 8

# All nearest-place strategies treat chord lengths within this tolerance as tied; the lower id wins.
# It equals 25 nanometres but exceeds rounding error, so a point midway between two places is a tie.
TIE_TOLERANCE = 4e-15


def to_unit_vectors(lat, lon) -> np.ndarray:
    lat = np.radians(np.asarray(lat))
    lon = np.radians(np.asarray(lon))
    cos_lat = np.cos(lat)
    return np.stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def _chord_distances(targets: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between vectors. Overwrites `targets` in place."""
    targets -= origins
    targets *= targets
    return np.sqrt(targets.sum(axis=0))


class PointIndex:
    """A balanced k-d tree over unit vectors.

    The children of node `n` are nodes `2n` and `2n + 1` on the next level.
    """

    def __init__(self, points: np.ndarray):
        self.size = size = points.shape[1]
        self.depth = max(0, int(np.ceil(np.log2(size / LEAF_SIZE))))
        self.splits = []
        order = np.arange(size)
        for level in range(self.depth):
            offsets = (np.arange((2 << level) + 1) * size) >> (level + 1)
            starts = offsets[:-1:2]
            ordered = points.take(order, axis=1)
            extent = np.maximum.reduceat(ordered, starts, 1) - np.minimum.reduceat(
                ordered, starts, 1
            )
            axis = extent.argmax(axis=0)
            node = np.repeat(np.arange(1 << level), np.diff(offsets[::2]))
            order = order[np.lexsort((points[axis[node], order], node))]
            self.splits.append((axis, points[axis, order[offsets[1::2]]]))
        offsets = (np.arange((1 << self.depth) + 1) * size) >> self.depth
        slots = offsets[:-1] + np.arange(np.diff(offsets).max())[:, None]
        self.members = order[np.minimum(slots, offsets[1:] - 1)]
        self.leaf_points = points.take(self.members, axis=1)
        self._set_boxes(self.leaf_points.min(axis=1), self.leaf_points.max(axis=1))

    def _set_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        self.boxes = [(low, high)]
        for _ in range(self.depth):
            low = low.reshape(3, -1, 2).min(axis=2)
            high = high.reshape(3, -1, 2).max(axis=2)
            self.boxes.insert(0, (low, high))

    def widen_leaves(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Expand leaf bounding boxes to cover points not in the tree, given one box per row."""
        leaf_low, leaf_high = self.boxes[-1]
        np.minimum.at(leaf_low.T, leaves, low)
        np.maximum.at(leaf_high.T, leaves, high)
        self._set_boxes(leaf_low, leaf_high)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each query."""
        return self._descend(queries)[0]

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each query's leaf and its distance to the splitting plane at each level."""
        num_queries = queries.shape[1]
        query_idx = np.arange(num_queries)
        node = np.zeros(num_queries, dtype=np.int64)
        margins = []
        for axis, threshold in self.splits:
            offset = queries.take(
                axis.take(node) * num_queries + query_idx
            ) - threshold.take(node)
            node = 2 * node + (offset >= 0)
            margins.append(np.abs(offset))
        return node, margins

    def _leaf_distances(self, queries, leaves, excluded) -> np.ndarray:
        distances = _chord_distances(
            self.leaf_points.take(leaves, axis=2), queries[:, None]
        )
        if (excluded >= 0).any():
            distances[self.members.take(leaves, axis=1) == excluded] = np.inf
        return distances

    def candidate_leaves(self, queries: np.ndarray, excluded: np.ndarray):
        """Return (query, leaf) index pairs for all leaves that may contain a query's nearest point.

        The query's own leaf gives an upper bound on the distance. A sibling subtree is searched
        only if that bound crosses the splitting plane, and at each level nodes whose bounding
        boxes lie beyond the bound are pruned.
        """
        own_leaf, margins = self._descend(queries)
        bound = (
            self._leaf_distances(queries, own_leaf, excluded).min(axis=0)
            + 2 * TIE_TOLERANCE
        )
        query_idx = node = np.zeros(0, dtype=np.int64)
        for level, margin in enumerate(margins, start=1):
            height = self.depth - level
            crossing_idx = np.flatnonzero(margin <= bound)
            query_idx = np.concatenate([query_idx, query_idx, crossing_idx])
            node = np.concatenate(
                [2 * node, 2 * node + 1, (own_leaf[crossing_idx] >> height) ^ 1]
            )
            vectors = queries.take(query_idx, axis=1)
            low, high = (corner.take(node, axis=1) for corner in self.boxes[level])
            in_range = (
                _chord_distances(np.minimum(np.maximum(vectors, low), high), vectors)
                <= bound[query_idx]
            )
            query_idx, node = query_idx[in_range], node[in_range]
            # Many remaining nodes indicate a loose bound; tighten it by probing one leaf per node.
            has_loose_bound = np.bincount(query_idx)[query_idx] > 8
            probe_idx = query_idx[has_loose_bound]
            leaves = node[has_loose_bound] << height
            distances = self._leaf_distances(
                queries.take(probe_idx, axis=1), leaves, excluded[probe_idx]
            )
            np.minimum.at(bound, probe_idx, distances.min(axis=0) + 2 * TIE_TOLERANCE)
        return np.concatenate([np.arange(len(own_leaf)), query_idx]), np.concatenate(
            [own_leaf, node]
        )

    def nearest(
        self, queries: np.ndarray, excluded: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index of the point nearest to each query, breaking ties by lowest index.

        `excluded` gives one point index to ignore per query, or -1 for none. The result is -1
        where no eligible point remains.
        """
        num_queries = queries.shape[1]
        excluded = np.full(num_queries, -1) if excluded is None else excluded
        nearest_idx = np.full(num_queries, self.size)
        np.minimum.at(nearest_idx, *self.all_nearest(queries, excluded))
        return np.where(nearest_idx < self.size, nearest_idx, -1)

    def all_nearest(self, queries: np.ndarray, excluded: np.ndarray):
        """Return (query, point) index pairs for each query's nearest points, including ties."""
        query_idx, leaves = self.candidate_leaves(queries, excluded)
        distances = self._leaf_distances(
            queries.take(query_idx, axis=1), leaves, excluded[query_idx]
        )
        min_distances = np.full(queries.shape[1], np.inf)
        np.minimum.at(min_distances, query_idx, distances.min(axis=0))
        slot, pair_idx = np.nonzero(
            np.isfinite(distances)
            & (distances <= min_distances[query_idx] + TIE_TOLERANCE)
        )
        return query_idx[pair_idx], self.members[slot, leaves[pair_idx]]


class PlaceIndex(PointIndex):
    """A k-d tree over a places table whose first three columns are id, latitude and longitude."""

    def __init__(self, places: pa.Table):
        sorted_places = places.sort_by(places.column_names[0])
        self.ids = sorted_places[0].to_numpy()
        self.rows = sorted_places.to_struct_array().combine_chunks()
        super().__init__(to_unit_vectors(sorted_places[1], sorted_places[2]))

    def index_of(self, ids: pa.Array) -> np.ndarray:
        """Return the index of each id, or -1 if the id is null or unknown."""
        if ids.null_count == len(ids):
            return np.full(len(ids), -1)
        lookup_ids = np.asarray(ids.fill_null(0))
        indices = np.minimum(np.searchsorted(self.ids, lookup_ids), len(self.ids) - 1)
        return np.where(
            (self.ids[indices] == lookup_ids) & np.asarray(ids.is_valid()), indices, -1
        )

    def nearest_rows(
        self, lat: pa.Array, lon: pa.Array, other_than: pa.Array
    ) -> pa.Array:
        """Return the row of the place nearest to each position, or null if there is no match."""
        is_valid = np.asarray(lat.is_valid())
        nearest_idx = np.full(len(lat), -1)
        queries = to_unit_vectors(lat.filter(is_valid), lon.filter(is_valid))
        nearest_idx[is_valid] = self.nearest(
            queries, self.index_of(other_than)[is_valid]
        )
        return self.rows.take(pa.array(nearest_idx, mask=nearest_idx < 0))
