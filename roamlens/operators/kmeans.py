"""Spherical k-means with custom initial centroids, which MLlib's DataFrame API does not support."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from roamlens.functions.geo import MIN_VECTOR_NORM
from roamlens.operators import point_index
from roamlens.operators.point_index import PointIndex, to_unit_vectors

cloudpickle.register_pickle_by_value(point_index)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Capped because every task holds all centroids in memory.
MAX_CENTRES = 500_000


def spherical_kmeans(
    points: DataFrame, centroids: DataFrame, num_iterations: int
) -> DataFrame:
    """Return `centroids` (id, latitude, longitude) after `num_iterations` k-means iterations.

    Each iteration assigns every point to its nearest centroid, breaking ties by lowest id, and
    sets each centroid to the direction of its points' summed unit vectors. A centroid is unchanged
    if it has no points or their vectors cancel out. Only one partial sum per task and centroid is
    shuffled. `points` is scanned once per iteration.
    """
    initial = centroids.limit(MAX_CENTRES + 1).toArrow().sort_by(centroids.columns[0])
    if initial.num_rows > MAX_CENTRES:
        raise ValueError(f"k-means takes at most {MAX_CENTRES} centres")
    if initial.num_rows == 0:
        return centroids
    points = points.select("lat", "lon")
    coords = np.array([initial[1].to_numpy(), initial[2].to_numpy()])
    for _ in range(num_iterations):
        sum_partition = partial(
            _compute_partial_sums, index=PointIndex(to_unit_vectors(*coords))
        )
        partial_sums = points.mapInArrow(
            sum_partition, "centre long, x double, y double, z double"
        )
        sums = partial_sums.groupBy("centre").sum("x", "y", "z").toArrow()
        centroid_idx, x, y, z = (column.to_numpy() for column in sums)
        update_mask = np.hypot(np.hypot(x, y), z) >= MIN_VECTOR_NORM
        new_coords = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        coords[:, centroid_idx[update_mask]] = new_coords[:, update_mask]
    fitted = pa.table([initial[0], *coords], names=centroids.columns)
    return centroids.sparkSession.createDataFrame(fitted, centroids.schema)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], index: PointIndex
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((3, index.size))
    for batch in batches:
        vectors = to_unit_vectors(*batch.columns)
        assignments = index.nearest(vectors)
        sums += [
            np.bincount(assignments, component, index.size) for component in vectors
        ]
    yield pa.record_batch(
        [np.arange(index.size), *sums], names=["centre", "x", "y", "z"]
    )
