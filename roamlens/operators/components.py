"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Each iteration contracts every node into a parent chosen by random priority, following
Bögeholz, Brand and Todor (2020), "In-database connected component analysis". The parent is chosen
from all nodes reachable within a batch of edges, not just direct neighbours. This shrinks the
graph faster, and a high-degree node contributes one shuffle row per batch instead of one per
edge.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize, materialize_with_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARROW_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component_id` (the minimum node ID) and `component_size` for each node.

    `edges` has the bigint columns `source` and `target` and is treated as undirected.
    """
    levels, edge_count = [], None
    while edge_count != 0:
        parents, remaining_edges = _contract_graph(edges, seed=len(levels))
        edges, edge_count = materialize_with_count(remaining_edges, "edges")
        levels.append(parents)
    roots = levels.pop()
    while levels:
        with_roots = roots.join(
            levels.pop().table, "left", parent="root", node="parent"
        )
        roots = Lookup(
            with_roots.select("node", coalesce("root", "parent").alias("parent")),
            "node",
        )
    components = roots.table.groupBy("parent").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return Lookup(components, "parent").join(roots.table).drop("parent")


def _contract_graph(edges: DataFrame, seed: int) -> tuple[Lookup, DataFrame]:
    """Run one contraction and return the `node` to `parent` lookup and the edges between parents."""
    batches_per_chunk = ARROW_BATCHES_AT_ONCE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _build_star_edges(pa.Table.from_batches(chunk))

    priorities = [xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")]
    ranked = edges.select("source", "target", *priorities)
    stars = materialize(
        ranked.mapInArrow(contract_partition, "node long, hub long, priority long"),
        "stars",
    )
    parents = Lookup(
        stars.groupBy("node").agg(min_by("hub", "priority").alias("parent")), "node"
    )
    relabelled = parents.join(
        parents.join(stars, parent="source"), node="hub", parent="target"
    )
    return (
        parents,
        relabelled.filter("source != target").select("source", "target").distinct(),
    )


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to the minimum-priority node of its connected component within the batch."""
    source, target, source_priority, target_priority = (
        column.to_numpy() for column in edges
    )
    nodes, first_idx, endpoints = np.unique(
        np.concatenate([source, target]), return_index=True, return_inverse=True
    )
    priority = np.concatenate([source_priority, target_priority])[first_idx]
    order = np.argsort(priority)
    nodes = nodes[order]
    priority = priority[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        [nodes, nodes[parent], priority[parent]], names=["node", "hub", "priority"]
    )
