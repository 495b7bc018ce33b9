"""Weighted PageRank with a guaranteed per-node error bound.

Spark runs a few power iterations at a time. Reduced rank extrapolation (Sidi, 2008,
"Vector extrapolation methods with applications to solution of large systems of equations and to
PageRank computations") then combines the iterates into a better starting vector, roughly halving
the number of iterations.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from roamlens.operators.skew import Lookup, SkewedTable
from roamlens.scratch import materialize_with_metric

_STEPS = range(1, 6)


def pagerank(
    links: DataFrame, damping: float = 0.85, max_error: float = 1e-3
) -> DataFrame:
    """Compute the `rank` of each `node` to within a relative error of `max_error`. Ranks sum to 1.

    `links` has `node`, `target` and a positive `weight`, and is scanned several times. Dangling
    nodes distribute their rank uniformly. Since that only scales the solution, the iterations
    omit it and the values are normalized at the end.
    """
    edges = SkewedTable(_build_transition_edges(links), "node")
    ranks = edges.rows.filter("share = 0").select("node", lit(1.0).alias("value_0"))
    # If no value changes by more than e * (1 - damping), each has a relative error of at most e.
    tolerance = 0.45 * max_error * (1 - damping)
    last_value = col(f"value_{_STEPS[-1]}")
    best_residual = math.inf
    while True:
        for step in _STEPS:
            ranks = _run_iteration(edges, ranks, step, damping)
        ranks, stats = materialize_with_metric(ranks, "ranks", _convergence_stats())
        if (stats.greatest_move or 0) <= tolerance:
            return ranks.select(
                "node", (last_value / (stats.total or 1.0)).alias("rank")
            )
        # Power iteration always converges, so skip extrapolation until the residual drops enough.
        has_improved = stats.movement < best_residual * damping
        best_residual = stats.movement if has_improved else best_residual
        start_value = (
            _extrapolate_values(stats.products) if has_improved else last_value
        )
        ranks = ranks.select("node", start_value.alias("value_0"))


def _build_transition_edges(links: DataFrame) -> DataFrame:
    """Return edges with their transition probability (`share`), plus zero-share self-loops.

    The self-loops keep every node in each iteration's output and carry its previous values forward.
    """
    out_weights = Lookup(
        links.groupBy("node").agg(F.sum("weight").alias("total")), "node"
    )
    transitions = out_weights.join(links).selectExpr(
        "node", "target", "weight / total as share"
    )
    nodes = links.select(explode(array("node", "target")).alias("node")).distinct()
    return transitions.union(nodes.select("node", "node", lit(0.0)))


def _run_iteration(
    edges: SkewedTable, ranks: DataFrame, step: int, damping: float
) -> DataFrame:
    """Run one power iteration, adding `value_<step>` to the previous value columns."""
    previous_exprs = [
        f"max(if(share = 0, value_{n}, null)) as value_{n}" for n in range(step)
    ]
    update_expr = (
        f"{1 - damping}D + {damping}D * sum(share * value_{step - 1}) as value_{step}"
    )
    by_target = edges.join(ranks).groupBy(col("target").alias("node"))
    return by_target.agg(*map(expr, [*previous_exprs, update_expr]))


def _convergence_stats() -> Column:
    """Aggregate the last delta's max and L1 norms, the rank total and the deltas' dot products."""
    deltas = [f"(value_{step} - value_{step - 1})" for step in _STEPS]
    dot_products = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    return struct(
        expr(f"max(abs({deltas[-1]}))").alias("greatest_move"),
        expr(f"sum(abs({deltas[-1]}))").alias("movement"),
        F.sum(f"value_{_STEPS[-1]}").alias("total"),
        expr(f"array({dot_products})").alias("products"),
    )


def _extrapolate_values(dot_products: list[float]) -> Column:
    """Average the iterates using the weights that minimize the norm of their mean delta."""
    gram = np.reshape(dot_products, (len(_STEPS), len(_STEPS)))
    regularized_gram = gram / gram.trace() + 1e-12 * np.eye(len(_STEPS))
    weights = np.linalg.solve(regularized_gram, np.ones(len(_STEPS)))
    coeffs = (weights / weights.sum()).tolist()
    return sum(col(f"value_{step}") * coeff for step, coeff in zip(_STEPS, coeffs))
