"""Logistic regression scorers over sparse text features.

Examples are hash-partitioned into shards of bounded size, each shard is fitted in one task, and the
weights are averaged (Zhang, Duchi and Wainwright, 2013). Spark ML's implementation always
standardises features first, which makes it converge very slowly when many features are rare.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, xxhash64

from roamlens.llm.batches import build_list_array, map_texts
from roamlens.scratch import materialize_with_metric, staging_scope

CELLS_PER_SHARD = 2_000_000
MAX_ITERATIONS = 60
TOLERANCE = 1e-5

_LBFGS_HISTORY_SIZE = 8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row and column."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


FeatureExtractor = Callable[[pa.Array], SparseRows]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression model with one weight per feature extracted by `features`."""

    features: FeatureExtractor
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability of the positive class."""

        def score_batch(texts: pa.Array) -> pa.Array:
            row, column, value = self.features(texts)
            margin = np.bincount(
                row, self.weights[column] * value, minlength=len(texts)
            )
            return pa.array(sigmoid(margin + self.intercept))

        return map_texts(text, score_batch, "double")


def fit_scorer(
    examples: DataFrame, features: FeatureExtractor, n_features: int, l2: float
) -> LinearScorer:
    """Fit a scorer on examples with distinct `text` and a soft `label` (positive class probability)."""

    def vectorize(texts: pa.Array) -> pa.Array:
        row, column, value = features(texts)
        fields = (column.astype(np.int32), value.astype(np.float32))
        return pa.StructArray.from_arrays(
            [build_list_array(row, field, len(texts)) for field in fields],
            ["columns", "values"],
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        row = pc.list_parent_indices(shard["columns"]).to_numpy()
        column, value = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("columns", "values")
        )
        weights = _fit_logistic_regression(
            SparseRows(row, column, value), shard["label"].to_numpy(), n_features, l2
        )
        return pa.table({"column": np.arange(len(weights)), "weight": weights})

    vector = map_texts(
        col("text"), vectorize, "columns array<int>, values array<float>"
    )
    key = xxhash64("text").alias("key")
    label = col("label").cast("double")
    vectors_df = examples.select(key, label, vector.alias("vector")).select(
        "key", "label", "vector.*"
    )
    with staging_scope(examples.sparkSession):
        vectors_df, n_nonzero = materialize_with_metric(
            vectors_df, "vectors", F.sum(size("columns"))
        )
        shard_id = pmod("key", lit(math.ceil((n_nonzero or 1) / CELLS_PER_SHARD)))
        shard_weights_df = vectors_df.groupBy(shard_id).applyInArrow(
            fit_shard, "column long, weight double"
        )
        mean_weights = shard_weights_df.groupBy("column").avg("weight").toArrow()
    weights = np.zeros(n_features + 1)
    weights[mean_weights[0].to_numpy()] = mean_weights[1].to_numpy()
    return LinearScorer(features, weights[:-1], float(weights[-1]))


def _fit_logistic_regression(
    matrix: SparseRows, labels: np.ndarray, n_features: int, l2: float
) -> np.ndarray:
    """Minimise L2-regularised logistic loss and return the weights, with the intercept last."""
    row, column, value = matrix

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, intercept = weights[:-1], weights[-1]
        margin = np.bincount(row, coefs[column] * value, len(labels)) + intercept
        error = (sigmoid(margin) - labels) / len(labels)
        loss = (
            np.mean(np.logaddexp(0, margin) - labels * margin)
            + l2 * (coefs @ coefs) / 2
        )
        gradient = np.bincount(column, error[row] * value, n_features) + l2 * coefs
        return loss, np.append(gradient, error.sum())

    return _minimize_lbfgs(compute_loss_and_gradient, np.zeros(n_features + 1))


def _minimize_lbfgs(objective: Callable, x: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective returning (loss, gradient)."""
    (loss, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := objective(x + step))[0] > loss:
            step /= 2
        history.append((step, trial[1] - gradient))
        x, improvement, (loss, gradient) = x + step, loss - trial[0], trial
        if improvement <= TOLERANCE * max(loss, TOLERANCE):
            break
    return x
