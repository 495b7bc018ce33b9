"""Predict a user's next city from their own history, falling back to global route popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode

from roamlens.functions.times import day_of
from roamlens.operators.ranking import first_per_group
from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize

# Weight of the user's overall city preference in a destination's score. For comparison, each of
# the user's past moves on the same route adds 1, and the route's global share has weight 1.
USER_PREFERENCE_WEIGHT = 8.0

_PREDICTION_KEYS = ["user_id", "from_city"]
_ROUTE_KEYS = ["from_city", "to_city"]


def predict(training: DataFrame, user_origins: DataFrame) -> DataFrame:
    """Return `predicted_city` for each distinct (`user_id`, `from_city`) that has a candidate.

    Moves are aggregated by user and route first, so the city directory bounds later group sizes.
    """
    routes = materialize(
        training.groupBy("user_id", *_ROUTE_KEYS).agg(count("*").alias("times")),
        "habits",
    )
    global_shares = Lookup(
        _compute_shares(routes, "from_city", "crowd_share"), *_ROUTE_KEYS
    )
    visited = routes.withColumn("to_city", explode(array(*_ROUTE_KEYS)))
    top_routes = first_per_group(
        global_shares.table, ["from_city"], [desc("crowd_share"), "to_city"]
    )
    # Among cities a user has never visited, only the most popular destination can rank first.
    candidates = user_origins.join(
        _compute_shares(visited, "user_id", "liking"), "user_id"
    ).unionByName(
        Lookup(top_routes.select(*_ROUTE_KEYS), "from_city").join(user_origins),
        allowMissingColumns=True,
    )
    scored = (
        global_shares.join(candidates.filter("to_city != from_city"), "left")
        .join(routes, ["user_id", *_ROUTE_KEYS], "left")
        .fillna(0)
    )
    score = col("times") + USER_PREFERENCE_WEIGHT * col("liking") + col("crowd_share")
    top_candidates = first_per_group(
        scored, _PREDICTION_KEYS, [score.desc(), "to_city"]
    )
    return top_candidates.select(
        *_PREDICTION_KEYS, col("to_city").alias("predicted_city")
    )


def _compute_shares(route_counts: DataFrame, key: str, share_col: str) -> DataFrame:
    totals = route_counts.groupBy(key, "to_city").agg(F.sum("times").alias(share_col))
    return totals.withColumn(
        share_col, col(share_col) / F.sum(share_col).over(Window.partitionBy(key))
    )


def predict_holdout_moves(moves: DataFrame, cutoff: date) -> DataFrame:
    """Train on moves through the cutoff and return actual and predicted cities for later moves."""
    moves = materialize(
        moves.withColumn("is_training", day_of("arrived_ts") <= cutoff), "moves"
    )
    holdout = moves.filter("not is_training")
    predictions = predict(
        moves.filter("is_training"), holdout.select(*_PREDICTION_KEYS).distinct()
    )
    actual = col("to_city").alias("actual_city")
    predicted_moves = Lookup(predictions, *_PREDICTION_KEYS).join(holdout, "left")
    return predicted_moves.select(
        "user_id", "move_no", "from_city", actual, "predicted_city"
    )
