"""Predict which accounts moderators would label as automated or spoofed, based on past reviews.

The rules in `spoofing` need no labels. When reviews are available, a random forest combines the same
signals with each account's time gap, distance and speed distributions and its visited places.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    covar_pop,
    explode,
    expr,
    flatten,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    sort_array,
    stack,
    stddev_pop,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roamlens.events.locate import Zones
from roamlens.functions.geo import grid_cell
from roamlens.functions.times import interval_literal, micros_between, time_slot
from roamlens.models.spoofing import SIGNALS, compute_spoofing_scores
from roamlens.operators.timeline import SlicingPlan, Timeline
from roamlens.scratch import materialize_with_metric

NUM_FOLDS = 5
# Each threshold yields one feature: the fraction of an account's hops at or below it.
GAP_THRESHOLDS_SECONDS = (1, 10, 60, 600, 3_600, 21_600, 86_400)
DISTANCE_THRESHOLDS_KM = (0.001, 0.01, 0.1, 1, 10, 100)
SPEED_THRESHOLDS_KMH = (1, 10, 50, 150, 400)
# Resolutions that define a place, as (grid cells per degree, optional time bucket size).
PLACE_RESOLUTIONS = (
    (1, None),
    (100, None),
    (1_000, None),
    (100_000, None),
    (100, timedelta(hours=1)),
    (500, timedelta(days=1)),
)
# An account's events at one place count as a return visit if they span longer than this.
VISIT_WINDOW = timedelta(hours=12)

_TRAINING_TASKS = 16


def compute_review_scores(
    track: Timeline, zones: Zones, reviews: DataFrame
) -> DataFrame:
    """Return the `is_automated` label, `held_out` flag and a 0-1 `score` per account with a track.

    The forest trains on all labelled reviews except a 20% holdout selected by account ID hash.
    `score` falls back to the rule-based `rule_score` unless the training set contains both classes.
    """
    seconds = micros_between("event_ts", "next.event_ts") / 1e6
    km = col("hop_km")
    conditions = [
        *(seconds <= threshold for threshold in GAP_THRESHOLDS_SECONDS),
        *(km <= threshold for threshold in DISTANCE_THRESHOLDS_KM),
        *(km * 3_600 <= threshold * seconds for threshold in SPEED_THRESHOLDS_KMH),
    ]
    hop_features = {
        f"share_{i}": zeroifnull(avg(cond.cast("int")))
        for i, cond in enumerate(conditions)
    }
    log_gap = log1p(seconds)
    log_distance = log(km + DISTANCE_THRESHOLDS_KM[0])
    hop_stats = {
        "pause_spread": stddev_pop(log_gap),
        "step_spread": stddev_pop(log_distance),
    }
    hop_stats |= {
        "coupling": covar_pop(log_gap, log_distance),
        "typical_step": avg(log_distance),
    }
    hop_features |= {
        name: F.round(zeroifnull(value), 6) for name, value in hop_stats.items()
    }
    track = track.in_small_tasks()
    accounts = (
        compute_spoofing_scores(track, zones, **hop_features)
        .join(build_place_features(track), "user_id")
        .join(reviews, "user_id", "left")
        .select(
            "user_id",
            "is_automated",
            (pmod(xxhash64("user_id"), lit(NUM_FOLDS)) == 0).alias("held_out"),
            col("score").alias("rule_score"),
            concat(array("events", "score", *SIGNALS, *hop_features), "habits").alias(
                "features"
            ),
        )
    )
    label = when(~col("held_out"), col("is_automated").cast("double"))
    accounts, num_classes = materialize_with_metric(
        accounts, "accounts", size(collect_set(label))
    )
    output_columns = accounts.drop("features").columns
    if num_classes < 2:
        return accounts.select(*output_columns, col("rule_score").alias("score"))
    accounts = accounts.withColumns(
        {"features": array_to_vector("features"), "label": label}
    )
    # Regression on 0/1 labels gives a probability. The classifier's summary failed task serialization.
    estimator = RandomForestRegressor(
        predictionCol="score", numTrees=60, maxDepth=8, seed=1
    )
    # Bootstrap sampling depends on row position, so fix partitioning and order for reproducibility.
    examples = accounts.filter("label is not null").repartition(
        _TRAINING_TASKS, "user_id"
    )
    scored = estimator.fit(examples.sortWithinPartitions("user_id")).transform(accounts)
    return scored.select(*output_columns, "score")


def build_place_features(points: Timeline | DataFrame) -> DataFrame:
    """Build each account's `habits` array: five event or place ratios per `PLACE_RESOLUTIONS` entry.

    Real users revisit a few places of their own. Synthetic positions never recur, replayed tracks
    share places with the original, and bot farm accounts co-occur. Accounts are only counted per
    place, which avoids a pairwise join.
    """
    track = (
        points if isinstance(points, Timeline) else Timeline(points, SlicingPlan(), [])
    )
    place_keys = [
        xxhash64(
            *grid_cell(cells_per_degree),
            time_slot("event_ts", duration) if duration else lit(0),
        )
        for cells_per_degree, duration in PLACE_RESOLUTIONS
    ]
    counts = _aggregate_visits(
        track.tallies(posexplode(array(*place_keys)).alias("size", "place"))
    )
    events, places = col("events"), col("places")
    shares = array(
        col("returning") / events,
        (events - col("events_alone")) / events,
        (places - col("places_alone")) / places,
        (places - col("quiet_places")) / places,
        col("seen_once") / places,
    )
    by_resolution = sort_array(collect_list(struct("size", shares.alias("shares"))))
    return counts.groupBy("user_id").agg(
        flatten(by_resolution["shares"]).alias("habits")
    )


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    """Count events and places per account and resolution, overall and at places with few accounts.

    Visits are aggregated by account and by place in one pass. For places with at most two accounts,
    the min and max user IDs identify them, which avoids joining place totals back to the visits.
    """
    user, events = col("user_id"), col("events")
    is_return_visit = col("last_ts") > col("first_ts") + interval_literal(VISIT_WINDOW)
    by_account = lit(True), user, when(is_return_visit, events), when(events == 1, 1)
    by_place = lit(False), col("place"), lit(None), lit(None)
    stacked = stack(lit(2), *by_account, *by_place).alias(
        "own", "key", "returning", "seen_once"
    )
    totals = (
        visits.select("size", user, events, stacked)
        .groupBy("size", "own", "key")
        .agg(
            count("*").alias("visits"),
            array_distinct(array(F.min(user), F.max(user))).alias("accounts"),
            *(F.sum(name).alias(name) for name in ("events", "returning", "seen_once")),
        )
    )
    is_account_row = col("own")
    is_single_account_place = expr("not own and visits = 1")
    metrics = {
        "events": when(is_account_row, events),
        "places": when(is_account_row, col("visits")),
        "returning": col("returning"),
        "seen_once": col("seen_once"),
        "events_alone": when(is_single_account_place, events),
        "places_alone": when(is_single_account_place, 1),
        "quiet_places": when(~is_account_row, 1),
    }
    return (
        totals.filter("own or visits <= 2")
        .withColumn("user_id", explode("accounts"))
        .groupBy("user_id", "size")
        .agg(*(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()))
    )
