"""Link prediction: the probability that a suggested pair of users will exchange messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from roamlens.events.facts import event_user_id
from roamlens.functions.times import DateRange
from roamlens.mobility.positions import last_positions
from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize
from roamlens.social.relations import PAIR_KEYS, get_first_exchanges, follows
from roamlens.social.suggestions import explode_as_of_dates, find_nearby_follower_pairs

OUTCOME_DAYS = 28
RECENT_DAYS = 14


def candidates(events: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Build candidate pairs per `as_of` date, with point-in-time `features` and a `connected` label.

    The features are the distance, the follower count of the smallest shared channel, and the
    minimum and maximum of the two users' recent active day counts.
    """
    group_keys = ["as_of"]
    history = explode_as_of_dates(events, as_of_dates)
    activity = (
        history.filter(datediff("as_of", "folder_date") < RECENT_DAYS)
        .groupBy(*group_keys, event_user_id().alias("user_id"))
        .agg(count_distinct("folder_date").alias("active_days"))
    )
    users = (
        last_positions(history, group_keys)
        .join(activity, [*group_keys, "user_id"], "left")
        .fillna(0)
    )
    subscriptions = materialize(follows(history, group_keys), "follows")
    follower_counts = subscriptions.groupBy(*group_keys, "channel_id").agg(
        count("*").alias("audience")
    )
    subscriptions = Lookup(follower_counts, *group_keys, "channel_id").join(
        subscriptions
    )

    active_days = ("left.active_days", "right.active_days")
    features = array(
        F.round(F.min("distance_km"), 2),
        F.round(log(F.min("left.audience")), 1),
        log1p(F.min(least(*active_days))),
        log1p(F.min(greatest(*active_days))),
    )
    days_to_connect = datediff("first_folder", "as_of")
    return (
        find_nearby_follower_pairs(
            subscriptions, users, features.alias("features"), by=group_keys
        )
        .join(get_first_exchanges(events), PAIR_KEYS, "left")
        .filter(days_to_connect.isNull() | (days_to_connect > 0))
        .withColumn(
            "connected", days_to_connect.isNotNull() & (days_to_connect <= OUTCOME_DAYS)
        )
    )


def fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a scoring expression over `features`.

    The features have low cardinality, so identical examples are aggregated once and weighted by
    their count. Returns a constant score unless both classes are present.
    """
    label = col("connected").cast("double").alias("label")
    weighted_examples = materialize(
        examples.groupBy("features", label).count(), "examples"
    )
    if weighted_examples.select("label").distinct().count() < 2:
        return lit(0.5)
    estimator = LogisticRegression(weightCol="count", regParam=0.01, maxIter=50)
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("features"))
    )
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 8)


def score_holdout_suggestions(
    events: DataFrame, history: DateRange, max_periods: int | None = None
) -> DataFrame:
    """Score suggestions as of the last day of `history`, training only on outcomes known by then.

    Each earlier 28-day period supplies training examples and requires a scan of the preceding rows.
    For a long history, set `max_periods` to use only the most recent periods.
    """
    cutoff = history.last
    history_days = (history.last - history.first).days
    day_offsets = range(OUTCOME_DAYS, history_days + 1, OUTCOME_DAYS)[:max_periods]
    training_dates = [cutoff - timedelta(days=offset) for offset in day_offsets]
    pairs = materialize(candidates(events, [*training_dates, cutoff]), "candidates")
    score = fit(pairs.filter(col("as_of") < cutoff))
    return pairs.filter(col("as_of") == cutoff).select(
        *PAIR_KEYS, "connected", score.alias("score")
    )
