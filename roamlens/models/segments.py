"""User segmentation by activity and mobility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from roamlens.mobility.tracks import ends_day
from roamlens.operators.timeline import Timeline
from roamlens.scratch import materialize

FEATURE_COLUMNS = ("events", "active_days", "cities", "moves")


def build_user_features(timeline: Timeline) -> DataFrame:
    """Count events, active days, distinct cities and city changes per user in a city timeline."""
    return (
        timeline.with_next("city", "event_ts")
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_if(ends_day()).alias("active_days"),
            count_distinct("city").alias("cities"),
            count_if(expr("city != next.city")).alias("moves"),
        )
    )


def with_segments(user_features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a 1-based `segment` column using k-means on log-transformed, standardised features.

    Many users have identical features, so the model is fitted on distinct rows weighted by count.
    """
    user_features = materialize(user_features, "measures")
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    moments = array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    means, stddevs = user_features.agg(*moments).first()
    if not any(stddevs):
        return user_features.withColumn("segment", lit(1))
    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    feature_vector = array_to_vector(array(*scaled))
    estimator = KMeans(k=num_segments, seed=1, maxIter=100, tol=1e-3, weightCol="count")
    weighted_features = materialize(
        user_features.groupBy(*FEATURE_COLUMNS).count(), "profiles"
    )
    model = estimator.fit(weighted_features.withColumn("features", feature_vector))
    predictions = model.transform(user_features.withColumn("features", feature_vector))
    return predictions.select(
        *user_features.columns, (col("prediction") + 1).alias("segment")
    )
