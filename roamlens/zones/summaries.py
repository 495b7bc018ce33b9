"""Zone statistics from bounded-size summaries that can be merged across tasks and days."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from roamlens.functions.times import day_of, month_start, week_start
from roamlens.operators.ranking import top_n_per_group

# 2^14 registers give a standard error of 0.8% in at most about 8 kB per sketch.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

FAR_KM = 100.0


def build_daily_user_sketches(located_events: DataFrame) -> DataFrame:
    """Build an exact `events` count and a HyperLogLog `sketch` of users per zone and `day`."""
    return located_events.groupBy("zone_id", day_of().alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"),
    )


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches into event counts and distinct user estimates by zone and day, week or month."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    periods = explode(
        map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("zone_id", "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def compute_distance_quantiles(located_events: DataFrame) -> DataFrame:
    """Compute exact counts, the maximum and approximate quantiles of distance to the zone centre."""
    percentiles = (50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("distance_km", fractions, QUANTILE_ACCURACY)
    return located_events.groupBy("zone_id").agg(
        count("*").alias("events"),
        count_if(col("distance_km") > FAR_KM).alias("far_events"),
        F.max("distance_km").alias("max_km"),
        *(
            quantiles[index].alias(f"p{percentile}_km")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_users(located_events: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find users with at least `min_percent` percent of a zone's events, with exact counts.

    At most 100 / `min_percent` users per zone can qualify, so only that many top users (rounded
    up) are compared with the zone total.
    """
    counts = located_events.groupBy("zone_id", "user_id").agg(
        count("*").alias("events")
    )
    totals = counts.groupBy("zone_id").agg(F.sum("events").alias("zone_events"))
    order_by = [desc("events"), "user_id"]
    top_users = top_n_per_group(
        counts, ["zone_id"], order_by, math.ceil(100 / min_percent), "rank"
    )
    return (
        top_users.drop("rank")
        .join(totals, "zone_id")
        .filter(col("events") * 100 >= col("zone_events") * min_percent)
    )
