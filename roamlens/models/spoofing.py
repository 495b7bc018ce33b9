"""Rule-based scoring of accounts for automated or spoofed movement.

The rules need no labels: each signal measures behaviour that is rare for real mobile users.
All signals range from 0 to 1 and are smoothed toward 0 for users with few events, so that a single
outlier position does not flag an account.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from roamlens.events.facts import event_user_id
from roamlens.events.locate import Zones
from roamlens.functions.geo import has_plausible_position
from roamlens.functions.times import micros_between
from roamlens.mobility.tracks import ends_day, hops, is_impossible_hop
from roamlens.operators.skew import Lookup
from roamlens.operators.timeline import Timeline

SUSPECT_THRESHOLD = 0.5
REMOTE_KM = 1_000.0
# Pseudocount of normal events added to each user's total for smoothing.
PRIOR_EVENTS = 20
# Approximate daily event count of a highly active human user.
HUMAN_EVENTS_PER_DAY = 50

# Signal name -> (lower threshold, upper threshold, maximum score). A signal's score rises linearly
# from 0 at the lower threshold to its maximum at the upper threshold.
SIGNALS = {
    "jumping": (0.05, 0.25, 0.95),
    "frozen": (0.55, 0.90, 0.80),
    "nowhere": (0.05, 0.40, 0.80),
    "clockwork": (0.40, 0.80, 0.90),
    "sleepless": (0.55, 0.90, 0.45),
    "tireless": (0.25, 0.75, 0.60),
}

_TIME_BUCKETS_PER_DAY = 8


def compute_spoofing_scores(
    track: Timeline, zones: Zones, **extra_aggs: Column
) -> DataFrame:
    """Compute `events`, six signals, a combined `score`, `is_suspect` and `main_reason` per user.

    `extra_aggs` maps output column names to additional aggregates over the user's hops.

    - `jumping`: hops faster than an airliner.
    - `frozen`: zero-distance hops; real GPS receivers jitter.
    - `nowhere`: coordinates that are out of range, at (0, 0) or very far from every city.
    - `clockwork`: regularity of the time gaps between events.
    - `sleepless`: activity in the least active six hours of the day, relative to a uniform distribution.
    - `tireless`: events in excess of a plausible human volume for the account's active days.
    """
    event_count = count("*")
    smoothed_count = event_count + PRIOR_EVENTS
    log_gap = log1p(micros_between("event_ts", "next.event_ts") / 1e6)
    time_bucket = floor(hour("event_ts") * _TIME_BUCKETS_PER_DAY / 24)
    bucket_counts = [count_if(time_bucket == i) for i in range(_TIME_BUCKETS_PER_DAY)]
    off_peak_count = least(
        *(bucket_counts[i - 1] + bucket_counts[i] for i in range(_TIME_BUCKETS_PER_DAY))
    )
    signals = {
        "jumping": count_if(is_impossible_hop()),
        "frozen": count_if(col("hop_km") == 0),
        "nowhere": count_if(
            ~has_plausible_position() | (col("distance_km") > REMOTE_KM)
        ),
        "clockwork": count(log_gap) * exp(-zeroifnull(stddev_pop(log_gap))),
        "sleepless": off_peak_count * _TIME_BUCKETS_PER_DAY / 2,
        "tireless": event_count
        - least(event_count, count_if(ends_day()) * HUMAN_EVENTS_PER_DAY),
    }
    user_signals = (
        zones.locate(hops(track), how="left")
        .groupBy("user_id")
        .agg(
            event_count.alias("events"),
            *(
                F.round(value / smoothed_count, 6).alias(name)
                for name, value in signals.items()
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    signal_scores = {name: _signal_score(name) for name in SIGNALS}
    score = 1 - reduce(mul, (1 - value for value in signal_scores.values()))
    reasons = [
        struct(value, lit(name).alias("name")) for name, value in signal_scores.items()
    ]
    return (
        user_signals.withColumn("score", F.round(score, 6))
        .withColumn("is_suspect", col("score") >= SUSPECT_THRESHOLD)
        .withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["name"]))
    )


def _signal_score(signal: str) -> Column:
    lower, upper, max_score = SIGNALS[signal]
    scaled = (col(signal) - lower) / (upper - lower)
    return max_score * least(greatest(scaled, lit(0.0)), lit(1.0))


def exclude_suspects(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out raw events from suspect accounts, keeping the input columns for downstream marts."""
    suspects = Lookup(scores.filter("is_suspect").select("user_id"), "user_id")
    return suspects.join(events.withColumn("user_id", event_user_id()), "anti").select(
        *events.columns
    )
