"""Forecast daily events per zone as level * weekday seasonality * growth.

All three components use medians to stay robust to outliers such as festivals or outages. Seasonality
and growth are estimated from the full history, with exponentially decaying weights for older weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    floor,
    lit,
    percentile,
    weekday,
    when,
)

from roamlens.scratch import materialize

# Pseudocount added to the numerator and denominator to keep ratios near 1 in low-volume zones.
SMOOTHING = 5.0

_LATEST_WEEK_WEIGHT = 1_000


def forecast(
    daily: DataFrame, cutoff: date, half_life_weeks: float = 8, level_days: int = 14
) -> DataFrame:
    """Fit on all days through the cutoff and return `actual` and `forecast` for later days.

    The baseline level is estimated from the last `level_days` training days.
    """
    age = datediff(lit(cutoff), "report_day")
    daily = materialize(daily, "daily-counts").withColumns(
        {"age": age, "week": floor(age / 7), "weekday": weekday("report_day")}
    )
    training_events = when(col("age") >= 0, col("events"))
    weight = ceil(
        _LATEST_WEEK_WEIGHT * F.pow(lit(0.5), F.abs("week") / half_life_weeks)
    )

    def median_by(value: Column, *keys: str, frequency: Column | int = 1) -> Column:
        return percentile(value, 0.5, frequency).over(
            Window.partitionBy("zone_id", *keys)
        )

    ratio = (training_events + SMOOTHING) / (col("week_level") + SMOOTHING)
    seasonality = median_by(ratio, "weekday", frequency=weight)
    recent_deseasonalized = when(
        col("age") < level_days, training_events / col("pattern")
    )
    fitted = (
        daily.withColumn("week_level", median_by(training_events, "week"))
        .withColumn("pattern", coalesce(seasonality, lit(1.0)))
        .withColumn("level", coalesce(median_by(recent_deseasonalized), lit(0.0)))
    )
    weeks_ahead = ((level_days - 1) / 2 - col("age")) / 7
    growth = F.pow(_estimate_weekly_growth(fitted, weight), weeks_ahead)
    prediction = col("level") * col("pattern") * growth
    return fitted.filter("age < 0").select(
        "zone_id",
        "report_day",
        col("events").alias("actual"),
        prediction.alias("forecast"),
    )


def _estimate_weekly_growth(fitted: DataFrame, weight: Column) -> float:
    """Estimate weekly growth pooled across zones, which is far less noisy than per-zone growth."""
    weekly = fitted.groupBy("week").agg(
        (F.sum("week_level") + SMOOTHING).alias("total")
    )
    previous_week = weekly.select(
        (col("week") - 1).alias("week"), col("total").alias("before")
    )
    median_growth = percentile(col("total") / col("before"), 0.5, weight)
    return weekly.join(previous_week, "week").agg(median_growth).first()[0] or 1.0
