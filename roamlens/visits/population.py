"""City population metrics: monthly resident and visitor counts, and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, stack, struct, when

from roamlens.functions.times import DateRange, day_of, month_start
from roamlens.visits.homes import build_daily_spans, extend_to_streak_start, latest_home


def count_city_visitors(sightings: DataFrame) -> DataFrame:
    """Count residents, visitors and users with no home per city and month, with the top origin."""
    origin_counts = (
        extend_to_streak_start(build_daily_spans(sightings))
        .withColumn("home", latest_home().over(Window.partitionBy("user_id"))["city"])
        .select("user_id", "city", month_start("last_ts").alias("month_start"), "home")
        .distinct()
        .groupBy("city", "month_start", "home")
        .agg(count("*").alias("users"))
    )
    users, home = col("users"), col("home")
    segments = {
        "residents": home == col("city"),
        "visitors": home != col("city"),
        "without_home": home.isNull(),
    }
    top_origin = F.min(when(segments["visitors"], struct(-users, home)))["home"]
    return origin_counts.groupBy("city", "month_start").agg(
        *(
            F.sum(when(condition, users).otherwise(0)).alias(name)
            for name, condition in segments.items()
        ),
        top_origin.alias("top_origin"),
    )


def compute_daily_population(sightings: DataFrame, period: DateRange) -> DataFrame:
    """Count users per city at the end of each day. Inactive users stay in their last known city.

    To avoid generating a row per user for each inactive day, every move is recorded as +1 for the
    new city and -1 for the previous one. The population is the running sum of these deltas per city.
    """
    city = col("city")
    previous_city = col("before")
    transitions = (
        sightings.groupBy("user_id", day_of().alias("day"))
        .agg(F.max(struct("event_ts", "zone_id", "city"))["city"].alias("city"))
        .withColumn(
            "before", lag("city").over(Window.partitionBy("user_id").orderBy("day"))
        )
        .groupBy("day", "city", "before")
        .agg(count("*").alias("users"))
    )
    users = col("users")
    zero = lit(0).cast("long")
    inflow = (city, users, users, when(previous_city != city, users).otherwise(zero))
    outflow = (previous_city, -users, zero, zero)
    measures = ["change", "seen", "arrivals"]
    daily_deltas = (
        transitions.select(
            "day", stack(lit(2), *inflow, *outflow).alias("city", *measures)
        )
        .filter(city.isNotNull())
        .groupBy("city", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    city_window = Window.partitionBy("city").orderBy("day")
    is_same_day = col("report_day") == col("day")
    return (
        daily_deltas.withColumns(
            {
                "users": F.sum("change").over(city_window),
                "until": lead("day").over(city_window) - 1,
            }
        )
        .filter("users > 0")
        .withColumn("report_day", period.each_day_between(col("day"), col("until")))
        .select(
            "city",
            "report_day",
            "users",
            *(
                when(is_same_day, col(name)).otherwise(0).alias(name)
                for name in measures[1:]
            ),
        )
    )
