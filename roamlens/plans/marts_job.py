"""Batch job that builds the marts from a trailing window of date partitions and the city file."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit, zeroifnull

from roamlens.events.time_zones import zones_with_clocks
from roamlens.functions.times import DateRange
from roamlens.plans import marts
from roamlens.scratch import staging_scope
from roamlens.session import run_concurrently
from roamlens.social.relations import symmetrize_pairs
from roamlens.sources import directory, files
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.sinks import publish

log = logging.getLogger(__name__)

MARTS = ("user", "zone", "pair")
PREVIEW_ROWS = 20


def get_processing_time(end_date: date) -> datetime:
    """Return midnight (UTC) after `end_date`. Unlike wall-clock time, it is stable on reruns."""
    return datetime.combine(end_date + timedelta(days=1), time.min)


def get_mart_paths(output_path: str) -> dict[str, str]:
    return {name: f"{output_path}/{name}_mart" for name in MARTS}


def validate_window(days_count: int, home_days: int) -> None:
    if days_count < 1 or home_days < 1:
        raise ValueError("days_count and home_days must be at least 1")
    if days_count < home_days:
        raise ValueError(
            "days_count must not be below home_days, or nobody could have a home"
        )


@dataclass(frozen=True)
class MartsJob:
    """Parameters of a batch run. By default, the city file is read from the output directory."""

    date: date
    days_count: int
    home_days: int
    events_path: str
    output_path: str
    cities_path: str | None = None
    time_zones_path: str | None = None
    strict: bool = True
    by_year: bool = False

    def __post_init__(self):
        validate_window(self.days_count, self.home_days)

    def run(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Fully overwrite the three marts and return them as stored.

        Nothing is written if an input is missing or is inside a path that would be overwritten.
        """
        cities_path = self.cities_path or f"{self.output_path}/{directory.CITY_FILE}"
        mart_paths = get_mart_paths(self.output_path)
        input_paths = (self.events_path, cities_path, self.time_zones_path)
        files.validate_paths(spark, input_paths, mart_paths.values())
        date_range = DateRange.ending(self.date, self.days_count)
        source = DatePartitionedTable(spark, self.events_path)
        if missing_dates := source.missing_days(date_range):
            log.warning("no folder for %s", ", ".join(map(str, missing_dates)))
        events = source.read(date_range)
        time_zones = directory.load_time_zones(spark, self.time_zones_path)
        zones = zones_with_clocks(
            directory.load_zones(spark, cities_path), time_zones, self.strict
        )

        def publish_user_mart() -> DataFrame:
            mart = marts.user_mart(events, zones, self.home_days)
            return publish(mart, mart_paths["user"])

        def publish_zone_mart() -> DataFrame:
            mart = marts.zone_mart(events, zones, self.by_year)
            partition_cols = (
                ("year", *marts.ZONE_PARTITION_COLUMNS)
                if self.by_year
                else marts.ZONE_PARTITION_COLUMNS
            )
            return publish(mart, mart_paths["zone"], *partition_cols)

        def publish_pair_mart() -> DataFrame:
            mart = marts.pair_mart(
                events, zones, get_processing_time(self.date), self.strict
            )
            return publish(mart, mart_paths["pair"])

        with staging_scope(spark):
            return dict(
                zip(
                    MARTS,
                    run_concurrently(
                        spark, publish_user_mart, publish_zone_mart, publish_pair_mart
                    ),
                )
            )


def preview(mart_dfs: dict[str, DataFrame]) -> None:
    for name, mart in mart_dfs.items():
        print(f"{name} mart")
        mart.show(PREVIEW_ROWS)


def summarize(mart_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, distinct place count and `total` trips, events or users."""

    def summarize_mart(
        name: str, df: DataFrame, row_count: Column, place_col: str, total: Column
    ) -> DataFrame:
        return df.agg(
            lit(name).alias("mart"),
            row_count.alias("row_count"),
            count_distinct(place_col).alias("place_count"),
            zeroifnull(total).alias("total"),
        )

    event_count = sum(
        zeroifnull(f"week_{suffix}") for suffix in marts.ZONE_MEASURES.values()
    )
    symmetric_pairs = symmetrize_pairs(mart_dfs["pair"], "other")
    pair_count = count_if(expr("user_id < other"))
    summaries = [
        summarize_mart(
            "user", mart_dfs["user"], count("*"), "act_city", F.sum("travel_count")
        ),
        summarize_mart(
            "zone", mart_dfs["zone"], count("*"), "zone_id", F.sum(event_count)
        ),
        summarize_mart(
            "pair", symmetric_pairs, pair_count, "zone_id", count_distinct("user_id")
        ),
    ]
    return reduce(DataFrame.union, summaries)
