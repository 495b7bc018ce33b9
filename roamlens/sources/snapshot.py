"""A snapshot of the raw inputs, stored as a directory with one Parquet table per input."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.events.locate import Zones
from roamlens.events.time_zones import zones_with_clocks
from roamlens.functions.times import DateRange
from roamlens.scratch import new_scratch_path
from roamlens.sources import directory, schemas
from roamlens.sources.day_folders import DatePartitionedTable, needs_repartition


class Snapshot:
    """The input tables in a snapshot directory, read with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path_of(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    @cached_property
    def events(self) -> DataFrame:
        return self._table("geo_events", schemas.EVENTS)

    @cached_property
    def api_events(self) -> DataFrame:
        """Events from additional users who connect through third-party clients."""
        return self._table("geo_events_api", schemas.EVENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._table("geo_account_reviews", schemas.ACCOUNT_REVIEWS)

    @cached_property
    def text_events(self) -> DataFrame:
        return self._table("geo_events_text", schemas.TEXT_EVENTS)

    @cached_property
    def cities(self) -> DataFrame:
        return self._table("geo_cities", schemas.CITIES)

    @cached_property
    def zones(self) -> Zones:
        return Zones(directory.parse_zones(self.cities))

    @cached_property
    def zones_with_clocks(self) -> Zones:
        """Zones enriched with their own time zone, or a fallback from another zone."""
        return zones_with_clocks(directory.parse_zones(self.cities), self.time_zones)

    @cached_property
    def next_cities(self) -> DataFrame:
        return self._table("geo_cities_next", schemas.CITIES)

    @cached_property
    def next_zones(self) -> Zones:
        """Zones from the next version of the city reference data."""
        return Zones(directory.parse_zones(self.next_cities))

    @cached_property
    def localities(self) -> DataFrame:
        return directory.parse_localities(
            self._table("geo_localities", schemas.LOCALITIES)
        )

    @cached_property
    def time_zones(self) -> DataFrame:
        return self._table("time_zones", schemas.TIME_ZONES)

    @cached_property
    def period(self) -> DateRange:
        """The date range from the earliest to the latest `folder_date`."""
        return DateRange.spanning(
            self.events.agg(F.min("folder_date"), F.max("folder_date")).first()
        )

    def export_day_folders(self) -> DatePartitionedTable:
        """Write the events as the date-partitioned table that scheduled jobs read."""
        table = DatePartitionedTable(self.spark, new_scratch_path(self.spark, "events"))
        return table.write(self.events, regroup=needs_repartition(self.events))

    def export_city_file(self) -> str:
        """Write the cities as the CSV file that scheduled jobs read, and return its path."""
        path = f"{new_scratch_path(self.spark, 'cities')}/{directory.CITY_FILE}"
        directory.write_city_file(self.cities, path)
        return path
