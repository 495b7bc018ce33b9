"""Assign each event to the zone with the nearest centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from roamlens.events.facts import flatten_core_events, deduplicate_core_events
from roamlens.operators.nearest import NearestPlace
from roamlens.operators.skew import Lookup


class Zones:
    """City lookup table, loaded and profiled once and reused for all lookups in a job.

    Its `table` has a unique `zone_id`, the centre coordinates `city_lat` and `city_lon`, and any
    additional columns, such as `city` and `tz_name`.
    """

    def __init__(self, table: DataFrame):
        self._finder = NearestPlace(table, "zone_id", "city_lat", "city_lon")
        self.table = self._finder.places.select(*table.columns)

    def locate(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Add each point's zone and `distance_km`. Only a `left` join keeps unmatched points."""
        return self._finder.join(points, how).drop("city_lat", "city_lon")

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        """Join a zone column on `zone_id`, dropping rows whose zone has no value for it."""
        lookup_df = self.table.select("zone_id", column).dropna()
        if self._finder.is_small:
            return df.join(broadcast(lookup_df), "zone_id")
        return Lookup(lookup_df, "zone_id").join(df)


def located_events(events: DataFrame, zones: Zones) -> DataFrame:
    """Return the deduplicated core events that have a position, with their zone."""
    return zones.locate(deduplicate_core_events(events))


def sightings(events: DataFrame, zones: Zones, *extra_cols: Column | str) -> DataFrame:
    """Return user locations: `user_id`, nullable `event_ts`, `extra_cols`, `zone_id` and `city`.

    Duplicates are kept. They do not affect home cities or itineraries, so those jobs can skip
    reading the message texts entirely.
    """
    user_events = flatten_core_events(events, *extra_cols).filter("user_id is not null")
    output_cols = user_events.drop("event_type", "lat", "lon").columns
    return zones.locate(user_events).select(*output_cols, "zone_id", "city")
