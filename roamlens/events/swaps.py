"""Detect and repair positions with swapped latitude and longitude.

Every position is assigned to its nearest zone regardless of distance, so a swapped one briefly
places the user in an arbitrary city and creates spurious trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roamlens.events.locate import Zones
from roamlens.functions.geo import has_valid_coordinates
from roamlens.scratch import materialize

# When both coordinate orders are valid, a position counts as swapped if it is more than REMOTE_KM
# from every zone as sent, and within PLAUSIBLE_KM of a zone after swapping.
REMOTE_KM = 1_000.0
PLAUSIBLE_KM = 100.0


def repair_swapped_coordinates(located_df: DataFrame, zones: Zones) -> DataFrame:
    """Return only the events with swapped coordinates, with their position and zone corrected.

    A position that is valid only after swapping is included regardless of its distance to a zone.
    `sent_zone_id` is the zone originally assigned to the event in the marts.
    """
    candidates = located_df.filter(
        ~has_valid_coordinates() | (col("distance_km") > REMOTE_KM)
    )
    swapped_df = (
        candidates.withColumn("was_possible", has_valid_coordinates())
        .withColumns({"lat": col("lon"), "lon": col("lat")})
        .withColumnRenamed("zone_id", "sent_zone_id")
        .drop("city", "distance_km")
        .filter(has_valid_coordinates())
    )
    # Materialize the few candidate rows to keep the generated code for the full event scan small.
    relocated_df = zones.locate(materialize(swapped_df, "turned"))
    is_swap = ~col("was_possible") | (col("distance_km") <= PLAUSIBLE_KM)
    return relocated_df.filter(is_swap).drop("was_possible")
