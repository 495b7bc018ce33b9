"""Read and parse the manually maintained city and locality reference data."""

from __future__ import annotations

import logging
import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when
from pyspark.sql.types import StructType

from roamlens.functions.parsing import has_text, parse_degrees, parse_id
from roamlens.sources import schemas
from roamlens.sources.files import InputError

log = logging.getLogger(__name__)

# City file format: semicolon-delimited CSV with a header. Quotes are escaped by doubling them.
CITY_FILE = "geo.csv"
_CITY_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the city CSV file as raw strings.

    The file is edited manually, so columns are matched by name and extra columns are ignored.
    """
    reader = spark.read.options(**_CITY_CSV_OPTIONS)
    header = [name.strip(" \ufeff").lower() for name in reader.csv(path).columns]
    required_cols = StructType.fromDDL(schemas.CITIES).names
    if invalid_cols := [name for name in required_cols if header.count(name) != 1]:
        raise InputError(
            f"{path} needs exactly one column named {', '.join(invalid_cols)}"
        )
    names = (
        name if name in required_cols else f"unused_{i}"
        for i, name in enumerate(header)
    )
    return (
        reader.schema(", ".join(f"{name} string" for name in names))
        .csv(path)
        .select(*required_cols)
    )


def write_city_file(cities: DataFrame, path: str) -> None:
    cities.write.mode("overwrite").options(**_CITY_CSV_OPTIONS).csv(path)


def _cast_city_columns(cities: DataFrame) -> DataFrame:
    """Cast the columns, setting invalid values to null. The file is small enough for one partition."""
    return cities.coalesce(1).select(
        parse_id("id", max_digits=18).alias("zone_id"),
        when(has_text("city"), col("city")).alias("city"),
        parse_degrees("lat", 90).alias("city_lat"),
        parse_degrees("lng", 180).alias("city_lon"),
    )


def parse_zones(cities: DataFrame) -> DataFrame:
    """Return one row per zone with `zone_id`, `city`, `city_lat` and `city_lon`.

    Rows with a missing or malformed value are dropped. Duplicate IDs resolve to the minimum
    (name, latitude, longitude), so the result does not depend on row order in the file.
    """
    min_zone = F.min(struct("city", "city_lat", "city_lon")).alias("zone")
    return (
        _cast_city_columns(cities)
        .dropna()
        .groupBy("zone_id")
        .agg(min_zone)
        .select("zone_id", "zone.*")
    )


def count_rejected(cities: DataFrame) -> int:
    """Count the city rows with a missing or malformed value."""
    typed_df = _cast_city_columns(cities)
    return typed_df.filter(greatest(*map(isnull, typed_df.columns))).count()


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Load zones from a city file and log the number of rejected rows."""
    cities = read_city_file(spark, path)
    rejected_count = count_rejected(cities)
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%d rows rejected in %s",
        rejected_count,
        path,
    )
    return parse_zones(cities)


def load_time_zones(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load time zone names from Parquet, or use the IANA `Area/City` names if no path is given."""
    if path:
        return spark.read.schema(schemas.TIME_ZONES).parquet(path)
    names = (
        set(spark._jvm.java.time.ZoneId.getAvailableZoneIds())
        & zoneinfo.available_timezones()
    )
    return spark.createDataFrame(
        [(name,) for name in names if "/" in name], schemas.TIME_ZONES
    )


def parse_localities(localities: DataFrame) -> DataFrame:
    """Return `locality_id`, `locality_lat` and `locality_lon` for localities with valid coordinates."""
    return localities.select(
        "locality_id",
        parse_degrees("lat", 90).alias("locality_lat"),
        parse_degrees("lng", 180).alias("locality_lon"),
    ).dropna()
