"""Builders for small test inputs. All users, texts and invalid values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamlens.events.locate import Zones
from roamlens.sources import schemas
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.sources.directory import parse_zones

START = datetime(2021, 12, 20)

SYDNEY = (-33.865, 151.2094)
PERTH = (-31.9522, 115.8589)
NEWCASTLE = (-32.9167, 151.75)

CITIES = [
    ("1", "Sydney", "-33,865", "151,2094"),
    ("2", "Perth", "-31,9522", "115,8589"),
    ("3", "Newcastle", "-32,9167", "151,75"),
]

TIME_ZONES = [
    "America/New_York",
    "Australia/Broken_Hill",
    "Australia/Canberra",
    "Australia/Perth",
    "Australia/Sydney",
    "Pacific/Fiji",
]


def at(days: float = 0, **kwargs: float) -> datetime:
    return START + timedelta(days=days, **kwargs)


def day(days: int) -> date:
    return at(days).date()


def event(
    kind: str | None,
    user: int | None,
    timestamp: datetime | None,
    place: tuple = (None, None),
    folder: date | None = None,
    **fields,
) -> dict:
    """Build a raw event row, with the user and timestamp in the fields its event type uses."""
    user_field = {"message": "message_from", "reaction": "reaction_from"}.get(
        kind, "user"
    )
    time_field = "message_ts" if kind == "message" else "datetime"
    return {
        "event_type": kind,
        "lat": place[0],
        "lon": place[1],
        "event": {user_field: user, time_field: timestamp, **fields},
        "folder_date": folder or (timestamp or START).date(),
    }


def _table(rows: Sequence, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows: Sequence, ddl: str) -> DataFrame:
    return spark.createDataFrame(_table(rows, ddl), ddl)


def make_events_df(spark: SparkSession, events: Sequence[dict]) -> DataFrame:
    return make_df(spark, events, schemas.EVENTS)


def make_zones_df(spark: SparkSession, cities: Sequence[tuple] = CITIES) -> DataFrame:
    return parse_zones(make_df(spark, cities, schemas.CITIES))


def make_zones(spark: SparkSession, cities: Sequence[tuple] = CITIES) -> Zones:
    return Zones(make_zones_df(spark, cities))


def make_time_zones_df(
    spark: SparkSession, names: Sequence[str] = TIME_ZONES
) -> DataFrame:
    return make_df(spark, [(name,) for name in names], schemas.TIME_ZONES)


def make_partitioned_table(
    spark: SparkSession, path: Path, events: Sequence[dict]
) -> DatePartitionedTable:
    return DatePartitionedTable(spark, str(path)).write(make_events_df(spark, events))


def make_city_file(path: Path, cities: Sequence[tuple] = CITIES) -> Path:
    path.write_text("\n".join(map(";".join, [("id", "city", "lat", "lng"), *cities])))
    return path


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def snapshot(
    folder: Path,
    events: Sequence[dict] = (),
    cities: Sequence[tuple] = CITIES,
    next_cities: Sequence[tuple] = CITIES,
    text_events: Sequence[dict] = (),
    localities: Sequence[tuple] = (),
    time_zones: Sequence[str] = TIME_ZONES,
) -> str:
    """Write the snapshot tables as Parquet and return the directory path."""
    tables = {
        "geo_events": _table(events, schemas.EVENTS),
        "geo_events_api": _table([], schemas.EVENTS),
        "geo_account_reviews": _table([], schemas.ACCOUNT_REVIEWS),
        "geo_events_text": _table(text_events, schemas.TEXT_EVENTS),
        "geo_cities": _table(cities, schemas.CITIES),
        "geo_cities_next": _table(next_cities, schemas.CITIES),
        "geo_localities": _table(localities, schemas.LOCALITIES),
        "time_zones": _table([(name,) for name in time_zones], schemas.TIME_ZONES),
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
