"""Helpers for comparing Spark results with DuckDB or pure-Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from roamlens import catalog

TABLES = (
    "geo_events",
    "geo_events_api",
    "geo_events_text",
    "geo_account_reviews",
    "geo_cities",
    "geo_cities_next",
    "geo_localities",
    "time_zones",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot tables registered as views."""
    conn = duckdb.connect()
    for table in TABLES:
        conn.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(table)
    return conn


def fetch_rows(snapshot_dir: str, sql: str) -> list[tuple]:
    """Run a query with the shared SQL definitions prepended and return its rows."""
    return connect(snapshot_dir).sql(catalog.prepend_shared_definitions(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 7) for value in row if isinstance(value, float) and value == value
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            is_match
        ), f"{row} != {expected_row} ({len(actual_rows)} rows found, {len(expected_rows)} wanted)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    expected = connect(snapshot_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), result_df.dtypes
    assert_rows_equal(result_df, expected.fetchall())
