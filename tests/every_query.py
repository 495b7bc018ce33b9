"""Run all queries on a snapshot and validate each against its SQL or brute-force reference."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roamlens import catalog
from roamlens.mobility import encounters, stays
from roamlens.operators import components, median, nearest, overlap, proximity, skew
from roamlens.social import separation, similarity
from roamlens.sources import state_table
from tests import brute_force
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql

QUERIES = catalog.queries()


def check_query(spark: SparkSession, name: str, folder: str) -> None:
    check_result(QUERIES[name](spark, folder), name, folder)


def check_result(result_df: DataFrame, name: str, folder: str) -> None:
    reference_sql = catalog.get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        getattr(brute_force, name)(result_df.collect(), folder)
    check_plan(result_df)


def check_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def check_written_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch Parquet writes so the plan of every staged or published table is also checked."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        check_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@contextmanager
def checks_under_way(
    request, spark: SparkSession, folder: str
) -> Iterator[Callable[[str], None]]:
    """Run the requesting module's selected query checks concurrently in a thread pool.

    On small data a query spends most of its time between jobs, so concurrency removes most of
    the wait. Yields a function that blocks on the named check and re-raises any exception.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=os.cpu_count())
    try:
        futures = {
            name: pool.submit(check_query, spark, name, folder) for name in query_names
        }
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


def lower_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the thresholds so small inputs exercise the code paths for large or skewed data."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 40)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 8)
    monkeypatch.setattr(nearest, "MAX_GRID_PLACES", 12)
    monkeypatch.setattr(nearest, "MAX_BROADCAST_PLACES", 40)
    monkeypatch.setattr(nearest, "PLACES_PER_TILE", 10)
    monkeypatch.setattr(proximity, "CROWD", 4)
    monkeypatch.setattr(overlap, "MAX_COMBINATIONS", 20)
    monkeypatch.setattr(median, "MAX_SORTED_ROWS", 4)
    monkeypatch.setattr(median, "BUCKETS", 16)
    monkeypatch.setattr(stays, "EVENTS_PER_BLOCK", 150)
    monkeypatch.setattr(encounters, "REGULAR_EVENTS", 4)
    monkeypatch.setattr(similarity, "MAX_BROADCAST_SKETCHES", 15)
    monkeypatch.setattr(components, "ARROW_BATCHES_AT_ONCE", 1)
    monkeypatch.setattr(separation, "HUB_CONTACTS", 3)
    monkeypatch.setattr(state_table, "MAX_CHANGE_SETS", 1)
    monkeypatch.setattr(similarity, "COLLECTOR_CHANNELS", 3)
