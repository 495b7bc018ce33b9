"""Test that daily user mart updates write only changed data and can be retried after a failure."""

import pytest

from roamlens.events.locate import Zones
from roamlens.plans import marts
from roamlens.plans.incremental import IncrementalUserMart
from roamlens.sources.day_folders import DatePartitionedTable
from tests.builders import PERTH, SYDNEY, at, day, event, make_events_df, make_zones
from tests.compare import assert_rows_equal


def test_late_event_rewrites_only_stays_in_affected_week(spark, tmp_path):
    class FailingUserMart(IncrementalUserMart):
        def _store_users(self, stays, version):
            raise InterruptedError

    rows = [
        event("reaction", user, at(n), SYDNEY, day(27))
        for user in (1, 2)
        for n in range(28)
    ]
    rows.append(event("reaction", 1, at(9, hours=1), PERTH, day(28)))
    source = DatePartitionedTable(spark, str(tmp_path / "events")).write(
        make_events_df(spark, rows)
    )
    cities_df = make_zones(spark).table
    zones = Zones(
        cities_df.selectExpr(
            "zone_id", "city", "city_lat", "city_lon", "'UTC' AS tz_name"
        )
    )
    mart_args = source, zones, str(tmp_path / "mart")
    mart = IncrementalUserMart(*mart_args)
    mart.load(day(27))
    with pytest.raises(InterruptedError):
        FailingUserMart(*mart_args).update(day(28))
    mart.update(day(28))

    rewritten_df = mart.stays.read_latest().select("user_id", "city")
    assert_rows_equal(rewritten_df, [(1, "Sydney"), (1, "Perth"), (1, "Sydney")])
    assert_rows_equal(mart.read(), marts.user_mart(source.read(), zones).collect())
