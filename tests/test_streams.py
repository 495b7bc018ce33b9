"""Test streaming jobs with mid-batch failures, late-arriving data and duplicate events."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from roamlens.operators import skew
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.streaming import complete, timely
from tests.builders import (
    PERTH,
    SYDNEY,
    at,
    day,
    event,
    make_events_df,
    get_physical_plan,
    make_zones,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a two-batch job runner. The second batch fails between write and commit, then is retried."""

    def run_with_restart(job_cls, first_batch, second_batch):
        class FailingJob(job_cls):
            def apply(self, rows, batch):
                super().apply(rows, batch)
                raise InterruptedError

        source = DatePartitionedTable(spark, str(tmp_path / "events"))
        job_args = source, make_zones(spark), str(tmp_path / "job")
        job = job_cls(*job_args)
        source.append(make_events_df(spark, first_batch))
        job.catch_up()
        source.append(make_events_df(spark, second_batch))
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            FailingJob(*job_args).catch_up()
        job.catch_up()
        return job

    return run_with_restart


def redeliver_event(row, days):
    return {**row, "folder_date": day(days)}


def test_events_are_appended_exactly_once_despite_late_duplicates(run):
    first_batch = [
        event("reaction", 1, at(0), SYDNEY),
        event("reaction", None, None, PERTH),
    ]
    second_batch = [
        *(redeliver_event(row, 90) for row in first_batch),
        event("reaction", 2, at(0), SYDNEY, day(90)),
    ]
    result_df = run(complete.LocatedEvents, first_batch, second_batch).read()
    expected = [(1, "Sydney", day(0)), (None, "Perth", day(0)), (2, "Sydney", day(90))]
    assert_rows_equal(result_df.select("user_id", "city", "first_folder"), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_against_ledger_uses_one_shuffle_for_any_batch_size(
    run, written, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    first_batch = [
        event("reaction", 1, at(0), SYDNEY),
        event("reaction", None, None, SYDNEY),
    ]
    perth_events = [
        event("reaction", 1, at(0), PERTH),
        event("reaction", None, None, PERTH),
    ]
    second_batch = [
        redeliver_event(row, days)
        for row in first_batch + perth_events
        for days in (9, 8)
    ]
    job = run(complete.LocatedEvents, first_batch, second_batch)

    arrivals = [("Sydney", day(0)), ("Perth", day(8))]
    expected = [(user, *arrival) for user in (1, None) for arrival in arrivals]
    assert_rows_equal(job.read().select("user_id", "city", "first_folder"), expected)
    fingerprint_paths = [
        path for path, df in written.items() if "fingerprint" in df.columns
    ]
    assert fingerprint_paths == [
        f"{job.path}/ledger/batch={batch_id}" for batch_id in (0, 1)
    ]
    assert get_physical_plan(written[fingerprint_paths[-1]]).count("Exchange hash") == 1


def test_late_event_merges_streaks_without_changing_latest_city(run):
    first_batch = [event("reaction", 1, at(n), SYDNEY) for n in (0, *range(2, 27))]
    first_batch.append(event("reaction", 1, at(26, hours=1), PERTH))
    second_batch = [event("reaction", 1, at(1), SYDNEY, day(60))]
    result_df = run(complete.UserCities, first_batch, second_batch).read()
    assert_rows_equal(result_df, [(1, "Perth", at(26, hours=1), "Sydney")])


def test_friend_suggestions_are_inserted_updated_and_deleted(run):
    def make_subscription(user, channel, days=0):
        return event(
            "subscription", user, at(days), SYDNEY, subscription_channel=channel
        )

    first_batch = [
        make_subscription(user, user // 10)
        for user in (10, 11, 20, 21, 30, 31, 40, 41, 50)
    ]
    second_batch = [
        event("message", 11, at(1), message_to=10),
        *(event("login", user, at(1), PERTH) for user in (21, 30, 31)),
        event("login", 40, at(-5), PERTH, day(1)),
        make_subscription(51, 5, days=1),
    ]
    result_df = run(complete.FriendSuggestions, first_batch, second_batch).read()
    assert_rows_equal(result_df, [(30, 31, 2, 0.0), (40, 41, 1, 0.0), (50, 51, 1, 0.0)])


def test_future_timestamp_does_not_drop_on_time_events(run):
    on_time_event = event("message", 1, at(0), SYDNEY)
    first_batch = [on_time_event, event("message", 2, at(400), SYDNEY, day(0))]
    second_batch = [
        redeliver_event(on_time_event, 3),
        *(event("reaction", n, at(0), SYDNEY, day(n)) for n in (3, 4)),
    ]
    job = run(timely.ZoneCounts, first_batch, second_batch)
    assert_rows_equal(job.read(), [(1, at(0), 1, 1, 0, 0)])
    assert_rows_equal(job.read_untimely().select("folder_date"), [(day(0),), (day(4),)])


def test_late_event_merges_two_sessions(run):
    first_batch = [
        event("reaction", 1, at(minutes=m), p)
        for m, p in ((0, (None, None)), (60, SYDNEY))
    ]
    first_batch.append(event("reaction", 1, at(minutes=90, microseconds=1), SYDNEY))
    second_batch = [
        redeliver_event(first_batch[0], 3),
        event("reaction", 1, at(minutes=30), PERTH, day(3)),
    ]
    isolated_ts = at(minutes=90, microseconds=1)
    expected = [(1, at(0), at(minutes=60), 3, 2), (1, isolated_ts, isolated_ts, 1, 1)]
    assert_rows_equal(
        run(timely.UserSessions, first_batch, second_batch).read(), expected
    )


def test_late_arriving_reply_replaces_reply_with_later_event_time(run):
    def make_message(sender, recipient, minutes, partition_date=None):
        sent_ts = at(minutes=minutes)
        return event(
            "message", sender, sent_ts, SYDNEY, partition_date, message_to=recipient
        )

    first_batch = [
        make_message(1, 2, 50),
        make_message(2, 1, 100),
        make_message(3, 4, 0),
        make_message(4, 3, 0),
    ]
    first_batch += [
        make_message(5, 6, 0),
        make_message(6, 5, 60),
        make_message(7, 8, 0),
        make_message(8, 7, 61),
    ]
    result_df = run(
        timely.MessageReplies, first_batch, [make_message(2, 1, 70, day(3))]
    ).read()
    expected = [
        (1, 2, at(minutes=50), at(minutes=70), 0.0),
        (5, 6, at(0), at(minutes=60), 0.0),
    ]
    assert_rows_equal(result_df, expected)


def test_replies_for_hot_user_pair_are_matched_across_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    rng = random.Random(2)
    timestamps = [
        at(minutes=rng.randrange(span) / 60) for span in (20, 9_000) for _ in range(100)
    ]
    rows = [
        (*rng.sample([1, 2], 2), sent_ts, rng.random(), rng.random())
        for sent_ts in timestamps
    ]
    rows += [(3, 4, at(0), 0.0, 0.0), (4, 3, at(1), 1.0, 1.0)]
    schema = "message_from long, message_to long, sent_ts timestamp_ntz, lat double, lon double"

    def find_next_reply(sender, recipient, sent_ts, *_):
        replies = (
            row[2:]
            for row in rows
            if row[:2] == (recipient, sender) and row[2] > sent_ts
        )
        return min(replies, default=(None, None, None))

    messages_df = spark.createDataFrame(rows, schema)
    result_df = timely.with_next_reply(messages_df).select(
        *messages_df.columns, "reply.*"
    )
    assert_rows_equal(
        result_df.collect(), [(*row, *find_next_reply(*row)) for row in rows]
    )


def test_rows_are_deduplicated_locally_before_shuffle(spark):
    df = spark.range(3_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, null, id) AS key", "id"
    )
    deduplicated_df = skew.deduplicate_within_batches(df, "key")
    assert_rows_equal(deduplicated_df.filter("key is null"), [(None, 0), (None, 1_500)])
    assert deduplicated_df.filter("key = id").count() == 2_000


def test_backlog_is_processed_in_date_order_and_expired_state_is_evicted(
    spark, tmp_path
):
    state_row_counts = []

    class MonitoredUserSessions(timely.UserSessions):
        def start(self, *args, **trigger):
            (query,) = super().start(*args, **trigger)
            query.awaitTermination()
            state_row_counts.extend(
                progress.stateOperators[0].numRowsTotal
                for progress in query.recentProgress
            )
            return [query]

    source = DatePartitionedTable(spark, str(tmp_path / "events"))
    for days in (range(20, 40), range(20)):
        source.append(
            make_events_df(spark, [event("reaction", 1, at(n), SYDNEY) for n in days])
        )
    job = MonitoredUserSessions(
        source, make_zones(spark), str(tmp_path / "job"), days_per_batch=10
    )
    job.catch_up()
    assert job.read().count() == 40
    assert (
        len(state_row_counts) == 4
        and max(state_row_counts) <= 10 + timely.MAX_DAYS_LATE + 2
    )
