"""Streaming results don't depend on how the stream is cut, on failures, or on messages delivered twice."""

import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import count, pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    Stop,
    at,
    compact_and_expire,
    inject_write_failure,
    make_df,
    message,
    payload,
    make_transaction,
    write_parquet,
)
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    get_reference_rows,
    folders_read,
    plans_written,
    run_sql,
)
from txmart import schemas
from txmart.ingest.sink_copy import copy_sink
from txmart.plans.nightly import NightlyBuild
from txmart.sources.dataset import read_table
from txmart.sources.topic import read_log_folder
from txmart.streaming import consumer, monitors, queries, sessions, users, velocity
from txmart.streaming.replay import Replay
from txmart.streaming.running import UNTIL_CAUGHT_UP, await_jobs
from txmart.warehouse import Table

NOON = at("2025-09-01 12:00")


def minutes_after_noon(count: float):
    return NOON + timedelta(minutes=count)


class Topic:
    """A message log in a folder, to which a test sends a few messages at a time."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder, self.offsets = folder, count()
        self.messages = read_log_folder(spark, str(folder))

    def send(self, *texts: str, received_at=NOON) -> None:
        rows = [message(next(self.offsets), text, received_at) for text in texts]
        write_parquet(self.folder / "_unfinished", schemas.MESSAGE, rows)
        (self.folder / "_unfinished").rename(
            self.folder / f"{rows[0]['topic_offset']}.parquet"
        )


@pytest.fixture
def topic(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path / "topic")


def run(messages, warehouse, *followers) -> None:
    """Start the consumer and then the jobs that follow its sink; each stops when it has caught up."""
    await_jobs(consumer.consume(messages, warehouse, UNTIL_CAUGHT_UP))
    await_jobs(*[start(warehouse, UNTIL_CAUGHT_UP) for start in followers])


def test_other_cuts_with_a_failure_and_a_restart_in_each_change_nothing(
    spark, warehouse, awkward_dir
):
    failing = [
        "transactions_sink",
        "consumer_counts",
        "session_parts",
        "window_totals",
        "stream_freshness",
    ]
    replay = Replay(
        read_table(spark, awkward_dir, "topic_messages"), segments=len(failing)
    )

    def run_all() -> None:
        followers = (
            monitors.monitor_window_totals,
            velocity.monitor_velocity,
            sessions.monitor_sessions,
        )
        run(replay.messages, warehouse, *followers, monitors.set_aside_untimely)
        await_jobs(monitors.monitor_lag(replay.messages, warehouse, UNTIL_CAUGHT_UP))

    for table in failing:
        assert replay.release()
        with inject_write_failure(table), pytest.raises(
            StreamingQueryException, match=Stop.__name__
        ):
            run_all()
        run_all()

    sink = warehouse.read("transactions_sink").select(*schemas.SINK.names)
    for name, rows in {
        "consume_topic": sink,
        "consumer_counters": consumer.read_counters(warehouse),
        "stream_window_totals": warehouse.read("window_totals"),
        "stream_velocity_alerts": warehouse.read("velocity_alerts"),
        "stream_user_sessions": warehouse.read("user_sessions"),
        "stream_lag_monitor": warehouse.read("stream_freshness"),
    }.items():
        assert_matches_reference(rows, awkward_dir, name)
    bad = get_reference_rows(
        awkward_dir,
        "decode_messages",
        "topic_partition, topic_offset, status",
        "status <> 'ok'",
    )
    assert_same_rows(
        warehouse.read("dead_letters").select(
            "topic_partition", "topic_offset", "status"
        ),
        bad,
    )
    (in_windows,) = (
        warehouse.read("window_totals").selectExpr("sum(transaction_count)").first()
    )
    assert in_windows + warehouse.read("untimely_transactions").count() == sink.count()


def test_messages_that_are_delivered_again_change_no_stored_row(warehouse, topic):
    topic.send(
        payload("a", amount="much"), payload("a", amount=1), payload("a", amount=2)
    )
    run(topic.messages, warehouse)
    (topic.folder / "again.parquet").write_bytes(
        (topic.folder / "0.parquet").read_bytes()
    )
    topic.send(payload("a", amount=3), received_at=NOON + timedelta(days=400))
    run(topic.messages, warehouse)
    assert_same_rows(
        warehouse.read("transactions_sink").select("tx_id", "amount", "ingested_at"),
        [("a", 1, NOON)],
    )


def test_a_late_payment_joins_two_sessions(warehouse, topic):
    topic.send(
        payload("a", timestamp=minutes_after_noon(0)),
        payload("b", timestamp=minutes_after_noon(60), category="rent"),
    )
    run(topic.messages, warehouse, sessions.monitor_sessions)
    assert warehouse.read("user_sessions").count() == 2

    topic.send(
        payload("c", timestamp=minutes_after_noon(30), category=None, amount=None)
    )
    run(topic.messages, warehouse, sessions.monitor_sessions)
    assert_same_rows(
        warehouse.read("user_sessions"),
        [("ann", minutes_after_noon(0), minutes_after_noon(60), 3, 2, Decimal(20))],
    )


def test_a_session_ends_only_after_more_than_its_gap_whatever_its_categories(
    warehouse, topic
):
    times = 0, 1, 29, 59, 89.001, 89.001, 119
    topic.send(
        *[
            payload(
                str(n), timestamp=minutes_after_noon(time), category=f"kind {n % 3}"
            )
            for n, time in enumerate(times)
        ]
    )
    run(topic.messages, warehouse, sessions.monitor_sessions)
    expected = [
        ("ann", minutes_after_noon(0), minutes_after_noon(59), 4, 3, 40),
        ("ann", minutes_after_noon(89.001), minutes_after_noon(119), 3, 3, 30),
    ]
    assert_same_rows(warehouse.read("user_sessions"), expected)


def test_a_late_payment_raises_an_alert_on_one_stored_before(warehouse, topic):
    topic.send(
        *[
            payload(f"at {minute}", timestamp=minutes_after_noon(minute))
            for minute in (8, 12, 15)
        ]
    )
    run(topic.messages, warehouse, velocity.monitor_velocity)
    assert warehouse.read("velocity_alerts").isEmpty()

    topic.send(
        payload("late", timestamp=minutes_after_noon(5)),
        payload("too early", timestamp=minutes_after_noon(1.999)),
    )
    run(topic.messages, warehouse, velocity.monitor_velocity)
    assert_same_rows(
        warehouse.read("velocity_alerts"),
        [("at 15", "ann", minutes_after_noon(15), 4, Decimal(40))],
    )


def test_live_user_metrics_count_each_payment_once_across_builds(warehouse, topic):
    def monthly_counts_after(text: str) -> dict:
        topic.send(text)
        run(topic.messages, warehouse, users.update_user_metrics)
        return dict(
            warehouse.read("fct_user_metrics")
            .select("user_id", "transaction_count")
            .collect()
        )

    warehouse.create_inputs()
    NightlyBuild(warehouse, minutes_after_noon(0)).build(["fct_user_metrics"])
    assert monthly_counts_after(payload("copied")) == {"ann": 1}
    copy_sink(warehouse, minutes_after_noon(15))
    assert monthly_counts_after(payload("not copied", user_id=None)) == {
        "ann": 1,
        None: 1,
    }
    NightlyBuild(warehouse, minutes_after_noon(20)).build(["fct_user_metrics"])
    assert monthly_counts_after(payload("new")) == {"ann": 2, None: 1}


def test_recent_repeats_are_remembered_across_restarts_and_old_ones_forgotten(
    warehouse, topic
):
    for minute, tx_id in [(0, "a"), (60, "a"), (200, "b"), (300, "a")]:
        topic.send(
            payload(tx_id), payload(tx_id), received_at=minutes_after_noon(minute)
        )
        await_jobs(
            monitors.drop_recent_repeats(topic.messages, warehouse, UNTIL_CAUGHT_UP)
        )
    passed = warehouse.read("deduplicated_messages").select("tx_id", "received_at")
    assert_same_rows(
        passed,
        [
            ("a", minutes_after_noon(0)),
            ("b", minutes_after_noon(200)),
            ("a", minutes_after_noon(300)),
        ],
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_bounded_dedup_passes_every_transaction_and_none_twice_within_an_hour(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    position = "topic_partition, topic_offset"
    arrivals = {
        row[:2]: row[2]
        for row in run_sql(
            data_dir, f"SELECT {position}, received_at FROM topic_messages"
        )[1]
    }
    valid = get_reference_rows(
        data_dir,
        "decode_messages",
        f"{position}, tx_id, user_id, amount",
        "status = 'ok'",
    )

    passed = queries.stream_dedup_bounded(spark, data_dir).collect()
    assert set(map(tuple, passed)) <= {
        (*row[:2], arrivals[row[:2]], *row[2:]) for row in valid
    }
    times = defaultdict(list)
    for row in passed:
        times[row.tx_id].append(row.received_at)
    assert times.keys() == {row[2] for row in valid}
    gaps = [
        later - earlier
        for of_one in times.values()
        for earlier, later in pairwise(sorted(of_one))
    ]
    assert all(gap > timedelta(hours=1) for gap in gaps)


def test_a_partition_that_is_read_days_behind_loses_nothing(warehouse, topic):
    for day, tx_id in [(0, "a"), (5, "b"), (6, "c"), (1, "behind"), (0, "a")]:
        moment = NOON + timedelta(days=day)
        topic.send(payload(tx_id, timestamp=moment), received_at=moment)
        run(topic.messages, warehouse, monitors.monitor_window_totals)
        readers = (monitors.monitor_lag, monitors.drop_recent_repeats)
        await_jobs(
            *[start(topic.messages, warehouse, UNTIL_CAUGHT_UP) for start in readers]
        )
    days = [NOON + timedelta(days=day) for day in (0, 1, 5, 6)]
    assert_same_rows(
        warehouse.read("window_totals").select("window_start", "transaction_count"),
        zip(days, [1] * 4),
    )
    freshness = warehouse.read("stream_freshness").select(
        "received_hour", "message_count"
    )
    assert_same_rows(freshness, zip(days, [2, 1, 1, 1]))
    assert_same_rows(
        warehouse.read("deduplicated_messages").select("tx_id"),
        zip(["a", "b", "behind", "c"]),
    )


def test_a_follower_sees_each_row_once_whenever_the_sink_is_compacted_and_expired(
    spark, warehouse
):
    sink = warehouse["transactions_sink"]
    numbers = count()

    def store() -> None:
        sink.append(
            make_df(spark, sink.spec.schema, [make_transaction(str(next(numbers)))])
        )

    def catch_up() -> None:
        await_jobs(monitors.set_aside_untimely(warehouse, UNTIL_CAUGHT_UP))

    def fail() -> None:
        with inject_write_failure("untimely_transactions"), pytest.raises(
            StreamingQueryException, match=Stop.__name__
        ):
            catch_up()

    def tidy() -> None:
        compact_and_expire(sink)

    for step in (
        store,
        store,
        tidy,
        store,
        catch_up,
        store,
        tidy,
        catch_up,
        store,
        fail,
        store,
        tidy,
        catch_up,
    ):
        step()
    assert_same_rows(
        warehouse.read("untimely_transactions").select("tx_id"), zip("012345")
    )


def test_a_build_that_publishes_during_a_micro_batch_loses_no_payment(warehouse, topic):
    def pay(user: str) -> None:
        topic.send(payload(user, user_id=user))
        run(topic.messages, warehouse, users.update_user_metrics)

    def upsert_after_a_build(table, *arguments, **notes):
        if "against" in notes:
            NightlyBuild(warehouse, minutes_after_noon(5)).build(["fct_user_metrics"])
        return table.append(*arguments, **notes)

    warehouse.create_inputs()
    NightlyBuild(warehouse, minutes_after_noon(0)).build(["fct_user_metrics"])
    pay("ann")
    with patch.object(Table, "upsert", upsert_after_a_build):
        pay("bo")
    pay("cy")
    counts = warehouse.read("fct_user_metrics").select("user_id", "transaction_count")
    assert_same_rows(counts, [("ann", 1), ("bo", 1), ("cy", 1)])


def test_rows_seeded_between_and_during_runs_of_the_consumer_stay_first(
    spark, warehouse, topic
):
    sink = warehouse["transactions_sink"]

    def seed(tx_id: str) -> None:
        sink.append(make_df(spark, sink.spec.schema, [make_transaction(tx_id, "1.00")]))

    topic.send(payload("sent"))
    run(topic.messages, warehouse)
    seed("between")
    compact_and_expire(sink)
    running = consumer.consume(topic.messages, warehouse)
    try:
        running.processAllAvailable()
        seed("during")
        topic.send(payload("during"), payload("new"))
        running.processAllAvailable()
        running.processAllAvailable()
    finally:
        running.stop()
    topic.send(*map(payload, ["sent", "between", "during"]))
    run(topic.messages, warehouse)
    assert_same_rows(
        sink.read().select("tx_id", "amount"),
        [("sent", 10), ("between", 1), ("during", 1), ("new", 10)],
    )


def test_a_micro_batch_reads_no_history(warehouse, topic):
    def deliver(tx_id: str, moment) -> None:
        topic.send(payload(tx_id, timestamp=moment), received_at=moment)
        run(topic.messages, warehouse)
        for start in (
            users.update_user_metrics,
            velocity.monitor_velocity,
            sessions.monitor_sessions,
        ):
            await_jobs(start(warehouse, UNTIL_CAUGHT_UP))
        await_jobs(
            monitors.drop_recent_repeats(topic.messages, warehouse, UNTIL_CAUGHT_UP)
        )

    warehouse.create_inputs()
    NightlyBuild(warehouse, minutes_after_noon(0)).build(["fct_user_metrics"])
    deliver("old", at("2025-01-15 12:00"))
    (old_load,) = warehouse["transactions_sink"].loads()
    topic.send(payload("newer", timestamp=NOON))
    run(topic.messages, warehouse)
    with folders_read() as folders, plans_written() as plans:
        deliver("new", NOON)
    history = (old_load.path, "/int_transactions/", "tx_month=202501", "tx_day=202501")
    assert folders and not [
        folder for folder in folders if any(part in folder for part in history)
    ]
    assert re.search(
        r"FileScan .* DataFilters: .*session_end#\d+ >= 2025-09-01 11:30",
        "".join(plans),
    )
