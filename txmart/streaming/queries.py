"""Run each streaming job against a dataset by replaying its message log or re-ingesting its files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txmart import schemas
from txmart.files import Location
from txmart.functions import alias_columns
from txmart.functions.measures import total
from txmart.models.dimensions import spending_profiles
from txmart.models.staging import read_transactions, read_users
from txmart.operators.projection import with_columns
from txmart.plans.nightly import NightlyBuild
from txmart.scratch import ScratchDirectory, materialize
from txmart.sources.dataset import BUILD_TIME, INGEST_TIME, read_table
from txmart.streaming import consumer, monitors, sessions, users, velocity
from txmart.streaming.landed_files import watch_folder
from txmart.streaming.messages import decode
from txmart.streaming.replay import Replay
from txmart.streaming.running import UNTIL_CAUGHT_UP
from txmart.warehouse import Warehouse


def replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of the dataset's message log."""
    return Replay(read_table(spark, data_dir, "topic_messages"))


def _consume_replay(
    warehouse: Warehouse,
    data_dir: str,
    *downstream_jobs: Callable[[Warehouse], StreamingQuery]
) -> Warehouse:
    start_consumer = partial(consumer.consume, warehouse=warehouse)
    replay_topic(warehouse.spark, data_dir).play(
        start_consumer, *[partial(start, warehouse) for start in downstream_jobs]
    )
    return warehouse


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status and fields, and write invalid messages to the dead-letter table."""
    decoded = materialize(decode(read_table(spark, data_dir, "topic_messages")))
    Warehouse.sandbox(spark)["dead_letters"].append(decoded.where("status <> 'ok'"))
    return decoded.drop("received_at", "message_key", "payload")


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic into an empty sink and return the sink's rows."""
    return (
        _consume_replay(Warehouse.sandbox(spark), data_dir)
        .read("transactions_sink")
        .select(*schemas.SINK.names)
    )


def consumer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's processed, written, skipped and failed message counts per partition and hour."""
    return consumer.read_counters(_consume_replay(Warehouse.sandbox(spark), data_dir))


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and amounts per currency and five-minute event-time window."""
    downstream_jobs = (monitors.monitor_window_totals, monitors.set_aside_untimely)
    return _consume_replay(Warehouse.sandbox(spark), data_dir, *downstream_jobs).read(
        "window_totals"
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are a user's fourth or later within ten minutes."""
    return _consume_replay(
        Warehouse.sandbox(spark), data_dir, velocity.monitor_velocity
    ).read("velocity_alerts")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's payments using a 30-minute inactivity gap."""
    return _consume_replay(
        Warehouse.sandbox(spark), data_dir, sessions.monitor_sessions
    ).read("user_sessions")


def stream_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed transactions with user profiles and flag amounts above the user's historical maximum."""
    warehouse = Warehouse.sandbox(spark)
    profiles = spending_profiles(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )
    warehouse["spending_profiles"].replace(profiles)
    return _consume_replay(warehouse, data_dir, users.enrich_transactions).read(
        "enriched_transactions"
    )


def stream_user_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly user fact table from the raw tables, apply streaming upserts and return the result."""
    warehouse = Warehouse.sandbox(spark, data_dir, *schemas.RAW_TABLES)
    NightlyBuild(warehouse, BUILD_TIME).build(["fct_user_metrics"])
    fact = _consume_replay(warehouse, data_dir, users.update_user_metrics).read(
        "fct_user_metrics"
    )
    return fact.selectExpr(
        "* EXCEPT (built_at, streamed_count)",
        "coalesce(streamed_count, 0) AS streamed_count",
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly stream freshness measured against the five-minute SLO."""
    warehouse = Warehouse.sandbox(spark)
    replay_topic(spark, data_dir).play(
        partial(monitors.monitor_lag, warehouse=warehouse)
    )
    return warehouse.read("stream_freshness")


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages, deduplicated within a one-hour window."""
    warehouse = Warehouse.sandbox(spark)
    replay_topic(spark, data_dir).play(
        partial(monitors.drop_recent_repeats, warehouse=warehouse)
    )
    deduped_table = warehouse["deduplicated_messages"]
    return deduped_table.read().drop(deduped_table.spec.period)
