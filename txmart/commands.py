"""CLI command handlers. Each docstring is the command's help text, and any returned DataFrame is its output."""

import logging
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from txmart import schemas
from txmart.ingest.loader import load_folder
from txmart.ingest.records import FILE_KINDS
from txmart.ingest.sink_copy import compact_stream_copies
from txmart.models.units import publish_units, read_units, build_unit_transactions
from txmart.operators.projection import union_all
from txmart.plans import increments
from txmart.plans.analyses import AnalysisInputs
from txmart.plans.ingest import run_ingest
from txmart.plans.nightly import NightlyBuild, check_models, read_stored_models
from txmart.plans.refresh import refresh_warehouse
from txmart.session import run_in_parallel, create_local_df
from txmart.sources import topic
from txmart.streaming import consumer, monitors, sessions, users, velocity
from txmart.streaming.landed_files import watch_folder
from txmart.streaming.running import await_jobs
from txmart.warehouse import Warehouse
from txmart.warehouse.catalog import TABLES
from txmart.warehouse.table import format_run_label

log = logging.getLogger(__name__)

# Streaming jobs, grouped by whether they read the consumer's sink or read the topic directly.
SINK_MONITORS = {
    "window_totals": monitors.monitor_window_totals,
    "untimely": monitors.set_aside_untimely,
    "velocity": velocity.monitor_velocity,
    "sessions": sessions.monitor_sessions,
    "enrichment": users.enrich_transactions,
    "user_metrics": users.update_user_metrics,
}
TOPIC_MONITORS = {
    "lag": monitors.monitor_lag,
    "recent_repeats": monitors.drop_recent_repeats,
}

INCREMENTAL_JOBS = {
    "transactions": increments.append_transactions,
    "metrics": increments.append_metrics,
    "refreshed_metrics": increments.refresh_metrics,
    "current_transactions": increments.merge_transactions,
    "user_spend": increments.refresh_spending,
}

# The loader uses these two tables' load labels to find pending work, so they are excluded from compaction.
COMPACTED_TABLES = [
    name for name in TABLES if name not in ("file_claims", "file_loads")
]


def _read_messages(warehouse: Warehouse, given: Namespace) -> DataFrame:
    if given.kafka:
        return topic.read_kafka(
            warehouse.spark, given.kafka, given.topic, **dict(given.option)
        )
    if given.log_folder:
        return topic.read_log_folder(
            warehouse.spark, given.log_folder, **dict(given.option)
        )
    raise ValueError("say where the messages are, with --kafka or --log-folder")


def init(warehouse: Warehouse, given: Namespace) -> None:
    """Create the sink and raw tables if they don't exist, and publish the staging views."""
    warehouse.create_inputs()
    warehouse.publish_views(given.run_time)


def seed(warehouse: Warehouse, given: Namespace) -> None:
    """Append existing rows from files or a JDBC source to the sink or a raw table."""
    source_df = (
        warehouse.spark.read.format(given.format)
        .options(**dict(given.option))
        .load(given.path)
    )
    projected_df = source_df.withColumnRenamed("timestamp", "tx_timestamp").select(
        *schemas.INPUT_TABLES[given.table].names
    )
    table = warehouse[given.table]
    table.append(
        projected_df.to(table.spec.schema), f"seed-{format_run_label(given.run_time)}"
    )


def consume(warehouse: Warehouse, given: Namespace) -> None:
    """Consume the topic into the sink, keeping the first valid message for each transaction."""
    await_jobs(
        consumer.consume(_read_messages(warehouse, given), warehouse, given.every)
    )


def monitor(warehouse: Warehouse, given: Namespace) -> None:
    """Run streaming monitors that update window totals, alerts, sessions, freshness and other tables."""
    jobs = [
        (
            SINK_MONITORS[name](warehouse, given.every)
            if name in SINK_MONITORS
            else TOPIC_MONITORS[name](
                _read_messages(warehouse, given), warehouse, given.every
            )
        )
        for name in given.monitors
    ]
    await_jobs(*jobs)


def watch(warehouse: Warehouse, given: Namespace) -> None:
    """Load transaction files as they arrive, processing each file name only once."""
    await_jobs(watch_folder(warehouse, given.folder, given.every))


def load(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Load new and modified files from the incoming folder and report the result for each."""
    load_tasks = [
        partial(load_folder, warehouse, given.folder, given.run_time, FILE_KINDS[kind])
        for kind in given.kinds
    ]
    return union_all(run_in_parallel(warehouse.spark, load_tasks))


def ingest(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run the 15-minute ingestion: check inputs, copy the sink, load files and summarize each raw table."""
    kinds = [FILE_KINDS[kind] for kind in given.kinds]
    return run_ingest(warehouse, given.folder, given.run_time, given.only_new, kinds)


def build(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run the nightly build of the star schema or selected models, and test the results."""
    nightly_build = NightlyBuild(
        warehouse,
        given.run_time,
        full_refresh=given.full_refresh,
        refresh_metrics=given.refresh_metrics,
    )
    return nightly_build.run(given.models, with_inputs=not given.without_inputs)


def update(warehouse: Warehouse, given: Namespace) -> None:
    """Update an incremental table from new raw loads only, without running a build."""
    increments.take_in_new_loads(
        warehouse, INCREMENTAL_JOBS[given.what], given.run_time
    )


def refresh(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Consume, ingest, build and test in a single run."""
    return refresh_warehouse(
        warehouse,
        _read_messages(warehouse, given),
        given.folder,
        given.run_time,
        given.run_time,
    )


def test(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run the not-null and uniqueness tests on the stored tables without rebuilding them."""
    return check_models(
        warehouse, read_stored_models(warehouse, given.run_time), given.run_time
    )


def analyse(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run a report, data quality check or ML job."""
    use_built_tables = (
        all(map(warehouse.has, ["current_transactions", "dim_users"]))
        if given.built is None
        else given.built
    )
    return given.analyses[given.name](
        AnalysisInputs(warehouse, given.run_time, use_built_tables, given.since)
    )


def sql(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run Spark SQL against the warehouse. Tables and staging views are named <layer>_<name>."""
    return warehouse.sql(given.statement)


def publish(warehouse: Warehouse, given: Namespace) -> None:
    """Overwrite each business unit's dataset using the output of the latest build."""
    star_schema_dfs = map(
        warehouse.read, ["current_transactions", "dim_merchants", "dim_users"]
    )
    publish_units(warehouse, build_unit_transactions(*star_schema_dfs))


def units(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Read published transactions, restricted to a role's business units."""
    return read_units(warehouse, given.units)


def compact(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Compact each table's small loads into one and list the superseded folders that can be expired."""
    tables = given.tables or COMPACTED_TABLES
    for name in tables:
        log.info("compacting %s", name)
        if name == "raw_transactions_stream":
            compact_stream_copies(warehouse)
        else:
            warehouse[name].compact()
    superseded = [
        (name, path) for name in tables for path in warehouse[name].superseded_paths()
    ]
    return create_local_df(
        warehouse.spark,
        superseded,
        schemas.make_schema(table_name=schemas.TEXT, folder=schemas.TEXT),
    )
