"""Copy the consumer's sink to the raw stream table and deduplicate the copies that accumulate there."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from txmart import schemas
from txmart.functions import alias_columns
from txmart.functions.times import timestamp_literal, within_range_of
from txmart.operators.joins import prefilter_history, filter_new_keys
from txmart.operators.projection import with_columns
from txmart.session import run_in_parallel
from txmart.warehouse import Warehouse
from txmart.warehouse.table import LOAD_NUMBER, INITIAL_LOAD_NUMBER, format_run_label

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyResult:
    """The row counts and appended rows of one `copy_sink` call."""

    rows_extracted: int
    rows_inserted: int
    rows: DataFrame


def copy_sink(
    warehouse: Warehouse,
    run_time: datetime,
    only_new: bool = False,
    sink: DataFrame | None = None,
) -> CopyResult:
    """Atomically append the sink's rows to the raw stream table, stamped with the run time.

    `only_new` copies incrementally, skipping rows whose (tx_id, ingested_at) already exists. It reads only the sink's
    loads since the last copy and the matching ingested_at range of the raw table. `sink` overrides the source,
    for example with a JDBC read. Runs are idempotent: repeating one appends nothing.
    """
    raw_table = warehouse["raw_transactions_stream"].create()
    run_label = format_run_label(run_time)
    metadata = {}
    if raw_table.find(run_label):
        return CopyResult(0, 0, raw_table.read([]))
    if sink is None:
        sink_table = warehouse["transactions_sink"]
        metadata["copied"] = sink_table.last_number()
        sink = sink_table.between(
            (
                raw_table.notes().get("copied", INITIAL_LOAD_NUMBER)
                if only_new
                else INITIAL_LOAD_NUMBER
            ),
            metadata["copied"],
        )
    insert_df = sink = sink.to(schemas.SINK)
    if only_new:
        existing_df = raw_table.read().where(
            within_range_of("ingested_at", sink.select("ingested_at"))
        )
        insert_df = filter_new_keys(
            sink, existing_df.select("tx_id", "ingested_at").distinct()
        )
    appended_df = raw_table.read(
        [
            raw_table.append(
                with_columns(
                    insert_df, airflow_ingested_at=timestamp_literal(run_time)
                ),
                run_label,
                **metadata,
            )
        ]
    )
    result = CopyResult(
        *run_in_parallel(warehouse.spark, [sink.count, appended_df.count]), appended_df
    )
    log.info(
        "sink copied: %d rows extracted, %d rows inserted",
        result.rows_extracted,
        result.rows_inserted,
    )
    return result


def with_seen_before(appended_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Flag appended rows whose tx_id was already in the raw table, as happens when the sink stores a transaction again."""
    existing_ids_df = prefilter_history(
        existing_df.select("tx_id"), appended_df.select("tx_id")
    ).distinct()
    flagged_df = appended_df.join(
        with_columns(existing_ids_df, seen_before="true"), "tx_id", "left"
    )
    return flagged_df.fillna(False, ["seen_before"])


def _deduplicate_copies(raw: DataFrame) -> DataFrame:
    """Return one row per distinct sink row, with its first and last copy timestamps and its copy count."""
    return raw.groupBy(*schemas.SINK.names).agg(
        *alias_columns(
            airflow_ingested_at="max(airflow_ingested_at)",
            first_copied_at="min(coalesce(first_copied_at, airflow_ingested_at))",
            copy_count="sum(coalesce(copy_count, 1))",
            **{LOAD_NUMBER: f"max({LOAD_NUMBER})"},
        )
    )


def compact_stream_copies(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the raw stream table. Staging returns the same rows before, during and after compaction."""
    raw_table = warehouse["raw_transactions_stream"]
    raw_table.rewrite(_deduplicate_copies, schemas.COMPACTED_STREAM)
    return raw_table.read(schema=schemas.COMPACTED_STREAM)
