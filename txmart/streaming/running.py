"""Start and await streaming jobs with exactly-once micro-batch writes."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txmart.files import Location
from txmart.operators.projection import union_all
from txmart.warehouse import Table, Warehouse
from txmart.warehouse.table import INITIAL_LOAD_NUMBER

# Special values for `every`, which is otherwise the trigger interval.
CONTINUOUSLY = timedelta(0)
UNTIL_CAUGHT_UP = None


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a job that calls `batch_handler` with each micro-batch and a label to use as its idempotency key.

    A batch retried after a restart gets the same label, so tables skip writes they have already committed. The
    label includes the checkpoint ID, so batches from a new checkpoint aren't mistaken for earlier ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch, f"{checkpoint_id}-{batch_id:08d}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.checkpoint_path(name)
    )
    if every is UNTIL_CAUGHT_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    return writer.foreachBatch(write_batch).start()


@dataclass(frozen=True)
class LoadRange:
    """The table loads processed by one micro-batch, from `after` (exclusive) to `through` (inclusive)."""

    table: Table
    after: int
    through: int

    def rows(self) -> DataFrame:
        return self.table.between(self.after, self.through)


def follow_tables(
    warehouse: Warehouse,
    name: str,
    table_names: Sequence[str],
    batch_handler: Callable[[Sequence[LoadRange], str], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a job that reads tables incrementally from their first load, passing each row to `batch_handler` once.

    New files only trigger a micro-batch. Its input is defined by load numbers, which survive compaction and expiry.
    These offsets are checkpointed before writing, alternating between two files, so retries are deterministic.
    """
    source_tables = [warehouse[table_name].create() for table_name in table_names]
    offsets_dir = (
        Location(warehouse.spark, warehouse.checkpoint_path(name)) / "positions"
    )

    def read_offsets(batch_id: int) -> list[int] | None:
        file = offsets_dir / str(batch_id % 2)
        text = file.read_text() if file.exists() else ""
        return json.loads(text).get(str(batch_id)) if text.endswith("}") else None

    def process_batch(_files: DataFrame, label: str) -> None:
        batch_id = int(label.rpartition("-")[2])
        start_offsets = (
            read_offsets(batch_id - 1)
            if batch_id
            else [INITIAL_LOAD_NUMBER] * len(source_tables)
        )
        if (end_offsets := read_offsets(batch_id)) is None:
            end_offsets = [table.last_number() for table in source_tables]
            (offsets_dir / str(batch_id % 2)).write_text(
                json.dumps({batch_id: end_offsets}), overwrite=True
            )
        if end_offsets != start_offsets:
            batch_handler(
                list(map(LoadRange, source_tables, start_offsets, end_offsets)), label
            )

    return start_job(
        warehouse,
        name,
        union_all(table.new_files() for table in source_tables),
        process_batch,
        every,
    )


def follow_sink(
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a job that passes each row of the consumer's sink to `batch_handler` once."""
    return follow_tables(
        warehouse,
        name,
        ["transactions_sink"],
        lambda load_ranges, label: batch_handler(load_ranges[0].rows(), label),
        every,
    )


def await_jobs(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
