"""Ingest transaction files as they arrive in the landing folder."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql.streaming import StreamingQuery

from txmart.ingest.loader import load_folder
from txmart.ingest.records import TRANSACTION_FILES
from txmart.session import utc_now
from txmart.streaming.running import start_job
from txmart.warehouse import Warehouse


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    every: timedelta | None = timedelta(seconds=10),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Poll a folder and load new transaction files, skipping file names already in the raw table.

    Spark's file source processes each path only once, so it would miss corrected re-uploads and files that were
    initially unreadable. The stream is therefore only a timer: each trigger compares the folder with `file_loads`.
    """
    file_kind = replace(TRANSACTION_FILES, once_per_name=True)
    trigger_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_job(
        warehouse,
        "landed_files",
        trigger_stream,
        lambda *_: load_folder(warehouse, folder, clock(), file_kind),
        every,
    )
