"""The ingest job, run every 15 minutes: load the streaming sink and the landed files into the raw tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from txmart.functions import alias_columns
from txmart.functions.measures import tally
from txmart.ingest.loader import load_folder
from txmart.ingest.records import CSV_FILES, FileKind, load_summary
from txmart.ingest.sink_copy import copy_sink
from txmart.operators.projection import union_all
from txmart.schemas import LONG, RAW_TABLES, TEXT, make_schema
from txmart.session import run_in_parallel, create_local_df
from txmart.sources.landing import list_files
from txmart.warehouse import Warehouse

_INGEST_METRICS = (
    "total_files",
    "successful_files",
    "failed_files",
    "skipped_files",
    "rows_before",
    "rows_read",
    "rows_loaded",
    "rows_rejected",
    "rows_after",
)


def check_inputs(
    warehouse: Warehouse, landing_dir: str, file_kinds: Sequence[FileKind] = CSV_FILES
) -> None:
    """Check that the sink, the raw tables and at least one file to load exist, or raise listing all missing inputs."""
    missing = [
        name
        for name in ("transactions_sink", *RAW_TABLES)
        if not warehouse[name].exists()
    ]
    if not any(
        kind.takes(file.name)
        for file in list_files(warehouse.spark, landing_dir)
        for kind in file_kinds
    ):
        missing.append(f"files to load in {landing_dir}")
    if missing:
        raise FileNotFoundError(f"nothing was loaded; missing: {', '.join(missing)}")


def _count_raw_rows(warehouse: Warehouse, count_column: str) -> list[DataFrame]:
    """Return each raw table's row count. Reads are pinned to the current loads, even if evaluated later."""
    tables = {name: warehouse.read(name) for name in RAW_TABLES}
    return [
        df.selectExpr(f"'{name}' AS target_table", f"count(*) AS {count_column}")
        for name, df in tables.items()
    ]


def run_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    incremental: bool = False,
    file_kinds: Sequence[FileKind] = CSV_FILES,
) -> DataFrame:
    """Check the inputs, then copy the sink and load the files. Return one row of metrics per raw table.

    The loads run in parallel, and each runs to completion even if another fails. Per-file results are
    recorded in `file_loads`. With `incremental`, sink rows that were already copied are skipped.
    """
    check_inputs(warehouse, landing_dir, file_kinds)
    counts_before = _count_raw_rows(warehouse, "rows_before")
    load_tasks = [
        partial(load_folder, warehouse, landing_dir, run_time, kind)
        for kind in file_kinds
    ]
    copy_result, *load_reports = run_in_parallel(
        warehouse.spark,
        [partial(copy_sink, warehouse, run_time, incremental), *load_tasks],
    )

    sink_metrics = create_local_df(
        warehouse.spark,
        [
            (
                "raw_transactions_stream",
                copy_result.rows_extracted,
                copy_result.rows_inserted,
            )
        ],
        make_schema(target_table=TEXT, rows_read=LONG, rows_loaded=LONG),
    )
    file_metrics = load_summary(
        union_all(load_reports), "target_table"
    ).withColumnRenamed("rows_processed", "rows_read")
    metric_dfs = [
        sink_metrics,
        file_metrics,
        *counts_before,
        *_count_raw_rows(warehouse, "rows_after"),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy("target_table").agg(
        *alias_columns(**{name: tally(name) for name in _INGEST_METRICS})
    )
