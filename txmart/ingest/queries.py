"""Entry points that run each ingestion job on a dataset."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txmart.ingest import sink_copy
from txmart.operators.ordered import assign_ordered_slices, with_running_totals
from txmart.scratch import ScratchDirectory
from txmart.session import run_in_parallel
from txmart.sources.dataset import INGEST_TIME, read_table
from txmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def _restore_line_numbers(df: DataFrame, line_col: str, data_dir: str) -> DataFrame:
    """Replace the loader's consecutive, 1-based line numbers with the dataset's original ones, which can have gaps."""
    lines_df = read_table(df.sparkSession, data_dir, "landing_lines").selectExpr(
        "file_name", "line_no", "1 AS place"
    )
    numbered_df = with_running_totals(
        assign_ordered_slices(lines_df, ["file_name"], ["line_no"]),
        ["file_name"],
        ["line_no"],
        ["place"],
    )
    mapping_df = numbered_df.selectExpr(
        "file_name", f"running_place AS {line_col}", "line_no AS captured"
    )
    return (
        df.join(mapping_df, ["file_name", line_col], "left")
        .drop(line_col)
        .withColumnRenamed("captured", line_col)
    )


def copy_sink_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a full copy of the sink to the raw stream table and return that table."""
    warehouse = Warehouse.sandbox(
        spark, data_dir, "transactions_sink", "raw_transactions_stream"
    )
    sink_copy.copy_sink(warehouse, INGEST_TIME)
    return warehouse.read("raw_transactions_stream")


def copy_sink_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the sink rows missing from the raw stream table and return the appended rows."""
    warehouse = Warehouse.sandbox(
        spark, data_dir, "transactions_sink", "raw_transactions_stream"
    )
    existing_df = warehouse.read("raw_transactions_stream")
    return sink_copy.with_seen_before(
        sink_copy.copy_sink(warehouse, INGEST_TIME, only_new=True).rows, existing_df
    )


def compact_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stream table after deduplicating repeated copies of each sink row."""
    return sink_copy.compact_stream_copies(
        Warehouse.sandbox(spark, data_dir, "raw_transactions_stream")
    )
