"""Readers for datasets: directories with one `<table>.parquet` for each of `schemas.INPUT_TABLES` that a job reads.

A dataset is a read-only, point-in-time snapshot of the system. Every function in this package that takes
`(spark, data_dir)` runs one job on a dataset; any writes go to a sandbox warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txmart.files import literal_path
from txmart.schemas import INPUT_TABLES, RAW_TABLES, RAW_TRANSACTION_TABLES

# Fixed run timestamps that make dataset jobs reproducible:
# the ingest run and the nightly build after the snapshot, plus two earlier builds.
INGEST_TIME = datetime(2025, 10, 1, 0, 15)
BUILD_TIME = datetime(2025, 10, 1, 2, 0)
BUILD_TIMES = (datetime(2024, 12, 15, 2, 0), datetime(2025, 4, 15, 2, 0), BUILD_TIME)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        literal_path(table_path(data_dir, table_name))
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a static dataset table as a stream. The glob pattern allows the path to be a file or a directory."""
    return spark.readStream.schema(INPUT_TABLES[table_name]).parquet(
        table_path(literal_path(data_dir), f"{{{table_name}}}")
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read a dataset's three raw tables, keyed by table name."""
    return {
        table_name: read_table(spark, data_dir, table_name) for table_name in RAW_TABLES
    }


def read_raw_transactions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw batch and streaming transaction tables."""
    return [
        read_table(spark, data_dir, table_name) for table_name in RAW_TRANSACTION_TABLES
    ]
