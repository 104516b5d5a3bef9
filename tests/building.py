"""Helpers for building test input. All people, merchants and payments in the tests are synthetic."""

import json
import shutil
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txmart import schemas
from txmart.files import Location
from txmart.models.staging import stage_transactions
from txmart.session import create_local_df
from txmart.warehouse import Table

at = datetime.fromisoformat

TRANSACTION_HEADER = "tx_id,user_id,amount,currency,merchant,category,timestamp"
USER_HEADER = ",".join(schemas.USER_COLUMNS)


def make_transaction(tx_id: str | None, amount: str | None = "10.00", **values) -> dict:
    """Build a transaction row that covers the columns of every transaction table."""
    defaults = {
        "user_id": "ann",
        "currency": "USD",
        "merchant": "Corner Store",
        "category": "groceries",
        "tx_timestamp": at("2025-06-01 12:00"),
        "source_file": "transactions_2025_06.csv",
        "ingested_at": at("2025-07-01"),
        "airflow_ingested_at": at("2025-07-01 00:15"),
    }
    return (
        {"tx_id": tx_id, "amount": None if amount is None else Decimal(amount)}
        | defaults
        | values
    )


def make_user(user_id: str | None, **values) -> dict:
    """Build a raw user row; unspecified columns other than `ingested_at` are null."""
    return {"user_id": user_id, "ingested_at": at("2024-01-01")} | values


def payload(tx_id, **values) -> str:
    """Build the JSON payload of a message."""
    defaults = {
        "user_id": "ann",
        "amount": 10,
        "currency": "USD",
        "merchant": "Corner Store",
        "category": "groceries",
    }
    return json.dumps({"tx_id": tx_id} | defaults | values, default=datetime.isoformat)


def message(
    offset: int,
    text: str | None,
    received_at: datetime = at("2025-09-01 12:00"),
    partition: int = 0,
) -> dict:
    """Build a message log row."""
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "received_at": received_at,
        "payload": text,
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, ignoring keys that are not in the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = [
        [row.get(name) for name in schema.names] if isinstance(row, Mapping) else row
        for row in rows
    ]
    return create_local_df(spark, row_values, schema)


def make_staged_df(
    spark: SparkSession, batch: Sequence[Mapping] = (), stream: Sequence[Mapping] = ()
) -> DataFrame:
    """Stage raw batch and stream rows as unified transactions."""
    return stage_transactions(
        make_df(spark, schemas.RAW_BATCH, batch),
        make_df(spark, schemas.RAW_STREAM, stream),
    )


def write_parquet(path: Path, schema: StructType, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_dataset(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a dataset and return its path; omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def compact_and_expire(table: Table) -> None:
    """Compact a table created by the test and delete its superseded directories, simulating a retention policy."""
    table.compact()
    for path in table.superseded_paths():
        shutil.rmtree(path)


class Stop(Exception):
    """Raised by tests to simulate a failure."""


def inject_write_failure(table_name: str) -> AbstractContextManager:
    """Return a context manager that fails writes to the table at the final rename, after all files are written."""
    original_rename = Location.rename_to

    def rename_or_fail(source: Location, target: Location) -> None:
        if f"/{table_name}/load=" in target.path:
            raise Stop
        original_rename(source, target)

    return patch.object(Location, "rename_to", rename_or_fail)
