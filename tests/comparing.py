"""Helpers for comparing job output with expected rows or reference SQL, and for inspecting query plans."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row

from txmart import definitions
from txmart.schemas import INPUT_TABLES
from txmart.sources.dataset import table_path

SQL_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query against a dataset in DuckDB and return its schema and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return [
            (name, str(dtype).lower())
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def get_reference_rows(
    data_dir: str, name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Return the rows of a reference query on a dataset, with an optional projection and filter."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({definitions.build_sql(name)}) WHERE {where}"
    )[1]


def get_reference_transactions(data_dir: str, *non_null_columns: str) -> list[Row]:
    """Return the reference query's staged transactions that have a value in all of `non_null_columns`."""
    columns, rows = run_sql(data_dir, definitions.build_sql("stg_transactions_unified"))
    transactions = [Row(**dict(zip(dict(columns), row))) for row in rows]
    return [
        row
        for row in transactions
        if all(row[name] is not None for name in non_null_columns)
    ]


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a rounding tolerance."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"\nfound    {row}\nexpected {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_reference(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the column names, types and rows match those of the reference query."""
    expected_schema, expected_rows = run_sql(data_dir, definitions.build_sql(name))
    found_schema = [
        (column, SQL_TYPES.get(dtype, dtype)) for column, dtype in df.dtypes
    ]
    assert (
        found_schema == expected_schema
    ), f"\nfound    {found_schema}\nexpected {expected_schema}"
    assert_same_rows(df, expected_rows)


def get_physical_plan(df: DataFrame, as_run: bool = False) -> str:
    """Return the initial physical plan or, with `as_run`, the final plan of an already collected DataFrame."""
    with redirect_stdout(StringIO()) as output:
        (df if as_run else df.select("*")).explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def folders_read() -> Iterator[list[str]]:
    """Capture the paths of all Parquet reads within the context, including those in micro-batches."""
    captured_paths = []
    original_read = DataFrameReader.parquet

    def capture_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        captured_paths.extend(paths)
        return original_read(reader, *paths)

    with patch.object(DataFrameReader, "parquet", capture_read):
        yield captured_paths


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plans of all Parquet writes within the context, including those in micro-batches."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield captured_plans
