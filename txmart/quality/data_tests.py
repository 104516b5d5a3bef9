"""Declarative not-null and uniqueness tests for the raw tables and models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txmart.functions import alias_columns, to_sql_literals
from txmart.functions.measures import tally
from txmart.operators.joins import apply_bloom_filter
from txmart.operators.projection import (
    with_columns_evaluated_once,
    group_by_with_empty_groups,
    union_all,
    with_columns,
)
from txmart.schemas import USER_ATTRIBUTES

TEST_KEY = ("model", "column_name", "test_name")


@dataclass(frozen=True)
class Expectation:
    """A table's constraints: each column in `keys` must be unique and non-null; `required` columns must be non-null."""

    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns under test."""
        return self.keys + self.required

    @property
    def tests(self) -> list[tuple[str, str]]:
        """A (column name, test name) pair for each test."""
        return [(name, "not_null") for name in self.columns] + [
            (name, "unique") for name in self.keys
        ]


EXPECTATIONS = {
    "raw_transactions_batch": Expectation(required=("tx_id",)),
    "raw_transactions_stream": Expectation(required=("tx_id",)),
    "raw_user_registrations": Expectation(required=("user_id",)),
    "stg_transactions_batch": Expectation(required=("tx_id",)),
    "stg_transactions_stream": Expectation(required=("tx_id",)),
    "stg_transactions_unified": Expectation(required=("tx_id",)),
    "stg_users": Expectation(
        keys=("user_id",), required=(*USER_ATTRIBUTES, "ingested_at")
    ),
    "int_transactions": Expectation(keys=("tx_id",)),
    "int_transactions_metrics": Expectation(required=("transaction_date",)),
    "dim_users_scd2": Expectation(keys=("user_key",)),
    "dim_users": Expectation(keys=("user_key", "user_id")),
    "dim_merchants": Expectation(keys=("merchant_key", "merchant_id")),
    "dim_categories": Expectation(keys=("category_key", "category_name")),
    "dim_currencies": Expectation(keys=("currency_key", "currency_code")),
    "dim_dates": Expectation(keys=("date_key", "full_date")),
    "fct_transactions": Expectation(keys=("tx_id",), required=("amount",)),
    "fct_daily_transactions": Expectation(required=("transaction_date",)),
    "fct_user_metrics": Expectation(required=("user_id", "month_start")),
}


def _select_values_to_test(
    df: DataFrame, expectation: Expectation, column_indexes: Mapping[str, int]
) -> DataFrame:
    """Unpivot all key values and the nulls in required columns, tagging each with its column index.

    For a table without keys, the scan skips files that contain no nulls.
    """
    if not expectation.keys:
        df = df.where(" OR ".join(f"{name} IS NULL" for name in expectation.columns))
    stack_args = ", ".join(
        f"{index}, {name in expectation.keys}, string({name})"
        for name, index in column_indexes.items()
    )
    values = df.selectExpr(
        f"stack({len(column_indexes)}, {stack_args}) AS (number, is_key, value)"
    )
    return values.where("is_key OR value IS NULL")


def _filter_failure_candidates(values: DataFrame) -> DataFrame:
    """Keep all nulls and per-column duplicates, plus a few Bloom filter false positives. Only hashes are shuffled."""
    hashed = with_columns_evaluated_once(values, cell="xxhash64(number, value)")
    hash_weights = hashed.groupBy("cell").agg(
        *alias_columns(weight="sum(if(value IS NULL, 2, 1))")
    )
    return apply_bloom_filter(
        hashed, hash_weights.where("weight > 1").select("cell")
    ).drop("cell")


def run_tests(
    tables: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = EXPECTATIONS,
) -> DataFrame:
    """Run all tests on the given tables in a single query and return one row per test.

    A not-null test counts one failure per null row, a uniqueness test one per duplicated value. A table with keys
    is scanned twice: first to find duplicate hashes, then to compare the underlying values exactly.
    """
    tested_models = [model for model in tables if model in expectations]
    model_columns = [
        (model, name) for model in tested_models for name in expectations[model].columns
    ]

    def select_test_values(model: str) -> DataFrame:
        column_indexes = {
            name: index
            for index, (model_name, name) in enumerate(model_columns)
            if model_name == model
        }
        return _select_values_to_test(
            tables[model], expectations[model], column_indexes
        )

    candidates = [
        select_test_values(model)
        for model in tested_models
        if not expectations[model].keys
    ]
    if keyed_values := [
        select_test_values(model) for model in tested_models if expectations[model].keys
    ]:
        candidates.append(_filter_failure_candidates(union_all(keyed_values)))
    value_counts = union_all(candidates).groupBy("number", "value").count()
    model_names, column_names = zip(*model_columns)
    failures = value_counts.where("value IS NULL OR count > 1").selectExpr(
        f"array({to_sql_literals(*model_names)})[number] AS model",
        f"array({to_sql_literals(*column_names)})[number] AS column_name",
        "if(value IS NULL, 'not_null', 'unique') AS test_name",
        "if(value IS NULL, count, 1) AS failures",
    )
    declared_tests = [
        (model, *test) for model in tested_models for test in expectations[model].tests
    ]
    results = group_by_with_empty_groups(failures, TEST_KEY, declared_tests).agg(
        *alias_columns(failures=tally("failures"))
    )
    return with_columns(results, passed="failures = 0")
