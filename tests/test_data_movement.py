"""Tests that jobs avoid shuffling most transactions without changing their results."""

from hashlib import md5
from pathlib import Path

import pytest

from tests.building import at, compact_and_expire, make_df, make_transaction, make_user
from tests.comparing import assert_same_rows, get_physical_plan, plans_written
from txmart import schemas
from txmart.models import dimensions, facts
from txmart.models.staging import stage_transactions
from txmart.plans.nightly import NightlyBuild
from txmart.quality.data_tests import Expectation, run_tests
from txmart.scratch import materialize
from txmart.streaming.running import UNTIL_CAUGHT_UP
from txmart.streaming.users import update_user_metrics
from txmart.warehouse import Warehouse
from txmart.warehouse.table import INSERTED, MONTH, REMOVED

FIRST, SECOND, THIRD = (at(f"2025-10-0{day} 02:00") for day in (1, 2, 3))


@pytest.fixture
def large(as_if_large, tmp_path) -> Warehouse:
    return Warehouse(as_if_large, str(tmp_path))


def raw(spark, batch_rows, stream_rows=()):
    return make_df(spark, schemas.RAW_BATCH, batch_rows), make_df(
        spark, schemas.RAW_STREAM, stream_rows
    )


def run(warehouse, step, run_time, *batch_rows: dict) -> None:
    batch_df, stream_df = raw(warehouse.spark, batch_rows)
    step(warehouse, materialize(batch_df), stream_df, run_time)


def get_plan_above_scan(plan: str) -> str:
    """Return the part of a physical plan above its first file scan."""
    operators, scan, _ = plan.partition("FileScan")
    assert scan
    return operators


def test_upsert_reinserts_deleted_key_before_and_after_compaction(large):
    table = large["current_transactions"]
    schema = "tx_id string, source_system string, value int"

    def upsert(*rows) -> None:
        table.upsert(
            make_df(
                large.spark, f"{schema}, {INSERTED} boolean, {REMOVED} boolean", rows
            )
        )

    upsert(("kept", "s", 1, True, None), ("back", "s", 1, True, None))
    for value in (2, 3):
        upsert(("back", "s", None, False, True))
        upsert(("back", "s", value, True, None))
        assert_same_rows(table.read(), [("kept", "s", 1), ("back", "s", value)])
        compact_and_expire(table)


def test_month_partitioned_table_shuffles_on_compaction_but_not_append(large):
    table = large["int_transactions"]
    transactions = [make_transaction("a"), make_transaction("b", tx_timestamp=None)]
    df = materialize(make_df(large.spark, schemas.TRANSACTION, transactions))
    with plans_written() as plans:
        table.append(df)
        table.append(df)
        table.compact()
    assert ["Exchange" in plan for plan in plans] == [False, False, True]
    assert_same_rows(table.read().select("tx_id", MONTH), 2 * [("a", 202506), ("b", 0)])


def test_hash_column_is_compressed_on_disk(warehouse):
    load = warehouse["built_ahead"].append(
        warehouse.spark.range(20000).selectExpr("md5(string(id)) AS tx_id")
    )
    files = Path(load.path.removeprefix("file:")).glob("*.parquet")
    assert 16 < sum(file.stat().st_size for file in files) / 20000 < 22


def test_uniqueness_check_shuffles_only_keys_with_duplicate_hashes(as_if_large):
    rows = [("once", "x"), ("twice", "x"), ("twice", None), ("Twice", None), (None, "")]
    df = materialize(make_df(as_if_large, "id string, name string", rows))
    results_df = run_tests(
        {"table": df}, {"table": Expectation(keys=("id",), required=("name",))}
    )
    failures_df = results_df.select("column_name", "test_name", "failures")
    assert_same_rows(
        failures_df,
        [("id", "not_null", 1), ("id", "unique", 1), ("name", "not_null", 2)],
    )
    assert (
        "LeftSemi"
        in get_plan_above_scan(get_physical_plan(results_df)).rpartition("Exchange")[2]
    )


def test_user_metrics_fact_shuffles_transactions_once_except_for_skewed_users(
    as_if_large,
):
    columns = (
        "if(id < 1500, 'busy', nullif(string(id % 101), '0')) AS user_id",
        "if(id % 11 = 0, NULL, make_timestamp_ntz(2025, int(1 + id % 2), 5, 0, 0, 0)) AS tx_timestamp",
        "cast(nullif(id % 13, 0) AS decimal(18, 2)) AS amount",
        "nullif(string(id % 3), '0') AS category",
        "nullif(string(id % 5), '0') AS merchant",
    )
    transactions_df = materialize(as_if_large.range(3000).selectExpr(*columns))
    users_df = dimensions.build_user_dimension(
        make_df(as_if_large, "user_id string", [("busy",), ("1",)])
    )
    fact_df = facts.build_user_metrics_fact(transactions_df, users_df)
    assert_same_rows(
        fact_df,
        facts.with_user_key(facts.aggregate_user_months(transactions_df), users_df),
    )
    assert "Expand" in get_physical_plan(
        fact_df
    ) and "Expand" not in get_plan_above_scan(get_physical_plan(fact_df))


def test_transaction_fact_shuffles_only_rows_of_unregistered_users(as_if_large):
    rows = [
        make_transaction("known"),
        make_transaction("unknown", user_id="Ann"),
        make_transaction("nobody", user_id=None),
    ]
    transactions_df = materialize(stage_transactions(*raw(as_if_large, rows)))
    users_df = dimensions.build_user_dimension(
        make_df(as_if_large, "user_id string", [("ann",)])
    )
    fact_df = facts.build_transaction_fact(
        transactions_df, users_df, dimensions.build_date_dimension(as_if_large)
    )
    expected = [("known", md5(b"ann").hexdigest()), ("unknown", None), ("nobody", None)]
    assert_same_rows(fact_df.select("tx_id", "user_key"), expected)
    assert "Exchange" not in get_plan_above_scan(get_physical_plan(fact_df))


def test_streaming_user_metrics_update_shuffles_values_once(warehouse):
    rows_by_table = {
        "raw_transactions_batch": [make_transaction("built")],
        "raw_transactions_stream": [],
        "raw_user_registrations": [make_user("ann")],
        "transactions_sink": [make_transaction("streamed", merchant="Kiosk")],
    }
    for name, rows in rows_by_table.items():
        warehouse[name].append(
            make_df(warehouse.spark, warehouse[name].spec.schema, rows)
        )
    NightlyBuild(warehouse, FIRST).build(["fct_user_metrics"])
    with plans_written() as plans:
        update_user_metrics(warehouse, UNTIL_CAUGHT_UP).awaitTermination()
    fact_df = warehouse.read("fct_user_metrics")
    assert_same_rows(
        fact_df.select("transaction_count", "unique_categories", "unique_merchants"),
        [(2, 1, 2)],
    )
    assert [
        get_plan_above_scan(plan).count("Exchange")
        for plan in plans
        if "stack(" in plan
    ] == [1]
