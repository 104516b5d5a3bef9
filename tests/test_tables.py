"""Test that table writes are atomic and scratch data stays in the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.building import at, compact_and_expire, make_df, make_transaction
from tests.comparing import assert_same_rows, get_physical_plan
from txmart import schemas
from txmart.files import Location
from txmart.scratch import materialize, get_checkpoint_dir, workspace
from txmart.session import run_in_parallel
from txmart.warehouse.table import MONTH, REMOVED, Table, TableSpec

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def make_table(spark, tmp_path):
    return lambda **spec: Table(
        Location(spark, str(tmp_path / "a [table]*")), TableSpec(**spec)
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, make_table, write):
    table = make_table()
    table.append(spark.range(3))
    last_task_failure_df = spark.range(100, numPartitions=20).where(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(PySparkException):
        write(table, last_task_failure_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_labeled_append_is_idempotent_across_compaction(spark, make_table):
    table = make_table()
    for label in ("first", "first", "second"):
        table.append(spark.range(2), label)
    table.compact()
    table.append(spark.range(2), "second")
    assert table.read().count() == 4
    assert len(table.loads()) == 1 and len(table.superseded_paths()) == 2


def test_reader_keeps_snapshot_when_table_is_replaced(spark, make_table):
    table = make_table()
    snapshot_df = table.replace(spark.range(3))
    table.replace(snapshot_df.where("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_rewrite_preserves_concurrent_append(spark, make_table):
    table = make_table()
    table.append(spark.range(3))

    def filter_with_concurrent_append(df):
        table.append(spark.range(10, 11))
        return df.where("id = 0")

    table.rewrite(filter_with_concurrent_append)
    assert_same_rows(table.read(), [(0,), (10,)])


@pytest.mark.parametrize("bucketed", [False, True])
def test_upsert_updates_and_deletes_by_key(spark, tmp_path, bucketed):
    table = Table(
        Location(spark, str(tmp_path / "a table")),
        TableSpec(key=("key",), bucketed=bucketed),
    )
    table.upsert(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [("kept", 1), ("changed", 1), ("removed", 1), (None, 1)],
        )
    )
    table.upsert(
        make_df(
            spark,
            f"{KEY_VALUE_SCHEMA}, {REMOVED} boolean",
            [("changed", 2, False), ("removed", None, True)],
        )
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("changed", 3), (None, 3), ("new", 3)])
    )
    expected = [("kept", 1), ("changed", 3), (None, 3), ("new", 3)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)


def test_large_table_is_semi_joined_on_keys_before_merging_loads(as_if_large, tmp_path):
    def make_key_value_df(num_rows: int, value: int):
        return as_if_large.range(num_rows).selectExpr(
            "md5(string(id)) AS key", f"{value} AS value"
        )

    table = Table(Location(as_if_large, str(tmp_path)), TableSpec(key=("key",)))
    for value, num_rows in enumerate([30000, 20000, 2]):
        table.upsert(make_key_value_df(num_rows, value))
    keys_df = make_key_value_df(3, 0).select("key")
    matched_df = table.read_for(keys_df)
    assert_same_rows(
        matched_df.join(keys_df, "key").select("value"), [(2,), (2,), (1,)]
    )
    plans_above_scans = get_physical_plan(matched_df).split("FileScan")[:-1]
    assert plans_above_scans and all(
        "LeftSemi" in plan.rpartition("Exchange")[2] for plan in plans_above_scans
    )


def test_bucketed_base_data_is_not_shuffled(as_if_large, tmp_path):
    table = Table(
        Location(as_if_large, str(tmp_path)), TableSpec(key=("id",), bucketed=True)
    )
    for value in range(2):
        table.upsert(
            as_if_large.range(1000 - value).selectExpr("id", f"{value} AS value")
        )
    for df in (table.read(), table.read_for(as_if_large.range(990, 2000))):
        plan_above_scan = get_physical_plan(df).partition("Bucketed: true")[0]
        assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
        assert_same_rows(df.where("id > 997"), [(998, 1), (999, 0)])


def test_load_numbers_metadata_and_last_label_survive_compaction_and_expiry(
    spark, make_table
):
    table = make_table()
    for load_number in range(1, 5):
        table.append(
            spark.range(load_number, load_number + 1),
            f"label-{load_number}",
            **{f"note-{load_number % 2}": load_number},
        )
        compact_and_expire(table)
    table.append(spark.range(9), "label-4")
    assert_same_rows(table.between(1, 3), [(2,), (3,)])
    assert table.read().count() == 4 and table.notes() == {
        "note-0": 4,
        "note-1": 3,
        "origin": None,
    }
    table.replace(spark.range(1))
    assert list(table.notes()) == ["origin"] and table.notes()["origin"]


def test_month_filter_prunes_partitions(spark, make_table):
    timestamps = [at("2025-06-30 23:59:59"), at("2025-07-01"), at("1970-01-01"), None]
    df = make_df(
        spark,
        schemas.TRANSACTION,
        [make_transaction("t", tx_timestamp=ts) for ts in timestamps],
    )
    stored_df = make_table(by_month=True).replace(df)
    assert_same_rows(
        stored_df.select("tx_timestamp", MONTH), zip(timestamps, [202506, 202507, 0, 0])
    )
    assert (
        "= 202506)]"
        in get_physical_plan(stored_df.where(f"{MONTH} = 202506")).partition(
            "PartitionFilters"
        )[2]
    )


def test_append_rejects_mismatched_column_types(spark, warehouse):
    df = make_df(spark, schemas.RAW_BATCH, [make_transaction("t")])
    with pytest.raises(ValueError, match="amount"):
        warehouse["raw_transactions_batch"].append(
            df.withColumn("amount", df.amount.cast("double"))
        )


def test_missing_table_is_not_treated_as_empty(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw_transactions_batch")
    warehouse.create_inputs()
    assert warehouse.read("raw_transactions_batch").schema == schemas.RAW_BATCH


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_workspace_cleanup_removes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with workspace(spark) as scratch:
        assert scratch.store(materialized_df).count() == 3
    assert not scratch.exists() and materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_parallel_steps_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
