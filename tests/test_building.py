"""Test full and incremental builds on a warehouse that persists across runs."""

from hashlib import md5

import pytest

from tests.building import (
    Stop,
    at,
    compact_and_expire,
    inject_write_failure,
    make_df,
    make_transaction,
    make_user,
)
from tests.comparing import assert_same_rows, folders_read
from txmart.models import snapshots, units
from txmart.plans.nightly import (
    CORE_MODELS,
    NightlyBuild,
    summarise_models,
    select_models,
)
from txmart.quality import model_checks
from txmart.quality.monitor import compare_builds
from txmart.warehouse import Warehouse

FIRST, SECOND, THIRD = (at(f"2025-10-0{day} 02:00") for day in (1, 2, 3))
LATER = at("2025-08-01")


def append_rows(warehouse, table: str, *rows: dict) -> None:
    warehouse[table].append(
        make_df(warehouse.spark, warehouse[table].spec.schema, rows)
    )


def populate_warehouse(warehouse) -> Warehouse:
    append_rows(
        warehouse,
        "raw_transactions_batch",
        make_transaction("a", merchant="Stand-in"),
        make_transaction("b"),
    )
    append_rows(
        warehouse,
        "raw_transactions_stream",
        make_transaction("c"),
        make_transaction("c"),
    )
    append_rows(
        warehouse, "raw_user_registrations", make_user("ann", customer_tier="silver")
    )
    return warehouse


def append_corrections(warehouse) -> None:
    append_rows(
        warehouse,
        "raw_transactions_batch",
        make_transaction("a", "15.00", ingested_at=LATER),
    )
    append_rows(
        warehouse,
        "raw_transactions_stream",
        make_transaction("c", airflow_ingested_at=LATER),
    )
    append_rows(
        warehouse,
        "raw_user_registrations",
        make_user("ann", customer_tier="gold", ingested_at=LATER),
    )


def collect_batch_metrics(warehouse):
    metrics_df = warehouse.read("int_transactions_metrics").where(
        "source_system = 'batch_csv'"
    )
    return metrics_df.select("transaction_count", "total_amount").collect()


def test_model_selection_includes_upstream_dependencies():
    assert select_models(["dim_users"]) == [
        "int_users_snapshot",
        "dim_users_scd2",
        "dim_users",
    ]
    assert select_models(["dim_users"], with_inputs=False) == ["dim_users"]
    assert (
        select_models(["marts", "staging"])
        == select_models(["core"])
        == list(CORE_MODELS)
    )
    with pytest.raises(ValueError, match="dim_nothing"):
        select_models(["dim_nothing"])


def test_retry_completes_failed_build_and_rerun_is_idempotent(warehouse):
    with inject_write_failure("int_transactions_metrics"), pytest.raises(Stop):
        NightlyBuild(populate_warehouse(warehouse), FIRST).build()
    assert (
        warehouse["fct_transactions"].exists()
        and not warehouse["fct_daily_transactions"].exists()
    )

    retry_summary = summarise_models(NightlyBuild(warehouse, FIRST).build()).collect()
    assert {row.model: row.row_count for row in retry_summary}["int_transactions"] == 3
    assert_same_rows(
        summarise_models(NightlyBuild(warehouse, SECOND).build()), retry_summary
    )
    assert_same_rows(
        warehouse.read("int_transactions").select("built_at").distinct(), [(FIRST,)]
    )
    assert_same_rows(
        warehouse.read("fct_transactions").select("built_at").distinct(), [(SECOND,)]
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_correction_adds_row_that_fails_uniqueness_until_full_refresh(
    request, session, tmp_path
):
    warehouse = populate_warehouse(
        Warehouse(request.getfixturevalue(session), str(tmp_path))
    )
    NightlyBuild(warehouse, FIRST).build(["intermediate"])
    append_corrections(warehouse)

    results_df = NightlyBuild(warehouse, SECOND).run(
        ["fct_transactions", "int_transactions_metrics"]
    )
    failures_df = results_df.where("NOT passed").select("model", "test_name")
    assert_same_rows(
        failures_df, [("int_transactions", "unique"), ("fct_transactions", "unique")]
    )
    corrected_df = (
        warehouse.read("fct_transactions")
        .where("tx_id = 'a'")
        .select("amount", "merchant_key")
    )
    assert_same_rows(corrected_df, [(10, None), (15, md5(b"Corner Store").hexdigest())])
    versions_df = warehouse.read("dim_users_scd2").select(
        "customer_tier", "effective_date", "end_date"
    )
    assert_same_rows(versions_df, [("silver", FIRST, SECOND), ("gold", SECOND, None)])
    assert collect_batch_metrics(warehouse) == [(2, 20)]

    NightlyBuild(warehouse, THIRD, full_refresh=True).build(
        ["int_transactions_metrics"]
    )
    assert warehouse.read("int_transactions").count() == 3 and collect_batch_metrics(
        warehouse
    ) == [(2, 25)]


def test_snapshot_applies_once_per_run_time_and_rejects_earlier_runs(warehouse):
    def run_snapshot(run_time) -> None:
        snapshots.snapshot_users(
            warehouse, warehouse.read("raw_user_registrations"), run_time
        )

    append_rows(
        warehouse,
        "raw_user_registrations",
        make_user("ann"),
        make_user("ann"),
        make_user(None),
    )
    run_snapshot(SECOND)
    append_corrections(warehouse)
    run_snapshot(SECOND)
    assert warehouse.read("int_users_snapshot").count() == 1
    assert_same_rows(
        warehouse.read("user_key_issues").drop("built_at"),
        [("ann", 2, "repeated"), (None, 1, "null")],
    )
    with pytest.raises(ValueError, match="later"):
        run_snapshot(FIRST)


def test_metrics_refresh_includes_late_arriving_rows_skipped_by_incremental_build(
    warehouse,
):
    NightlyBuild(populate_warehouse(warehouse), FIRST).build(
        ["int_transactions_metrics"]
    )
    append_rows(warehouse, "raw_transactions_batch", make_transaction("late"))
    NightlyBuild(warehouse, SECOND).build(["int_transactions_metrics"])
    assert collect_batch_metrics(warehouse) == [(2, 20)]
    NightlyBuild(warehouse, THIRD, refresh_metrics=True).build(
        ["int_transactions_metrics"]
    )
    assert collect_batch_metrics(warehouse) == [(3, 30)]


def test_incremental_build_stages_only_new_loads_after_compaction(warehouse):
    NightlyBuild(populate_warehouse(warehouse), FIRST).build(["int_transactions"])
    append_corrections(warehouse)
    NightlyBuild(warehouse, SECOND).build(["int_transactions"])
    for name in (
        "raw_transactions_batch",
        "raw_transactions_stream",
        "current_transactions",
        "int_transactions",
    ):
        compact_and_expire(warehouse[name])
    append_rows(warehouse, "raw_transactions_batch", make_transaction("d"))
    with folders_read() as folders:
        models = NightlyBuild(warehouse, THIRD).build(["int_transactions"])
    assert [folder for folder in folders if "/raw/" in folder] == [
        warehouse["raw_transactions_batch"].loads()[-1].path
    ]
    assert_same_rows(
        models["stg_transactions_unified"], warehouse.read("stg_transactions_unified")
    )
    assert_same_rows(models["int_transactions"].select("tx_id"), zip("aabcd"))


def test_correction_reassigns_aggregate_group_and_business_unit(warehouse):
    def build_and_publish(run_time) -> None:
        models = NightlyBuild(warehouse, run_time).build(
            ["user_spend", "dim_merchants", "dim_users"]
        )
        input_dfs = (
            models[name]
            for name in ("stg_transactions_unified", "dim_merchants", "dim_users")
        )
        units.publish_units(warehouse, units.build_unit_transactions(*input_dfs))

    append_rows(
        populate_warehouse(warehouse),
        "raw_transactions_batch",
        make_transaction("moved", "7.00", category="travel"),
    )
    build_and_publish(FIRST)
    append_rows(
        warehouse,
        "raw_transactions_batch",
        make_transaction("moved", "7.00", category="health", ingested_at=LATER),
    )
    append_rows(
        warehouse,
        "raw_transactions_batch",
        make_transaction("b", source_file="again.csv", ingested_at=LATER),
    )
    build_and_publish(SECOND)
    spend_df = warehouse.read("user_spend").select(
        "category", "transaction_count", "total_amount", "built_at"
    )
    assert_same_rows(
        spend_df,
        [
            ("groceries", 2, 20, FIRST),
            ("groceries", 1, 10, FIRST),
            ("health", 1, 7, SECOND),
        ],
    )
    with folders_read() as folders:
        assert_same_rows(
            units.read_units(warehouse, ["marketing", "hr"]).select("business_unit"),
            [("hr",)],
        )
    assert len(folders) == 2


def test_orphaned_foreign_key_fails_referential_integrity_check(warehouse):
    star_tables = NightlyBuild(populate_warehouse(warehouse), FIRST).build(
        model_checks.STAR_TABLES
    )
    fact_df = star_tables["fct_transactions"]
    corrupt_df = fact_df.selectExpr(
        "* EXCEPT (merchant_key)",
        "if(tx_id = 'a', 'gone', merchant_key) AS merchant_key",
    )
    failures_df = model_checks.find_orphaned_keys(
        star_tables | {"fct_transactions": corrupt_df}
    ).where("NOT passed")
    assert_same_rows(
        failures_df, [("fct_transactions", "merchant_key", 3, 0, 1, 1, False)]
    )
    assert (
        model_checks.find_orphaned_keys(
            star_tables | {"fct_transactions": fact_df.where("tx_id > 'a'")}
        )
        .where("NOT passed")
        .count()
        == 5
    )


def test_newly_failing_data_test_alerts_once_across_reruns(warehouse):
    NightlyBuild(populate_warehouse(warehouse), FIRST).run(["int_transactions"])
    append_corrections(warehouse)
    for _ in range(2):
        NightlyBuild(warehouse, SECOND).run(["int_transactions"])
    expected_alert = (
        SECOND,
        "int_transactions",
        "tx_id",
        "unique",
        4,
        1,
        0.25,
        0,
        0.0,
        "broken",
        True,
    )
    assert_same_rows(warehouse.read("test_alerts"), [expected_alert])


def test_trends_use_exact_failure_rate_and_alerts_use_threshold(spark):
    builds = [
        (0, 0, "first", False),
        (1000, 1, "broken", True),
        (3000, 3, "steady", False),
        (2999, 3, "worse", False),
        (1000, 5, "worse", True),
        (1001, 5, "better", False),
        (0, 0, "mended", False),
        (10, 0, "steady", False),
    ]
    schema = "built_at int, model string, column_name string, test_name string, row_count long, failures long"
    history_df = make_df(
        spark,
        schema,
        [(day, "m", "c", "unique", *build[:2]) for day, build in enumerate(builds)],
    )
    assert_same_rows(
        compare_builds(history_df).select("row_count", "failures", "trend", "alert"),
        builds,
    )


def test_views_are_isolated_between_warehouses_in_same_session(
    spark, warehouse, tmp_path
):
    empty_warehouse = Warehouse(spark, str(tmp_path / "other"))
    query = "SELECT count(*) FROM staging_stg_transactions_batch"
    empty_warehouse.create_inputs()
    with pytest.raises(FileNotFoundError, match="isn't published"):
        empty_warehouse.read("stg_users")
    for target_warehouse in (populate_warehouse(warehouse), empty_warehouse):
        target_warehouse.publish_views(FIRST)
    populated_count_df = warehouse.sql(query)
    empty_count_df = empty_warehouse.sql(query)
    assert (populated_count_df.first()[0], empty_count_df.first()[0]) == (2, 0)
