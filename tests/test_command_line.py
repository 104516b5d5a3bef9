"""End-to-end tests that initialize, load, build and query a warehouse through the CLI."""

from uuid import uuid4

import pytest

from tests.building import message, payload, write_parquet
from tests.comparing import assert_matches_reference, assert_same_rows
from txmart import cli, schemas
from txmart.commands import SINK_MONITORS, TOPIC_MONITORS
from txmart.plans import analyses
from txmart.sources.dataset import BUILD_TIME, INGEST_TIME, table_path
from txmart.warehouse.catalog import INPUTS, TABLES


class Shell:
    """Runs CLI commands against a single warehouse."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def run(self, *args) -> int:
        argv = map(str, [*args, "--warehouse", self.folder / "warehouse"])
        return cli.run(self.spark, cli.make_parser().parse_args(list(argv)))

    def rows(self, *args):
        output_dir = self.folder / uuid4().hex
        assert self.run(*args, "--output", output_dir) == 0
        return self.spark.read.parquet(str(output_dir))

    def seed(self, data_dir: str) -> "Shell":
        for table in INPUTS:
            self.run("seed", table, table_path(data_dir, table))
        return self


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Shell:
    shell = Shell(spark, tmp_path_factory.mktemp("built")).seed(awkward_dir)
    assert shell.rows("build", "all").count() == 54
    return shell


def test_data_tests_run_standalone_and_strict_checks_set_exit_code(built, awkward_dir):
    assert_matches_reference(
        built.rows("test").drop("built_at"), awkward_dir, "model_data_tests"
    )
    assert built.run("check", "completeness", "--strict") == 1
    assert built.run("check", "error_rate", "--strict") == 0


def test_sql_command_queries_views_and_tables_across_layers(built, awkward_dir):
    unified_df = built.rows("sql", "SELECT * FROM staging_stg_transactions_unified")
    assert_matches_reference(unified_df, awkward_dir, "stg_transactions_unified")
    star_join = "marts_fct_transactions JOIN marts_dim_currencies USING (currency_key)"
    totals_df = built.rows(
        "sql",
        f"SELECT currency_code, sum(amount) AS amount FROM {star_join} GROUP BY ALL",
    )
    assert_same_rows(
        totals_df,
        unified_df.where("currency IS NOT NULL").groupBy("currency").sum("amount"),
    )


def test_consumed_messages_populate_all_live_tables(spark, tmp_path):
    shell = Shell(spark, tmp_path)
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    payloads = [payload(str(i), timestamp="2025-09-01T11:59:00Z") for i in range(4)] + [
        payload("undated")
    ]
    write_parquet(
        topic_dir / "0.parquet",
        schemas.MESSAGE,
        [message(offset, text) for offset, text in enumerate(payloads)],
    )

    shell.run("init")
    shell.run("build", "fct_user_metrics", "spending_profiles")
    shell.run("consume", "--log-folder", topic_dir)
    shell.run("monitor", *SINK_MONITORS, *TOPIC_MONITORS, "--log-folder", topic_dir)
    live_tables = [
        f"live_{name}"
        for name, spec in TABLES.items()
        if spec.layer == "live" and name != "spending_profiles"
    ]
    counts_sql = " UNION ALL ".join(
        f"SELECT count(*) AS found FROM {table}"
        for table in [*live_tables, "marts_fct_user_metrics"]
    )
    assert shell.rows("sql", counts_sql).where("found = 0").isEmpty()


def test_seed_conforms_external_schema_and_is_idempotent(spark, tmp_path):
    shell = Shell(spark, tmp_path)
    export_dir = tmp_path / "export"
    string_columns = [
        f"'x' AS {name}"
        for name in ("TX_ID", "USER_ID", "CURRENCY", "MERCHANT", "CATEGORY", "NOTE")
    ]
    timestamp_columns = [
        f"TIMESTAMP '{INGEST_TIME}' AS {name}" for name in ("TIMESTAMP", "INGESTED_AT")
    ]
    spark.range(1).selectExpr(
        *string_columns, *timestamp_columns, "cast(1.5 AS decimal(38,18)) AS AMOUNT"
    ).write.parquet(str(export_dir))
    for _ in range(2):
        shell.run("seed", "transactions_sink", export_dir, "--run-time", BUILD_TIME)
    shell.run("init")
    sink_df = shell.rows(
        "sql", "SELECT tx_id, amount, tx_timestamp FROM operational_transactions_sink"
    )
    assert_same_rows(sink_df, [("x", 1.5, INGEST_TIME)])
