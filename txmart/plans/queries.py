"""Entry points that run each scheduled job on a dataset, once or as a backfill over the three `BUILD_TIMES`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txmart import schemas
from txmart.functions import alias_columns, to_sql_literals
from txmart.models.staging import STAGING_VIEWS, filter_by_load_time, read_transactions
from txmart.operators.projection import union_all, with_columns
from txmart.plans import drills
from txmart.plans.ingest import run_ingest
from txmart.plans.nightly import (
    NightlyBuild,
    check_models,
    summarise_models,
    summarise_views,
)
from txmart.plans.refresh import refresh_warehouse
from txmart.quality.model_checks import detect_metric_drift
from txmart.quality.monitor import compare_builds
from txmart.scratch import ScratchDirectory
from txmart.session import configured, run_in_parallel, get_shuffle_partitions
from txmart.sources.dataset import (
    BUILD_TIME,
    BUILD_TIMES,
    INGEST_TIME,
    read_raw_tables,
    read_table_stream,
)
from txmart.streaming.queries import replay_topic
from txmart.warehouse import Warehouse
from txmart.warehouse.table import MONTH


def nightly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial nightly build and return each model's row count and total amount."""
    warehouse = Warehouse.sandbox(spark, data_dir, *schemas.RAW_TABLES)
    models = NightlyBuild(warehouse, BUILD_TIME).build()
    check_models(warehouse, models, BUILD_TIME)
    return summarise_models(models)


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial nightly build and return the data test results for the raw tables and models."""
    warehouse = Warehouse.sandbox(spark, data_dir, *schemas.RAW_TABLES)
    return check_models(
        warehouse, NightlyBuild(warehouse, BUILD_TIME).build(), BUILD_TIME
    ).drop("built_at")


def consume_topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the existing sink, simulating a mid-run failure and restart, and return the sink."""
    warehouse = Warehouse.sandbox(spark, data_dir, "transactions_sink")
    drills.simulate_consumer_failure(warehouse, replay_topic(spark, data_dir))
    origin_expr = "if(topic_offset IS NULL, 'existing', 'topic') AS origin"
    return warehouse.read("transactions_sink").selectExpr(
        *schemas.SINK.names, origin_expr
    )
