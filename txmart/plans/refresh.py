"""End-to-end pipeline: consume the topic, ingest, build and test."""

from datetime import datetime

from pyspark.sql import DataFrame

from txmart.plans.ingest import run_ingest
from txmart.plans.nightly import NightlyBuild
from txmart.streaming.consumer import consume
from txmart.streaming.running import UNTIL_CAUGHT_UP
from txmart.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    messages: DataFrame,
    input_dir: str,
    ingest_time: datetime,
    build_time: datetime,
) -> DataFrame:
    """Refresh the star schema from all available messages and files, and return the data test results."""
    consume(messages, warehouse, UNTIL_CAUGHT_UP).awaitTermination()
    run_ingest(warehouse, input_dir, ingest_time)
    return NightlyBuild(warehouse, build_time).run()
