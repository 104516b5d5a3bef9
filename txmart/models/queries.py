"""Standalone builds of each model from a dataset. Only the model is written; its inputs stay in the query plan."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txmart.functions.times import timestamp_literal
from txmart.models import dimensions, facts, snapshots, staging, units
from txmart.models.identities import resolve_identities
from txmart.models.intermediate import compute_daily_metrics, enrich_transactions
from txmart.models.merchants import build_merchant_master
from txmart.models.staging import read_payer_ids, read_transactions, read_users
from txmart.quality.model_checks import calendar_coverage
from txmart.rules import ALL_BUSINESS_UNITS
from txmart.schemas import RAW_TRANSACTION_TABLES
from txmart.scratch import materialize
from txmart.session import run_in_parallel
from txmart.sources.dataset import BUILD_TIME, read_table
from txmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    return (
        Warehouse.sandbox(df.sparkSession)[table_name]
        .replace(df)
        .selectExpr(*df.columns)
    )


def stg_transactions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each batch transaction."""
    return staging.stage_batch(read_table(spark, data_dir, "raw_transactions_batch"))


def stg_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each stream transaction."""
    return staging.stage_stream(read_table(spark, data_dir, "raw_transactions_stream"))


def stg_transactions_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view that unions batch and stream transactions."""
    warehouse = Warehouse.sandbox(spark, data_dir, *RAW_TRANSACTION_TABLES)
    warehouse.publish_views(BUILD_TIME, "stg_transactions_unified")
    return warehouse.read("stg_transactions_unified")


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw user profile with its age group and region."""
    return staging.stage_users(
        read_table(spark, data_dir, "raw_user_registrations"), BUILD_TIME
    )


def int_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intermediate transaction table as a full refresh."""
    return _write_and_read_back(
        "int_transactions",
        enrich_transactions(read_transactions(spark, data_dir, sifted=True)),
    )


def int_transactions_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily metrics table as a full refresh."""
    return _write_and_read_back(
        "int_transactions_metrics",
        compute_daily_metrics(enrich_transactions(read_transactions(spark, data_dir))),
    )


def int_users_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user history table by merging the archived extracts in chronological order."""
    warehouse = Warehouse.sandbox(spark)
    extracts = read_table(spark, data_dir, "user_extracts")
    for snapshot_at in snapshots.list_extract_times(extracts) or [BUILD_TIME]:
        snapshots.snapshot_users(
            warehouse,
            extracts.where(col("snapshot_at") == timestamp_literal(snapshot_at)),
            snapshot_at,
        )
    return warehouse.read("int_users_snapshot")


def dim_users_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD2 user dimension from the archived extracts."""
    versions = snapshots.rebuild_user_history(
        read_table(spark, data_dir, "user_extracts")
    )
    return _write_and_read_back(
        "dim_users_scd2", dimensions.build_user_history_dimension(versions)
    )


def user_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of user additions, removals, returns and attribute changes across the archived extracts."""
    return snapshots.build_user_change_log(
        snapshots.rebuild_user_history(read_table(spark, data_dir, "user_extracts"))
    )


def transactions_as_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its user's profile as of the transaction timestamp."""
    history = dimensions.build_user_history_dimension(
        snapshots.rebuild_user_history(read_table(spark, data_dir, "user_extracts"))
    )
    return snapshots.join_user_as_of(
        read_transactions(spark, data_dir), history, read_payer_ids(spark, data_dir)
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current user dimension and record null and duplicate source IDs in the audit layer."""
    warehouse = Warehouse.sandbox(spark)
    raw = read_table(spark, data_dir, "raw_user_registrations")
    dimension, _ = run_in_parallel(
        spark,
        [
            lambda: warehouse["dim_users"].replace(
                dimensions.build_user_dimension(staging.get_latest_profiles(raw))
            ),
            lambda: snapshots.report_user_key_issues(warehouse, raw, BUILD_TIME),
        ],
    )
    return dimension


def dim_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment dimension with each user's tier, risk profile and latest behaviour labels."""
    monthly_metrics = facts.aggregate_user_months(read_transactions(spark, data_dir))
    return _write_and_read_back(
        "dim_user_segments",
        dimensions.build_user_segment_dimension(
            read_users(spark, data_dir), monthly_metrics
        ),
    )


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from user profiles."""
    return _write_and_read_back(
        "dim_locations",
        dimensions.build_location_dimension(read_users(spark, data_dir)),
    )


def bridge_user_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between users and their preferred categories."""
    return _write_and_read_back(
        "bridge_user_category",
        dimensions.build_user_category_bridge(read_users(spark, data_dir)),
    )


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension."""
    return _write_and_read_back(
        "dim_merchants",
        dimensions.build_merchant_dimension(read_transactions(spark, data_dir)),
    )


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension."""
    return _write_and_read_back(
        "dim_categories",
        dimensions.build_category_dimension(read_transactions(spark, data_dir)),
    )


def dim_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension."""
    return _write_and_read_back(
        "dim_currencies",
        dimensions.build_currency_dimension(read_transactions(spark, data_dir)),
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension. Counts of out-of-range transactions are written to the audit layer and logged."""
    warehouse = Warehouse.sandbox(spark)
    coverage = warehouse["calendar_coverage"].replace(
        calendar_coverage(read_transactions(spark, data_dir))
    )
    log.info("transactions outside the calendar: %s", coverage.first().asDict())
    return warehouse["dim_dates"].replace(dimensions.build_date_dimension(spark))


def merchant_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant master, which maps each name variant to its normalized and canonical names."""
    return _write_and_read_back(
        "merchant_master", build_merchant_master(read_transactions(spark, data_dir))
    )


def business_unit_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a separate data mart for each business unit and return their union."""
    warehouse = Warehouse.sandbox(spark)
    staged = materialize(read_transactions(spark, data_dir))
    merchants = warehouse["dim_merchants"].replace(
        dimensions.build_merchant_dimension(staged)
    )
    users = dimensions.build_user_dimension(read_users(spark, data_dir))
    units.publish_units(
        warehouse, units.build_unit_transactions(staged, merchants, users)
    )
    return units.read_units(warehouse, ALL_BUSINESS_UNITS)


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table."""
    users = dimensions.build_user_dimension(read_users(spark, data_dir))
    dates = dimensions.build_date_dimension(spark)
    transactions = read_transactions(spark, data_dir, sifted=True)
    fact = facts.build_transaction_fact(
        transactions, users, dates, read_payer_ids(spark, data_dir)
    )
    return _write_and_read_back("fct_transactions", fact)


def fct_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table."""
    metrics = compute_daily_metrics(
        enrich_transactions(read_transactions(spark, data_dir))
    )
    return _write_and_read_back(
        "fct_daily_transactions",
        facts.build_daily_fact(metrics, dimensions.build_date_dimension(spark)),
    )


def fct_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly user fact table."""
    users = dimensions.build_user_dimension(read_users(spark, data_dir))
    fact = facts.build_user_metrics_fact(
        read_transactions(spark, data_dir), users, read_payer_ids(spark, data_dir)
    )
    return _write_and_read_back("fct_user_metrics", fact)


def transactions_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its amount converted to US dollars."""
    return facts.convert_to_base_currency(read_transactions(spark, data_dir))


def resolve_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user account to a person ID."""
    return resolve_identities(read_users(spark, data_dir))
