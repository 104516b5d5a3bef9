"""Entry points that run each data quality check on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from txmart.functions import alias_columns
from txmart.models.staging import read_transactions
from txmart.plans.nightly import NightlyBuild
from txmart.quality import model_checks, raw_checks
from txmart.schemas import RAW_TABLES
from txmart.sources.dataset import (
    BUILD_TIME,
    read_raw_tables,
    read_raw_transactions,
    read_table,
)
from txmart.streaming.messages import decode
from txmart.warehouse import Warehouse


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of every column in the raw tables."""
    return raw_checks.completeness(read_raw_tables(spark, data_dir))


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables, covering both exact duplicates and conflicting versions."""
    return raw_checks.repeated_keys(read_raw_tables(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction ingestion latency per channel and month."""
    return raw_checks.freshness(*read_raw_transactions(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row counts and amounts across the raw, staging and fact layers."""
    return raw_checks.reconcile_sources(*read_raw_transactions(spark, data_dir))


def check_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with an out-of-range amount, an unknown category or currency, or an invalid date."""
    return model_checks.accuracy(
        Warehouse.sandbox(spark), read_transactions(spark, data_dir)
    ).failures


def check_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that violate each accuracy rule."""
    return model_checks.count_failures_per_rule(
        model_checks.accuracy_failures(read_transactions(spark, data_dir))
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check the referential integrity of its three fact tables."""
    warehouse = Warehouse.sandbox(spark, data_dir, *RAW_TABLES)
    return model_checks.find_orphaned_keys(
        NightlyBuild(warehouse, BUILD_TIME).build(model_checks.STAR_TABLES)
    )


def check_users_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that have transactions but no registration, or a registration but no transactions."""
    registrations = read_table(spark, data_dir, "raw_user_registrations")
    return model_checks.find_unmatched_users(
        read_transactions(spark, data_dir), registrations
    )


def cross_channel_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions present in both channels, which are double-counted in the fact tables."""
    return model_checks.cross_channel_duplicates(read_transactions(spark, data_dir))


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded transaction versions and the fields that changed."""
    return model_checks.find_corrections(*read_raw_transactions(spark, data_dir))
