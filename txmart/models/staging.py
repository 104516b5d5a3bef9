"""Staging layer: deduplicate the append-only raw tables to one valid row per transaction and per user."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txmart import rules, schemas
from txmart.functions import labels
from txmart.functions.keys import row_hash
from txmart.functions.times import timestamp_literal
from txmart.operators.dedup import deduplicate_candidates, first_per_key, repeated_keys
from txmart.operators.projection import with_columns
from txmart.schemas import TRANSACTION_COLUMNS, USER_ATTRIBUTES, USER_COLUMNS
from txmart.sources.dataset import read_raw_transactions, read_table


def filter_by_load_time(
    raw: DataFrame, table_name: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter a raw table to rows loaded in the interval [`since`, `until`). Either bound may be None."""
    load_time = col(schemas.LOAD_TIME_COLUMNS[table_name])
    if since is not None:
        raw = raw.where(load_time >= timestamp_literal(since))
    return raw if until is None else raw.where(load_time < timestamp_literal(until))


def _deduplicate_by_latest_load(
    raw: DataFrame, load_time_col: str, lineage_col: str, sifted: bool = False
) -> DataFrame:
    hashed = with_columns(raw, hash_key=row_hash(*TRANSACTION_COLUMNS, lineage_col))
    order_by = [f"{load_time_col} DESC", "hash_key"]
    if sifted:
        return deduplicate_candidates(
            hashed, repeated_keys(raw.select("tx_id")), order_by
        )
    return first_per_key(hashed, ["tx_id"], order_by)


def _select_batch_columns(df: DataFrame) -> DataFrame:
    filename_fields = enumerate(["data_source", "year", "month"], start=1)
    filename_exprs = [
        f"split_part(source_file, '_', {position}) AS {name}"
        for position, name in filename_fields
    ]
    return df.selectExpr(*schemas.RAW_BATCH.names, *filename_exprs, "hash_key")


def stage_batch(raw: DataFrame, sifted: bool = False) -> DataFrame:
    """Return the last-loaded record per batch transaction, with its hash and the fields parsed from its file name."""
    return _select_batch_columns(
        _deduplicate_by_latest_load(raw, "ingested_at", "source_file", sifted)
    )


def stage_stream(raw: DataFrame) -> DataFrame:
    """Return the last-loaded record per stream transaction, with a hash that is identical across its duplicates."""
    return _deduplicate_by_latest_load(
        raw, "airflow_ingested_at", "ingested_at"
    ).selectExpr(*schemas.RAW_STREAM.names, "hash_key")


def union_channels(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Union the staged batch and stream transactions. A transaction present in both appears twice."""

    def align_schema(
        staged: DataFrame, channel: str, load_time_col: str, source_file_expr: str
    ) -> DataFrame:
        return staged.selectExpr(
            *TRANSACTION_COLUMNS,
            f"'{channel}' AS source_system",
            "ingested_at",
            f"{load_time_col} AS processed_at",
            f"{source_file_expr} AS source_file",
            "hash_key",
        )

    aligned_batch = align_schema(
        batch, rules.BATCH_SOURCE, "ingested_at", "source_file"
    )
    return aligned_batch.unionByName(
        align_schema(stream, rules.STREAM_SOURCE, "airflow_ingested_at", "string(NULL)")
    )


def select_batch_channel(unified: DataFrame) -> DataFrame:
    """Select the staged batch rows from the unified transactions."""
    return _select_batch_columns(
        unified.where(col("source_system") == rules.BATCH_SOURCE)
    )


def select_stream_channel(unified: DataFrame) -> DataFrame:
    """Select the staged stream rows from the unified transactions."""
    stream = unified.where(col("source_system") == rules.STREAM_SOURCE)
    return stream.selectExpr(
        *schemas.SINK.names, "processed_at AS airflow_ingested_at", "hash_key"
    )


def stage_transactions(
    raw_batch: DataFrame, raw_stream: DataFrame, sifted: bool = False
) -> DataFrame:
    """Deduplicate and union the raw batch and stream transactions.

    Batch files rarely contain duplicates. With `sifted`, an extra scan finds the duplicate keys so that only
    candidate rows are shuffled, which pays off when all columns are needed. The result is the same either way.
    """
    return union_channels(stage_batch(raw_batch, sifted), stage_stream(raw_stream))


def select_transaction_keys(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Select tx_id and source_system from every raw row, which gives the staged keys without the cost of staging."""
    batch_keys = raw_batch.selectExpr(
        "tx_id", f"'{rules.BATCH_SOURCE}' AS source_system"
    )
    return batch_keys.union(raw_stream.selectExpr("tx_id", f"'{rules.STREAM_SOURCE}'"))


def payers(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Select user_id from every raw transaction row, to detect skewed users without the cost of staging."""
    return raw_batch.select("user_id").union(raw_stream.select("user_id"))


def with_demographics(users: DataFrame) -> DataFrame:
    """Add each user's age group and region."""
    return with_columns(
        users, age_group=labels.age_group("age"), region=labels.region("state")
    )


def stage_users(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Set `ingested_at` to the run time and add age group and region to every raw profile, including duplicates."""
    return with_demographics(
        with_columns(
            raw.selectExpr(*USER_COLUMNS), ingested_at=timestamp_literal(run_time)
        )
    )


# Staging view builders. Each takes a function that reads a raw table by name, and the publish time.
STAGING_VIEWS: dict[
    str, Callable[[Callable[[str], DataFrame], datetime], DataFrame]
] = {
    "stg_transactions_batch": lambda read, _: stage_batch(
        read("raw_transactions_batch")
    ),
    "stg_transactions_stream": lambda read, _: stage_stream(
        read("raw_transactions_stream")
    ),
    "stg_transactions_unified": lambda read, _: stage_transactions(
        *map(read, schemas.RAW_TRANSACTION_TABLES)
    ),
    "stg_users": lambda read, run_time: stage_users(
        read("raw_user_registrations"), run_time
    ),
}


def get_latest_profiles(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the last-loaded profile per user and `extra_keys`. Ties are broken by ascending attribute values."""
    order_by = ["ingested_at DESC", *[f"{name} NULLS LAST" for name in USER_ATTRIBUTES]]
    latest = first_per_key(
        raw.where("user_id IS NOT NULL"), ["user_id", *extra_keys], order_by
    )
    return with_demographics(latest.selectExpr(*USER_COLUMNS, *extra_keys))


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null fraud verdict for each reviewed transaction, as tx_id and is_fraud."""
    latest = first_per_key(
        reviews.where("is_fraud IS NOT NULL"),
        ["tx_id"],
        ["reviewed_at DESC", "review_id DESC"],
    )
    return latest.select("tx_id", "is_fraud")


def read_transactions(
    spark: SparkSession, data_dir: str, sifted: bool = False
) -> DataFrame:
    """Read and stage a dataset's batch and stream transactions."""
    return stage_transactions(*read_raw_transactions(spark, data_dir), sifted)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest profile for each user in a dataset."""
    return get_latest_profiles(read_table(spark, data_dir, "raw_user_registrations"))


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's latest fraud verdicts."""
    return get_latest_verdicts(read_table(spark, data_dir, "fraud_reviews"))


def read_payer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user_id of every raw transaction row in a dataset."""
    return payers(*read_raw_transactions(spark, data_dir))
