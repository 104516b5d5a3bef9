"""Checks on raw data: completeness, duplicate keys, freshness, error rates and reconciliation with staging."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txmart import rules, schemas
from txmart.functions import labels, alias_columns, times
from txmart.functions.measures import safe_divide, tally, sum_or_zero
from txmart.models.staging import stage_batch, stage_stream, stage_transactions
from txmart.operators.projection import (
    group_by_with_empty_groups,
    union_all,
    with_columns,
)

DECLARED_KEYS = {
    "raw_transactions_batch": "tx_id",
    "raw_transactions_stream": "tx_id",
    "raw_user_registrations": "user_id",
}
_LOAD_METADATA_COLUMNS = ("source_file", "ingested_at", "airflow_ingested_at")


def completeness(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and blank values in every column of the given tables. Each table is scanned once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stat_exprs = [
            f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
            + (f"count_if(ltrim({name}) = '')" if dtype == "string" else "0L")
            + " AS blank_count)"
            for name, dtype in df.dtypes
        ]
        column_stats = df.selectExpr(f"array({', '.join(stat_exprs)}) AS columns")
        return column_stats.selectExpr(
            f"'{table_name}' AS table_name", "inline(columns)"
        )

    return with_columns(
        union_all(
            profile_table(table_name, df) for table_name, df in raw_tables.items()
        ),
        filled_share=safe_divide("row_count - null_count - blank_count", "row_count"),
        passed="null_count + blank_count = 0",
    )


def repeated_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in the raw tables. A key is `ambiguous` if its most recently loaded rows conflict."""

    def summarise_versions(table_name: str, df: DataFrame) -> DataFrame:
        key_col = DECLARED_KEYS[table_name]
        load_time_col = schemas.LOAD_TIME_COLUMNS[table_name]
        by_version = df.where(f"{key_col} IS NOT NULL").groupBy(
            *df.drop(*_LOAD_METADATA_COLUMNS).columns
        )
        stats = by_version.agg(
            *alias_columns(
                copies="count(*)",
                first_at=f"min({load_time_col})",
                last_at=f"max({load_time_col})",
            )
        )
        return stats.selectExpr(
            f"'{table_name}' AS table_name",
            f"{key_col} AS key_value",
            "copies",
            "first_at",
            "last_at",
        )

    all_versions = union_all(
        summarise_versions(table_name, df) for table_name, df in raw_tables.items()
    )
    by_last_load = all_versions.groupBy("table_name", "key_value", "last_at").agg(
        *alias_columns(
            copies="sum(copies)", versions="count(*)", first_at="min(first_at)"
        )
    )
    key_stats = by_last_load.groupBy("table_name", "key_value").agg(
        *alias_columns(
            row_count="sum(copies)",
            version_count="sum(versions)",
            first_loaded_at="min(first_at)",
            last_loaded_at="max(last_at)",
            ambiguous="max_by(versions, last_at) > 1",
        )
    )
    return key_stats.where("row_count > 1")


def freshness(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Check first-load latency against each channel's freshness SLO, per channel and month.

    Stream latency is measured from the transaction time. Batch files are monthly, so batch latency starts at month end.
    """

    def compute_delays(
        channel: str,
        raw: DataFrame,
        staged: DataFrame,
        load_time_col: str,
        due_expr: str,
    ) -> DataFrame:
        first_arrivals = raw.groupBy("tx_id").agg(F.min(load_time_col).alias("arrival"))
        with_arrival = staged.where("tx_timestamp IS NOT NULL").join(
            first_arrivals, "tx_id"
        )
        return with_columns(
            with_arrival, month_start=times.month_of("tx_timestamp")
        ).select(
            *alias_columns(
                source_system=f"'{channel}'",
                delay=times.seconds_between(due_expr, "arrival"),
            ),
            "month_start",
            "arrival",
            expr(
                f"arrival > {due_expr} + {times.interval_literal(rules.FRESHNESS_SLOS[channel])} AS is_late"
            ),
        )

    month_end = "cast(add_months(month_start, 1) AS timestamp_ntz)"
    delays = compute_delays(
        rules.BATCH_SOURCE, raw_batch, stage_batch(raw_batch), "ingested_at", month_end
    ).union(
        compute_delays(
            rules.STREAM_SOURCE,
            raw_stream,
            stage_stream(raw_stream),
            "airflow_ingested_at",
            "tx_timestamp",
        )
    )
    return delays.groupBy("source_system", "month_start").agg(
        *alias_columns(
            transaction_count="count(*)",
            late_count="count_if(is_late)",
            max_delay_seconds="max(delay)",
            last_arrival="max(arrival)",
            passed="NOT bool_or(is_late)",
        )
    )


def compute_error_rates(file_report: DataFrame, message_counts: DataFrame) -> DataFrame:
    """Compute each source's rate of rejected records and check it against the error rate SLO.

    `file_report` is a load report. `message_counts` holds the total number of messages (`message_count`) and
    the number of valid messages (`attempted`).
    """
    source_name = labels.first_match(
        {"user_files": "target_table = 'raw_user_registrations'"}, "transaction_files"
    )
    file_stats = file_report.select(
        *alias_columns(
            source_name=source_name, records="rows_processed", errors="rows_rejected"
        )
    )
    message_stats = message_counts.selectExpr(
        "'messages'", "message_count", "message_count - attempted"
    )
    expected_sources = [("transaction_files",), ("user_files",), ("messages",)]
    by_source = group_by_with_empty_groups(
        file_stats.union(message_stats), ["source_name"], expected_sources
    )
    return with_columns(
        by_source.agg(
            *alias_columns(record_count=tally("records"), error_count=tally("errors"))
        ),
        error_rate=safe_divide("error_count", "record_count"),
        passed=f"(error_rate < {rules.ERROR_RATE_SLO}) IS NOT FALSE",
    )


def reconcile_sources(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Reconcile raw, staged and daily fact row counts and amounts for each source file and the stream."""
    source_cols = ["source_system", "source_file"]
    layers = [
        stage_transactions(raw_batch, raw_stream).selectExpr(
            *source_cols,
            "amount",
            "true AS staged",
            "tx_timestamp IS NOT NULL AS dated",
        ),
        raw_batch.selectExpr(
            f"'{rules.BATCH_SOURCE}'", "source_file", "amount", "false", "false"
        ),
        raw_stream.selectExpr(
            f"'{rules.STREAM_SOURCE}'", "NULL", "amount", "false", "false"
        ),
    ]
    combined = union_all(layer.toDF(*layers[0].columns) for layer in layers)
    return combined.groupBy(*source_cols).agg(
        *alias_columns(
            raw_rows="count_if(NOT staged)",
            staged_rows="count_if(staged)",
            dropped_rows="count_if(NOT staged) - count_if(staged)",
            daily_rows="count_if(dated)",
            raw_amount=sum_or_zero("if(staged, NULL, amount)"),
            staged_amount=sum_or_zero("if(staged, amount, NULL)"),
            daily_amount=sum_or_zero("if(dated, amount, NULL)"),
        )
    )
