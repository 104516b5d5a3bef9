"""Checks on staged and modelled data: accuracy, referential integrity, cross-source consistency and corrections."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txmart import rules
from txmart.functions import alias_columns, to_sql_literals, times
from txmart.functions.keys import match_text
from txmart.functions.measures import tally, sum_or_zero
from txmart.models.intermediate import METRIC_GROUP, enrich_transactions
from txmart.models.staging import stage_batch, stage_stream
from txmart.operators.joins import lookup_join
from txmart.operators.projection import (
    group_by_with_empty_groups,
    union_all,
    with_columns,
)
from txmart.reports.channels import channel_activity
from txmart.schemas import TOTAL, TRANSACTION_COLUMNS
from txmart.warehouse import Warehouse

# Maps each foreign key to its dimension table and that dimension's natural key column.
DIMENSION_LOOKUPS = {
    "user_key": ("dim_users", "user_id"),
    "merchant_key": ("dim_merchants", "merchant_id"),
    "category_key": ("dim_categories", "category_name"),
    "currency_key": ("dim_currencies", "currency_code"),
    "date_key": ("dim_dates", "full_date"),
}
# Maps each fact to the table holding its natural keys and the natural key expression for each foreign key.
FOREIGN_KEYS = {
    "fct_transactions": (
        "int_transactions",
        {
            "user_key": "user_id",
            "merchant_key": "merchant",
            "category_key": "category",
            "currency_key": "currency",
            "date_key": "date(tx_timestamp)",
        },
    ),
    "fct_daily_transactions": (
        "fct_daily_transactions",
        {"date_key": "date(transaction_date)"},
    ),
    "fct_user_metrics": ("fct_user_metrics", {"user_key": "user_id"}),
}
STAR_TABLES = {
    *FOREIGN_KEYS,
    *(table for table, _ in (*DIMENSION_LOOKUPS.values(), *FOREIGN_KEYS.values())),
}

_KNOWN_CURRENCIES = [code for codes in rules.CURRENCY_TYPES.values() for code in codes]
# The violation condition for each accuracy rule. Nulls never count as violations.
ACCURACY_RULES = {
    "amount_range": " OR ".join(
        f"(source_system = '{channel}' AND amount NOT BETWEEN {low} AND {high})"
        for channel, (low, high) in rules.AMOUNT_RANGES.items()
    ),
    "currency": f"currency NOT IN ({to_sql_literals(*_KNOWN_CURRENCIES)})",
    "category": f"category NOT IN ({to_sql_literals(*rules.KNOWN_CATEGORIES)})",
    "date_range": f"date(tx_timestamp) NOT BETWEEN DATE '{rules.CALENDAR_START}' AND DATE '{rules.CALENDAR_END}'",
    "future": "tx_timestamp > ingested_at",
}


def accuracy_failures(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated accuracy rule."""
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in ACCURACY_RULES.items()
    )
    rule_results = transactions.selectExpr(
        "*", f"stack({len(ACCURACY_RULES)}, {stack_args}) AS (rule_name, broken)"
    )
    return rule_results.where("broken").select(
        "source_system",
        "tx_id",
        "rule_name",
        "amount",
        "currency",
        "category",
        "tx_timestamp",
    )


def count_failures_per_rule(failures: DataFrame) -> DataFrame:
    """Count failures per accuracy rule, reporting 0 for rules with no violations."""
    counts = failures.agg(
        *alias_columns(
            **{name: f"count_if(rule_name = '{name}')" for name in ACCURACY_RULES}
        )
    )
    return with_columns(
        counts.unpivot([], list(ACCURACY_RULES), "rule_name", "failures"),
        passed="failures = 0",
    )


class AccuracyResult(NamedTuple):
    """Row-level accuracy failures and their counts per rule."""

    failures: DataFrame
    summary: DataFrame


def accuracy(warehouse: Warehouse, transactions: DataFrame) -> AccuracyResult:
    """Run the accuracy checks on the transactions and write the results to the audit layer."""
    failures = warehouse["accuracy_failures"].replace(accuracy_failures(transactions))
    return AccuracyResult(
        failures,
        warehouse["accuracy_summary"].replace(count_failures_per_rule(failures)),
    )


def find_orphaned_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct values with no matching dimension row, per fact and foreign key.

    Both the source's natural keys and the fact's surrogate keys are checked, so a row is also an orphan if its
    surrogate key is dangling or missing. A fact fails if its row count differs from its source's. Rows are aggregated
    by value before joining the dimensions, so each value is joined at most three times.
    """

    def unpivot_keys(
        df: DataFrame, is_surrogate: bool, key_exprs: Mapping[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{key}', cast({expr} AS string)" for key, expr in key_exprs.items()
        )
        return df.selectExpr(
            f"{is_surrogate} AS is_key",
            f"stack({len(key_exprs)}, {stack_args}) AS (key_column, value)",
        )

    def unpivot_all_keys(
        source_df: DataFrame, keyed_df: DataFrame, key_exprs: Mapping[str, str]
    ) -> DataFrame:
        return unpivot_keys(source_df, False, key_exprs).union(
            unpivot_keys(keyed_df, True, {key: key for key in key_exprs})
        )

    fact_keys = union_all(
        with_columns(
            unpivot_all_keys(tables[source], tables[fact], keys),
            fact=to_sql_literals(fact),
        )
        for fact, (source, keys) in FOREIGN_KEYS.items()
    )
    dim_keys = union_all(
        unpivot_all_keys(tables[dim], tables[dim], {key: column})
        for key, (dim, column) in DIMENSION_LOOKUPS.items()
    )
    key_counts = fact_keys.groupBy("fact", *dim_keys.columns).count()
    joined = key_counts.join(
        with_columns(dim_keys.distinct(), listed="true"), dim_keys.columns, "left"
    )
    declared_keys = [
        (fact, key) for fact, (_, keys) in FOREIGN_KEYS.items() for key in keys
    ]
    is_unmatched = "value IS NOT NULL AND listed IS NULL"
    count_conditions = {
        "row_count": "is_key",
        "found_rows": "is_key AND listed",
        "dangling_rows": f"is_key AND {is_unmatched}",
        "source_rows": "NOT is_key",
        "null_source_rows": "NOT is_key AND value IS NULL",
        "unlisted_rows": f"NOT is_key AND {is_unmatched}",
    }
    aggregates = alias_columns(
        **{
            name: tally(f"if({condition}, count, 0)")
            for name, condition in count_conditions.items()
        },
        orphan_values=f"greatest(count_if(is_key AND {is_unmatched}), count_if(NOT is_key AND {is_unmatched}))",
    )
    return (
        group_by_with_empty_groups(joined, ["fact", "key_column"], declared_keys)
        .agg(*aggregates)
        .selectExpr(
            "fact",
            "key_column",
            "row_count",
            "null_source_rows",
            "greatest(unlisted_rows, dangling_rows, row_count - null_source_rows - found_rows) AS orphan_rows",
            "orphan_values",
            "orphan_rows = 0 AND row_count = source_rows AS passed",
        )
    )


def calendar_coverage(transactions: DataFrame) -> DataFrame:
    """Return a single row counting transactions that are undated or fall before or after the business calendar."""
    aggregates = alias_columns(
        transaction_count="count(*)",
        undated_count="count_if(tx_timestamp IS NULL)",
        before_count=f"count_if(date(tx_timestamp) < DATE '{rules.CALENDAR_START}')",
        after_count=f"count_if(date(tx_timestamp) > DATE '{rules.CALENDAR_END}')",
    )
    counts = transactions.agg(*aggregates)
    return with_columns(
        counts, outside_count="before_count + after_count", passed="outside_count = 0"
    )


def find_unmatched_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find unregistered user IDs, with their likely registered match, and registered users with no transactions."""
    registered = users.select("user_id").dropna().distinct()
    joined = channel_activity(transactions).join(
        with_columns(registered, registered="true"), "user_id", "full"
    )
    issues = joined.where("registered IS NULL OR batch_count IS NULL").selectExpr(
        "user_id",
        "if(registered, 'no_transactions', 'unregistered') AS issue",
        "coalesce(batch_count, 0) AS batch_count",
        "coalesce(stream_count, 0) AS stream_count",
    )
    normalised_ids = registered.groupBy(
        *alias_columns(spelling=match_text("user_id"))
    ).agg(*alias_columns(likely_user_id="min(user_id)"))
    join_condition = (match_text("user_id") == col("spelling")) & F.expr(
        "issue = 'unregistered'"
    )
    return issues.join(normalised_ids, join_condition, "left").drop("spelling")


def _differing_fields(left_alias: str, right_alias: str) -> Column:
    """Return the comma-separated names of the fields that differ between two aliased transactions."""
    diff_exprs = [
        f"if({left_alias}.{name} <=> {right_alias}.{name}, NULL, '{name}')"
        for name in TRANSACTION_COLUMNS[1:]
    ]
    return F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def cross_channel_duplicates(transactions: DataFrame) -> DataFrame:
    """Find transactions present in both channels and list the fields that differ.

    Timestamps are truncated to seconds because batch files rarely include fractional seconds.
    """
    truncated = transactions.withColumn(
        "tx_timestamp", times.time_bucket_start("tx_timestamp", timedelta(seconds=1))
    )
    batch = truncated.where(col("source_system") == rules.BATCH_SOURCE).alias("batch")
    stream = truncated.where(col("source_system") == rules.STREAM_SOURCE).alias(
        "stream"
    )
    comparison_cols = alias_columns(
        batch_amount="batch.amount",
        stream_amount="stream.amount",
        amount_gap=F.expr("batch.amount - stream.amount").cast(TOTAL),
        differing_fields=_differing_fields("batch", "stream"),
    )
    return batch.join(stream, "tx_id").select(
        "tx_id", "batch.source_file", *comparison_cols
    )


def find_corrections(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Return an audit trail pairing each superseded transaction version with the current one.

    Staging silently drops superseded versions, so check here when a metric for a past day changes.
    Rows without a tx_id can't be corrections and are excluded.
    """

    def compare_versions(
        channel: str, raw: DataFrame, staged: DataFrame, load_time_col: str
    ) -> DataFrame:
        versions = raw.groupBy(*TRANSACTION_COLUMNS).agg(
            *alias_columns(first_loaded_at=f"min({load_time_col})")
        )
        current = staged.selectExpr(
            "tx_id",
            f"struct({', '.join(TRANSACTION_COLUMNS[1:])}, {load_time_col}) AS valid",
        )
        joined = lookup_join(
            versions.alias("old"),
            current,
            ["tx_id"],
            TRANSACTION_COLUMNS,
            "inner",
            count_in=raw,
        )
        return joined.select(
            lit(channel).alias("source_system"),
            "tx_id",
            "first_loaded_at",
            *alias_columns(
                valid_loaded_at=f"valid.{load_time_col}",
                changed_fields=_differing_fields("old", "valid"),
                old_amount="old.amount",
                valid_amount="valid.amount",
            ),
        )

    batch_versions = compare_versions(
        rules.BATCH_SOURCE, raw_batch, stage_batch(raw_batch), "ingested_at"
    )
    stream_versions = compare_versions(
        rules.STREAM_SOURCE, raw_stream, stage_stream(raw_stream), "airflow_ingested_at"
    )
    return batch_versions.union(stream_versions).where("changed_fields <> ''")


def detect_metric_drift(
    stored_metrics: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find daily metric groups whose stored count or amount no longer matches the current transactions.

    Insert-only metrics miss late-arriving rows and retain superseded ones. The drift shows when a refresh is needed.
    """
    stored = stored_metrics.selectExpr(
        *METRIC_GROUP, "true AS is_stored", "transaction_count", "total_amount"
    )
    actual = enrich_transactions(transactions).selectExpr(
        *METRIC_GROUP, "false", "1", "amount"
    )
    aggregates = alias_columns(
        stored_count=tally("if(is_stored, transaction_count, 0)"),
        actual_count=tally("if(is_stored, 0, transaction_count)"),
        stored_amount=sum_or_zero("if(is_stored, total_amount, 0)"),
        actual_amount=sum_or_zero("if(is_stored, 0, total_amount)"),
    )
    group_totals = stored.union(actual).groupBy(*METRIC_GROUP).agg(*aggregates)
    return group_totals.where(
        "stored_count <> actual_count OR stored_amount <> actual_amount"
    )
