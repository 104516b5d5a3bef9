"""Aggregation helpers shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from txmart.functions import alias_columns
from txmart.functions.measures import total


def rollup_as_transactions(user_spend: DataFrame) -> DataFrame:
    """Adapt the stored rollup to replace transactions in reports that group by user, month, category and channel.

    Each row is dated the first of its month. `payments` is its transaction count, `amounts` its count of
    non-null amounts, and `amount` their sum.
    """
    measures = (
        "transaction_count AS payments",
        "amount_count AS amounts",
        "total_amount AS amount",
    )
    return user_spend.selectExpr(
        "user_id", "month_start AS tx_timestamp", "category", "source_system", *measures
    )


def aggregate_per_user(
    transactions: DataFrame, *group_cols: str, **derived_cols: Column
) -> DataFrame:
    """Aggregate by user and any extra keys into `payments` (count), `amounts` (non-null count) and `amount` (sum)."""
    grouped = transactions.groupBy(
        "user_id", *group_cols, *alias_columns(**derived_cols)
    )
    if "payments" in transactions.columns:
        return grouped.agg(
            *alias_columns(
                payments="sum(payments)", amounts="sum(amounts)", amount=total("amount")
            )
        )
    return grouped.agg(
        *alias_columns(
            payments="count(*)", amounts="count(amount)", amount="sum(amount)"
        )
    )


def user_rollup_aggregates() -> list[Column]:
    """Return transaction count, user count and total amount expressions for `aggregate_per_user` output.

    Each user must appear at most once per group for the user count to be distinct.
    """
    return alias_columns(
        transaction_count="sum(payments)",
        user_count="count(user_id)",
        total_amount=total("amount"),
    )


def previous_month_value(value_col: str, *partition_cols: str) -> Column:
    """Return `value_col` for the calendar month before `month_start`, or null if that month has no row."""
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY month_start)"
    return expr(
        f"if(lag(month_start) {window} = add_months(month_start, -1), lag({value_col}) {window}, NULL)"
    )
