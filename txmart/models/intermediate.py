"""Intermediate layer: transactions enriched with business attributes, and their daily metrics."""

from pyspark.sql import DataFrame

from txmart.functions import labels, alias_columns, times
from txmart.functions.keys import row_hash
from txmart.functions.measures import amount_aggregates
from txmart.operators.projection import with_columns

METRIC_GROUP = ("transaction_date", "source_system", "transaction_tier")
COUNT_METRICS = {
    "transaction_count": "count(*)",
    "unique_users": "count(DISTINCT user_id)",
    "unique_merchants": "count(DISTINCT merchant)",
    "unique_categories": "count(DISTINCT category)",
    "currency_count": "count(DISTINCT currency)",
}


def enrich_transactions(transactions: DataFrame) -> DataFrame:
    """Add each transaction's value tier, date, hour and day of week."""
    return with_columns(
        transactions,
        transaction_tier=labels.transaction_tier("amount"),
        transaction_date=times.day_start("tx_timestamp"),
        transaction_hour=times.hour_start("tx_timestamp"),
        day_of_week=times.day_of_week("tx_timestamp"),
    )


def compute_daily_metrics(enriched: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute counts, exact distinct counts, amount statistics and any `extra_aggregates` per day, channel and tier.

    Spark shuffles a distinct count by group and value, so even a skewed day is spread across all tasks.
    """
    metrics = enriched.groupBy(*METRIC_GROUP).agg(
        *alias_columns(**COUNT_METRICS, **amount_aggregates(), **extra_aggregates)
    )
    return with_columns(metrics, metric_key=row_hash(*METRIC_GROUP))
