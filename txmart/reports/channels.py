"""Reports that compare the batch and stream channels and track how users switch between them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from txmart import rules
from txmart.functions import alias_columns
from txmart.functions.measures import safe_divide, tally, total
from txmart.operators import ordered
from txmart.operators.projection import with_columns
from txmart.reports.rollups import aggregate_per_user

CHANNELS = {"batch": rules.BATCH_SOURCE, "stream": rules.STREAM_SOURCE}
PERCENTILES = {
    "p25_amount": 0.25,
    "p50_amount": 0.5,
    "p75_amount": 0.75,
    "p95_amount": 0.95,
}


def _aggregates_by_channel(
    name_template: str, agg_fn: Callable[[str], Column | str], expr: str
) -> dict[str, Column | str]:
    """Build one conditional aggregate of `expr` per channel, formatting `name_template` with its short name."""
    return {
        name_template.format(short_name): agg_fn(
            f"if(source_system = '{channel}', {expr}, NULL)"
        )
        for short_name, channel in CHANNELS.items()
    }


def channel_activity(transactions: DataFrame) -> DataFrame:
    """Return each user's transaction count, total amount and first transaction time in each channel."""
    aggregates = alias_columns(
        **_aggregates_by_channel("{}_count", "count({})".format, "1"),
        **_aggregates_by_channel("{}_amount", total, "amount"),
        **_aggregates_by_channel("first_{}_at", "min({})".format, "tx_timestamp"),
    )
    return transactions.where("user_id IS NOT NULL").groupBy("user_id").agg(*aggregates)


def channel_by_tier(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare the channels' transaction counts, user counts and amounts per customer tier."""
    with_tier = aggregate_per_user(transactions, "source_system").join(
        users.select("user_id", "customer_tier"), "user_id", "left"
    )
    tier_metrics = with_tier.groupBy("customer_tier").agg(
        *alias_columns(
            **_aggregates_by_channel("{}_count", tally, "payments"),
            **_aggregates_by_channel("{}_users", "count({})".format, "user_id"),
            **_aggregates_by_channel("{}_amount", total, "amount"),
        )
    )
    return with_columns(
        tier_metrics,
        stream_share=safe_divide("stream_count", "batch_count + stream_count"),
    )


def users_in_both_channels(transactions: DataFrame) -> DataFrame:
    """Return the users with transactions in both channels."""
    return channel_activity(transactions).where("batch_count > 0 AND stream_count > 0")


def value_by_source(transactions: DataFrame) -> DataFrame:
    """Break down each user's total amount by channel and flag the top channel. Ties go to batch."""
    user_totals = channel_activity(transactions).selectExpr(
        "*",
        "coalesce(batch_amount, 0) AS batch_value",
        "coalesce(stream_amount, 0) AS stream_value",
    )
    channel_totals = user_totals.selectExpr(
        "user_id",
        "batch_value + stream_value AS user_value",
        f"""stack(2,
            '{rules.BATCH_SOURCE}', batch_count, batch_value, stream_count = 0 OR batch_value >= stream_value,
            '{rules.STREAM_SOURCE}', stream_count, stream_value, batch_count = 0 OR stream_value > batch_value
        ) AS (source_system, transaction_count, total_amount, is_top_source)""",
    )
    return channel_totals.where("transaction_count > 0").select(
        "user_id",
        "source_system",
        "transaction_count",
        "total_amount",
        safe_divide("total_amount", "user_value").alias("value_share"),
        "is_top_source",
    )


def spend_by_source(transactions: DataFrame) -> DataFrame:
    """Summarise the distribution of amounts per channel, with exact percentiles.

    A single pass counts transactions per amount and finds the distinct users. All statistics are derived from
    that histogram, which is ranked in slices so that no single task holds all of a channel's amounts.
    """
    grouping_sets = [["source_system", "amount"], ["source_system", "user_id"]]
    counts = transactions.groupingSets(
        grouping_sets, "source_system", "amount", "user_id"
    ).agg(*alias_columns(payments="if(grouping(amount) = 0, count(*), 0)"))
    histogram = counts.groupBy("source_system", "amount").agg(
        *alias_columns(payments="sum(payments)", users="count(user_id)")
    )
    weighted = with_columns(
        histogram, amounts="if(amount IS NULL, 0, payments)", spent="amount * payments"
    )
    cumulative = ordered.cumulative_histogram(
        weighted, ["source_system"], "amount", ["amounts", "spent"]
    )
    sum_squared_deviations = "sum(amounts * pow(amount - try_divide(double(overall_spent), overall_amounts), 2))"
    return cumulative.groupBy("source_system").agg(
        *alias_columns(
            transaction_count="sum(payments)",
            user_count="sum(users)",
            total_amount=total("spent"),
            avg_amount=safe_divide("sum(spent)", "sum(amounts)"),
            stddev_amount=f"sqrt(try_divide({sum_squared_deviations}, sum(amounts) - 1))",
            refund_share=safe_divide("sum(if(amount < 0, amounts, 0))", "sum(amounts)"),
            **{
                name: ordered.exact_percentile("amount", "amounts", quantile)
                for name, quantile in PERCENTILES.items()
            },
        )
    )


def user_journey(transactions: DataFrame) -> DataFrame:
    """Count category transitions between users' consecutive transactions, and how many also switch channel."""
    order_cols = ["tx_timestamp", "source_system", "lacks_id", "tx_id"]
    eligible = transactions.dropna(subset=["user_id", "tx_timestamp", "category"])
    events = with_columns(eligible, lacks_id="tx_id IS NULL").select(
        "user_id", "category", *order_cols
    )
    sliced = ordered.assign_ordered_slices(events, ["user_id"], order_cols)
    transitions = ordered.with_lag(
        sliced, ["user_id"], order_cols, ["category", "source_system"]
    )
    counts = (
        transitions.where("previous_category IS NOT NULL")
        .groupBy(
            *alias_columns(from_category="previous_category", to_category="category")
        )
        .agg(
            *alias_columns(
                move_count="count(*)",
                user_count="count(DISTINCT user_id)",
                channel_switches="count_if(source_system <> previous_source_system)",
            )
        )
    )
    return with_columns(
        counts,
        move_share="move_count / sum(move_count) OVER (PARTITION BY from_category)",
    )
