"""Approximate aggregations using sketches: fixed-size summaries built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txmart.functions import labels, alias_columns, times
from txmart.operators.projection import with_columns
from txmart.schemas import AMOUNT

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_K = 2048
PERCENTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
# This many counters keep each merchant's count error below 0.05% of the channel's transactions.
MAX_TRACKED_MERCHANTS = 10_000


def daily_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and HyperLogLog sketches of users and merchants per channel and day.

    Values are hashed first because the sketch ignores empty strings.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LOG_REGISTERS})"
        for name, column in {"users": "user_id", "merchants": "merchant"}.items()
    }
    valid_df = transactions.where("tx_timestamp IS NOT NULL")
    grouped = valid_df.groupBy(
        "source_system", *alias_columns(day=times.to_date("tx_timestamp"))
    )
    return grouped.agg(*alias_columns(transaction_count="count(*)", **sketch_exprs))


def active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate daily, monthly and all-time distinct users and merchants per channel."""
    grouping_sets = [
        ["source_system", "day"],
        ["source_system", "month"],
        ["source_system"],
    ]
    grouped = with_columns(sketches, month=times.month_of("day")).groupingSets(
        grouping_sets, "source_system", "day", "month"
    )
    estimates = grouped.agg(
        *alias_columns(
            grain=labels.first_match(
                {"day": "grouping(day) = 0", "month": "grouping(month) = 0"}, "all"
            ),
            period_start="coalesce(day, month)",
            transaction_count="sum(transaction_count)",
            approx_users="hll_sketch_estimate(hll_union_agg(users))",
            approx_merchants="hll_sketch_estimate(hll_union_agg(merchants))",
        )
    )
    return estimates.drop("day", "month")


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per channel, category and month.

    Amounts are sketched as integer cents, so each estimate is an amount that occurs in the input.
    """
    valid_df = transactions.dropna(subset=["amount", "tx_timestamp"])
    grouped = valid_df.groupBy(
        "source_system",
        "category",
        *alias_columns(month_start=times.month_of("tx_timestamp")),
    )
    sketches = grouped.agg(
        *alias_columns(
            transaction_count="count(*)",
            cents=f"kll_sketch_agg_bigint(bigint(amount * 100), {KLL_K})",
        )
    )
    percentiles = {
        name: expr(f"kll_sketch_get_quantile_bigint(cents, {quantile}D) * 0.01").cast(
            AMOUNT
        )
        for name, quantile in PERCENTILES.items()
    }
    return with_columns(sketches, **percentiles).drop("cents")


def find_frequent_merchants(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find merchants with at least `min_share` of a channel's transactions, with approximate counts.

    The cutoff is 10% below `min_share` so that sketch error cannot cause false negatives. Per-task sketches are
    merged in two stages so that no single task receives all of them.
    """
    cutoff = 0.9 * min_share
    max_tracked = max(MAX_TRACKED_MERCHANTS, int(100 / min_share))
    bucketed = with_columns(
        transactions.where("merchant IS NOT NULL"), tasks="spark_partition_id() div 256"
    )
    partial_sketches = bucketed.groupBy("source_system", "tasks").agg(
        *alias_columns(
            sketch=f"approx_top_k_accumulate(merchant, {max_tracked})",
            payments="count(*)",
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {int(2 / cutoff)})"
    top_k = partial_sketches.groupBy("source_system").agg(
        *alias_columns(frequent=top_k_expr, channel_count="sum(payments)")
    )
    candidates = top_k.selectExpr(
        "source_system", "inline(frequent) AS (merchant, approx_count)", "channel_count"
    )
    return candidates.where(col("approx_count") >= col("channel_count") * cutoff)
