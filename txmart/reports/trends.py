"""Transaction volume trends by hour, day, month and fiscal period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from txmart.functions import labels, alias_columns, times
from txmart.functions.measures import total, sum_or_zero
from txmart.operators.dedup import top_n_per_key
from txmart.operators.projection import with_columns
from txmart.reports.rollups import (
    previous_month_value,
    user_rollup_aggregates,
    aggregate_per_user,
)

FISCAL_LEVELS = {
    "year": "fiscal_year",
    "quarter": "fiscal_quarter",
    "group": "category_group",
    "category": "category",
}


def volume_by_hour(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate transaction count, user count and amount by hour and region. Unknown users have a null region."""
    valid_df = transactions.where("tx_timestamp IS NOT NULL")
    user_hours = aggregate_per_user(
        valid_df, transaction_hour=times.hour_start("tx_timestamp")
    )
    return (
        user_hours.join(users, "user_id", "left")
        .groupBy("transaction_hour", "region")
        .agg(*user_rollup_aggregates())
    )


def trending_categories(
    transactions: DataFrame, users: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top categories per region and month by month-over-month increase in transaction count."""
    valid_df = transactions.dropna(subset=["tx_timestamp", "category"])
    user_spend = aggregate_per_user(
        valid_df, "category", month_start=times.month_of("tx_timestamp")
    ).join(users, "user_id")
    counts = user_spend.groupBy("region", "month_start", "category").agg(
        *alias_columns(transaction_count="sum(payments)")
    )
    prev_count = coalesce(
        previous_month_value("transaction_count", "region", "category"), lit(0)
    )
    deltas = with_columns(
        with_columns(counts, previous_count=prev_count),
        count_gain="transaction_count - previous_count",
    )
    growing = deltas.where("count_gain > 0")
    ranked = top_n_per_key(
        growing,
        ["region", "month_start"],
        ["count_gain DESC", "category"],
        top_n,
        "trend_rank",
    )
    return ranked.selectExpr(
        "region",
        "month_start",
        "trend_rank",
        "* EXCEPT (region, month_start, trend_rank)",
    )


def fiscal_category_report(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount by category, with category group, fiscal quarter and year subtotals."""
    valid_df = transactions.where(times.in_calendar("tx_timestamp"))
    daily_totals = valid_df.groupBy(
        "category", *alias_columns(day=times.to_date("tx_timestamp"))
    ).agg(*alias_columns(payments="count(*)", amount="sum(amount)"))
    enriched = with_columns(
        daily_totals,
        category_group=labels.category_group("category"),
        **times.fiscal_periods("day"),
    )
    level_cases = {
        level: f"grouping({column}) = 0"
        for level, column in reversed(FISCAL_LEVELS.items())
    }
    report = enriched.rollup(*FISCAL_LEVELS.values()).agg(
        *alias_columns(
            transaction_count="sum(payments)",
            total_amount=total("amount"),
            row_level=labels.first_match(level_cases),
        )
    )
    return report.where("row_level IS NOT NULL").selectExpr(
        "row_level", "* EXCEPT (row_level)"
    )


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Build a gap-filled daily time series per category, with moving averages and week-over-week change.

    Only dates in the business calendar are included, which bounds the length of each series.
    """
    valid_df = transactions.where("category IS NOT NULL").where(
        times.in_calendar("tx_timestamp")
    )
    daily_totals = valid_df.groupBy(
        "category", *alias_columns(day=times.to_date("tx_timestamp"))
    ).agg(*alias_columns(payments="count(*)", amount=sum_or_zero("amount")))
    ranges = with_columns(
        daily_totals,
        last_quiet_day="coalesce(lead(day) OVER (PARTITION BY category ORDER BY day) - 1, day)",
    )
    series = ranges.selectExpr(
        "*",
        "explode(sequence(unix_date(day), unix_date(last_quiet_day))) AS day_number",
    ).select(
        "category",
        *alias_columns(
            full_date="date_from_unix_date(day_number)",
            is_weekend=times.is_weekend("full_date"),
            transaction_count="if(full_date = day, payments, 0)",
            total_amount="if(full_date = day, amount, 0)",
        ),
    )
    window = "PARTITION BY category ORDER BY full_date"
    moving_averages = {
        f"avg_amount_{num_days}d": f"double(sum(total_amount) OVER ({window} ROWS {num_days - 1} PRECEDING)) / {num_days}"
        for num_days in (7, 28)
    }
    prev_week_count = f"lag(transaction_count, 7, 0) OVER ({window})"
    return with_columns(
        series,
        **moving_averages,
        weekly_change=f"transaction_count - {prev_week_count}",
    )


def calendar_activity(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Join daily transaction count, user count and amount to the date dimension, filling missing days with zeros."""
    daily_totals = transactions.groupBy(
        *alias_columns(full_date=times.to_date("tx_timestamp"))
    ).agg(
        *alias_columns(
            transaction_count="count(*)",
            user_count="count(DISTINCT user_id)",
            total_amount=total("amount"),
        )
    )
    measures = [f"coalesce({name}, 0) AS {name}" for name in daily_totals.columns[1:]]
    return date_dim.join(daily_totals, "full_date", "left").selectExpr(
        *date_dim.columns, *measures
    )
