"""Forecast daily transaction counts per category.

A linear trend is fitted to each category's weekly totals, with more weight on recent weeks. The trend predicts
future weekly totals, which are split across days by the category's day-of-week seasonality. All categories are
fitted in a single aggregation.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from txmart.functions import alias_columns
from txmart.functions.times import to_date
from txmart.operators.projection import with_columns
from txmart.scratch import materialize

# Half-life of the exponentially decaying weights in the trend fit.
HALF_LIFE_WEEKS = 10
# Transaction count at which a category's own day-of-week seasonality has the same weight as the global prior.
WEEKDAY_PRIOR_WEIGHT = 500
BASELINE_DAYS = 28

_PAYMENTS_BY_WEEKDAY = f"array({', '.join(f'sum(if(weekday(day) = {day}, payments, 0))' for day in range(7))})"


def _trend_aggregates(num_weeks: int) -> dict[str, Column]:
    """Return aggregates of daily counts for the trend's `level` in the last week and its `slope` per week.

    A weighted least-squares fit is linear in the weekly totals, with coefficients that depend only on the
    number of weeks. Each parameter is therefore one weighted sum, in which a week without rows correctly counts as 0.
    """
    week_lags = np.arange(num_weeks)
    sqrt_weights = np.sqrt(0.5 ** (week_lags / HALF_LIFE_WEEKS))
    design_matrix = np.column_stack([np.ones(num_weeks), -week_lags])
    level_coefficients, slope_coefficients = (
        np.linalg.pinv(design_matrix * sqrt_weights[:, None]) * sqrt_weights
    ).tolist()

    def weighted_sum(coefficients: list[float]) -> Column:
        coefficient_array = (
            f"array({', '.join(f'{coefficient!r}D' for coefficient in coefficients)})"
        )
        return expr(
            f"coalesce(sum(payments * get({coefficient_array}, int(days_back div 7))), 0)"
        )

    return {
        "level": weighted_sum(level_coefficients),
        "slope": weighted_sum(slope_coefficients),
    }


def _fit(history_df: DataFrame, num_weeks: int) -> DataFrame:
    """Return one row per category with its trend, day-of-week shares and recent daily mean."""
    category_stats_df = history_df.groupBy("category").agg(
        *alias_columns(
            **_trend_aggregates(num_weeks),
            by_weekday=_PAYMENTS_BY_WEEKDAY,
            overall="sum(payments)",
            baseline_count=f"sum(if(days_back < {BASELINE_DAYS}, payments, 0)) / {BASELINE_DAYS}",
        )
    )
    global_stats_df = history_df.agg(
        *alias_columns(by_weekday=_PAYMENTS_BY_WEEKDAY, overall="sum(payments)")
    )
    global_shares = global_stats_df.selectExpr(
        "transform(by_weekday, payments -> payments / overall)"
    ).scalar()
    smoothing_expr = f"(own, common) -> (own + {WEEKDAY_PRIOR_WEIGHT} * common) / (overall + {WEEKDAY_PRIOR_WEIGHT})"
    with_prior_df = category_stats_df.withColumn("common_shares", global_shares)
    return with_columns(
        with_prior_df,
        weekday_shares=f"zip_with(by_weekday, common_shares, {smoothing_expr})",
    )


def forecast_volume(
    transactions_df: DataFrame,
    train_start: date,
    train_end: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Fit on `train_start` to `train_end` and forecast the following days, alongside a flat baseline and actual counts."""
    num_weeks = ((train_end - train_start).days + 1) // 7
    if num_weeks < 1:
        raise ValueError("a forecast needs at least one week to learn from")
    dated_df = with_columns(
        transactions_df.where("category IS NOT NULL"), day=to_date("tx_timestamp")
    )
    in_range_df = dated_df.where(
        col("day").between(train_start, train_end + timedelta(horizon_days))
    )
    daily_counts_df = materialize(
        in_range_df.groupBy("category", "day").agg(*alias_columns(payments="count(*)"))
    )
    history_df = with_columns(
        daily_counts_df, days_back=datediff(lit(train_end), "day")
    ).where("days_back >= 0")

    # The level is centred on the middle of the last training week, three days before its end.
    forecast_df = with_columns(
        _fit(history_df, num_weeks).selectExpr(
            "*", f"explode(sequence(1, {horizon_days})) AS ahead"
        ),
        day=date_add(lit(train_end), "ahead"),
        week_total="greatest(level + slope * (ahead + 3) / 7, 0)",
    )
    return forecast_df.join(daily_counts_df, ["category", "day"], "left").selectExpr(
        "category",
        "day AS forecast_date",
        "week_total * weekday_shares[weekday(day)] AS forecast_count",
        "baseline_count",
        "coalesce(payments, 0) AS actual_count",
    )
