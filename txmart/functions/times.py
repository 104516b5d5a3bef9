"""Date and time arithmetic on wall-clock timestamps (timestamp_ntz).

Spark's date_trunc and timestampdiff convert a timestamp_ntz through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, expr, lit, month, quarter, year

from txmart import rules

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive datetime to a timestamp_ntz literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def to_date(ts: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"cast({ts} AS date)")


def month_of(ts: str) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return expr(f"trunc(cast({ts} AS date), 'month')")


def day_start(ts: str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(ts).cast("timestamp_ntz")


def month_start(ts: str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return month_of(ts).cast("timestamp_ntz")


def time_bucket_start(ts: str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket. `duration` must be whole seconds and divide a day evenly."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if remainder or seconds < 1 or timedelta(days=1) % duration:
        raise ValueError(f"slots of {duration} do not divide a day into whole seconds")
    bucket_index = (
        f"(hour({ts}) * 3600 + minute({ts}) * 60 + second({ts})) div {seconds}"
    )
    return expr(
        f"cast(cast({ts} AS date) AS timestamp_ntz) + ({bucket_index}) * {interval_literal(duration)}"
    )


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"cast(cast({ts} AS date) AS timestamp_ntz) + hour({ts}) * INTERVAL 1 HOUR"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return expr(f"cast(cast({end} - ({start}) AS decimal(19,6)) AS double)")


def as_instant(ts: str) -> Column:
    """Interpret a timestamp_ntz as UTC and convert it to the timestamp type that watermarks require."""
    return expr(f"timestamp_seconds(cast({ts} - {_EPOCH} AS decimal(19,6)))")


def as_utc_time(instant: str) -> Column:
    """Convert an instant to its UTC wall-clock time; the inverse of `as_instant`."""
    return expr(
        f"{_EPOCH} + unix_micros({instant}) * {interval_literal(timedelta(microseconds=1))}"
    )


def in_calendar(ts: str) -> Column:
    """Check whether a timestamp's date is within the business calendar."""
    return expr(
        f"cast({ts} AS date) BETWEEN DATE '{rules.CALENDAR_START}' AND DATE '{rules.CALENDAR_END}'"
    )


def day_of_week(ts: str) -> Column:
    """Return the day of the week, from 1 for Sunday to 7 for Saturday."""
    return expr(f"dayofweek(cast({ts} AS date))")


def is_weekend(ts: str) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return day_of_week(ts).isin(1, 7)


def fiscal_periods(date_col: str) -> dict[str, Column]:
    """Return the fiscal year, month and quarter. A fiscal year is named after the calendar year in which it ends."""
    shifted_date = add_months(date_col, (13 - rules.FISCAL_YEAR_START_MONTH) % 12)
    return {
        "fiscal_year": year(shifted_date),
        "fiscal_month": month(shifted_date),
        "fiscal_quarter": quarter(shifted_date),
    }


def month_partition(ts: str) -> Column:
    """Return the monthly partition value, such as 202506. Nulls and dates before the calendar start map to 0."""
    date_expr = f"cast({ts} AS date)"
    return expr(
        f"if({date_expr} >= DATE '{rules.CALENDAR_START}', year({date_expr}) * 100 + month({date_expr}), 0)"
    )


def day_partition(ts: str) -> Column:
    """Return the daily partition value, such as 20250630."""
    return expr(f"year({ts}) * 10000 + month({ts}) * 100 + day({ts})")


def within_range_of(
    ts: str,
    reference_df: DataFrame,
    margin: timedelta = timedelta(0),
    open_ended: bool = False,
) -> Column:
    """Check whether a timestamp is between the min and max of the single-column `reference_df`, widened by `margin`.

    The bounds are collected eagerly and inlined as literals, so predicate pushdown can skip files and row groups.
    """
    (column,), margin_interval = reference_df.columns, interval_literal(margin)
    bounds = reference_df.selectExpr(
        f"string(min({column}) - {margin_interval})",
        f"string(max({column}) + {margin_interval})",
    ).first()
    lower_bound, upper_bound = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return (
        col(ts) >= lower_bound
        if open_ended
        else col(ts).between(lower_bound, upper_bound)
    )
