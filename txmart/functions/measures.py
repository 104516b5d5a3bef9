"""Monetary aggregates. Sums stay exact decimals; only means and ratios are cast to double."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txmart.schemas import TOTAL


def total(amount: str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return expr(f"cast(sum({amount}) AS {TOTAL.simpleString()})")


def sum_or_zero(amount: str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return expr(f"cast(coalesce(sum({amount}), 0) AS {TOTAL.simpleString()})")


def tally(count: str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return expr(f"coalesce(sum({count}), 0L)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return expr(
        f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"
    )


def amount_aggregates() -> dict[str, Column | str]:
    """Return the sum, mean, min and max aggregates of `amount` used by the fact tables."""
    return {
        "total_amount": total("amount"),
        "avg_amount": safe_divide("sum(amount)", "count(amount)"),
        "min_amount": "min(amount)",
        "max_amount": "max(amount)",
    }
