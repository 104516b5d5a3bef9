"""Transaction data marts per business unit, each in its own directory so that access can be granted by unit."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txmart import rules
from txmart.functions import labels, alias_columns, times
from txmart.operators.joins import lookup_join
from txmart.operators.projection import union_all, with_columns
from txmart.scratch import workspace
from txmart.session import run_in_parallel
from txmart.warehouse import Table, Warehouse

_USER_DIMENSION_COLUMNS = ("user_key", "customer_tier", "age_group", "region")


def build_unit_transactions(
    transactions: DataFrame, merchants: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich each transaction with its business unit and its category, merchant, date and user attributes."""
    merchant_attributes = merchants.selectExpr(
        "merchant_id AS merchant", "business_type", "risk_rating"
    )
    df = lookup_join(
        transactions, merchant_attributes, ["merchant"], ["tx_id"], equals="<=>"
    )
    df = lookup_join(
        df,
        users.select("user_id", *_USER_DIMENSION_COLUMNS),
        ["user_id"],
        ["tx_id"],
        count_in=transactions,
    )
    calendar_day = when(
        times.in_calendar("tx_timestamp"), times.to_date("tx_timestamp")
    )
    df = with_columns(
        df, category_group=labels.category_group("category"), calendar_day=calendar_day
    )
    return with_columns(df, **times.fiscal_periods("calendar_day")).select(
        *alias_columns(business_unit=labels.business_unit("category_group")),
        *(
            "source_system",
            "tx_id",
            "tx_timestamp",
            "amount",
            "currency",
            "merchant",
            "category",
            "category_group",
        ),
        *(
            "business_type",
            "risk_rating",
            "fiscal_year",
            "fiscal_quarter",
            *_USER_DIMENSION_COLUMNS,
        ),
    )


def publish_units(warehouse: Warehouse, df: DataFrame) -> None:
    """Overwrite each unit's table with its partition of the `build_unit_transactions` output, even if empty."""
    with workspace(warehouse.spark) as scratch:
        partitioned = scratch.store(df, "business_unit")
        unit_dfs = {
            unit: partitioned.where(col("business_unit") == unit)
            for unit in rules.ALL_BUSINESS_UNITS
        }
        run_in_parallel(
            warehouse.spark,
            [
                partial(_get_unit_table(warehouse, unit).replace, unit_df)
                for unit, unit_df in unit_dfs.items()
            ],
        )


def read_units(warehouse: Warehouse, units: Iterable[str]) -> DataFrame:
    """Read the transactions of one or more business units without accessing any other unit's directory."""
    return union_all(
        _get_unit_table(warehouse, unit).read() for unit in dict.fromkeys(units)
    )


def _get_unit_table(warehouse: Warehouse, unit: str) -> Table:
    if unit not in rules.ALL_BUSINESS_UNITS:
        raise ValueError(f"there is no business unit {unit!r}")
    return warehouse[f"{unit}_transactions"]
