"""Helpers for adding columns, unioning DataFrames and grouping while preserving empty groups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline, struct

from txmart.functions import alias_columns
from txmart.schemas import TEXT, make_schema
from txmart.session import create_local_df


def with_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Append columns. Each expression may reference the columns added before it."""
    return df.select("*", *alias_columns(**columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst's predicate pushdown inlines a projection's expressions into the filter, which would re-parse
    a line for every field the filter reads. Wrapping the expressions in a generator prevents this.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def group_by_with_empty_groups(
    df: DataFrame, key: Sequence[str], expected_groups: Iterable[Sequence[str]]
) -> GroupedData:
    """Group by string columns, adding a row of nulls to each of `expected_groups` so that it appears even if empty."""
    placeholders = create_local_df(
        df.sparkSession, expected_groups, make_schema(**dict.fromkeys(key, TEXT))
    ).coalesce(1)
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy(*key)
