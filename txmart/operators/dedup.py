"""Deduplication and top-N-per-key operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txmart.operators.joins import Sieve, hash_keys


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in sort order, numbered from 1 in `rank_col`.

    `order_by` takes SQL sort expressions such as "loaded_at DESC". Null is treated as a regular key value.
    Spark plans this as a window group limit on both sides of the shuffle, so each input partition shuffles
    at most `n` rows per key, regardless of skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_n_per_key(df, key_cols, order_by, 1, "_position").drop("_position")


def repeated_keys(keys: DataFrame) -> Sieve:
    """Build a filter that matches the duplicate keys in `keys`. Only the key hashes are shuffled."""
    return Sieve.of_digests(
        hash_keys(keys).groupBy("digest").count().where("count > 1"), keys.columns
    )


def deduplicate_candidates(
    df: DataFrame, key_filter: Sieve, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, shuffling only rows that match `key_filter`, which must cover all duplicate keys."""
    return key_filter.others(df).unionByName(
        first_per_key(key_filter.suspects(df), key_filter.on, order_by)
    )
