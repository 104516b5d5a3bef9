"""Deterministic hash keys. They depend only on the input values, so they are stable across builds and tables."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, md5, to_json


def _md5_concat(
    columns: tuple[str, ...], separator: str, null_placeholder: str
) -> Column:
    string_exprs = ", ".join(
        f"coalesce(cast({column} AS string), '{null_placeholder}')"
        for column in columns
    )
    return expr(f"md5(concat_ws('{separator}', {string_exprs}))")


def row_hash(*columns: str) -> Column:
    """Return the MD5 of the values joined by '|'. Nulls become empty strings, so the hash is never null."""
    return _md5_concat(columns, "|", "")


def surrogate_key(*columns: str) -> Column:
    """Return a dimension's surrogate key: the MD5 of the business key columns joined by '-', with '_null_' for nulls."""
    return _md5_concat(columns, "-", "_null_")


def foreign_key(column: str) -> Column:
    """Return the surrogate key that a fact column references. A null input gives null, which matches no dimension row."""
    return expr(f"md5(cast({column} AS string))")


def json_hash_key(*columns: str) -> Column:
    """Return a hash key for free-text columns. Values are JSON-encoded, so separators and nulls cannot cause collisions."""
    return md5(to_json(array(*columns)))


def match_text(text: str) -> Column:
    """Normalise text for matching by trimming and lowercasing it."""
    return expr(f"lower(trim({text}))")
