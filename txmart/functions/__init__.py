"""Column expressions that use only Spark built-ins and are independent of the session time zone.

A `str` argument can be a column name or any SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [
        expr(f"{column} AS {name}") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def to_sql_literals(*values: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
