"""Strict text parsers. They return null for malformed input and never fail a task.

Spark's built-in casts and CSV reader are lenient: they trim, infer and repair. The loader must
explicitly accept or reject every line, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from txmart import rules
from txmart.functions import to_sql_literals
from txmart.schemas import AMOUNT, BOOLEAN, INT, TIME

# A date with an optional time, which may have up to six fractional digits and a zone offset.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?))(?:Z|[+-]\d\d:\d\d)?\z"
_TYPE_PATTERNS = {
    AMOUNT: r"\A[+-]?\d++(?:\.\d++)?\z",
    INT: r"\A[+-]?\d++\z",
    BOOLEAN: r"(?i)\A(?:true|false)\z",
}

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def parse_value(text: str, data_type: DataType) -> Column:
    """Parse text as the given data type.

    Amounts are rounded half away from zero. Timestamps keep their wall-clock time; any zone offset is ignored.
    """
    if data_type == TIME:
        return expr(
            f"try_cast(regexp_extract({text}, {to_sql_literals(_ISO_TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"
        )
    if data_type in _TYPE_PATTERNS:
        return expr(
            f"if({text} RLIKE {to_sql_literals(_TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type.simpleString()}), NULL)"
        )
    return expr(text)


def split_csv_line(line: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return expr(f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {to_sql_literals(_CSV_RECORD_PATTERN)} THEN regexp_extract_all(',' || {line}, {to_sql_literals(f",({_CSV_FIELD_PATTERN})")}, 1)
    END""")


def unquote_csv_field(field: str) -> Column:
    """Unquote a CSV field. Return null for any null token, quoted or not."""
    null_tokens = [
        variant for token in rules.NULL_TOKENS for variant in (token, f'"{token}"')
    ]
    return expr(f"""CASE
        WHEN {field} IN ({to_sql_literals(*null_tokens)}) THEN NULL
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END""")
