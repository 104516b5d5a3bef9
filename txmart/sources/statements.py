"""Read PDF statements as CSV-style transaction lines. See `pdf_text.table_lines` for the expected layout."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txmart.session import pickle_by_value
from txmart.sources import pdf_text
from txmart.sources.landing import LandedFile, read_parts

COLUMN_HEADERS = (
    "Transaction",
    "User",
    "Amount",
    "Currency",
    "Merchant",
    "Category",
    "Time",
)
# Columns whose text may wrap across multiple lines.
MULTILINE_COLUMNS = ("Merchant", "Category")


def read_statement_lines(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Extract table rows from PDF statements in the `landing.read_lines` schema, with column titles as the header."""
    documents = read_parts(
        spark.read.format("binaryFile"), files, "length AS bytes", "content"
    )
    extract_lines = partial(
        pickle_by_value(pdf_text.with_table_lines),
        titles=COLUMN_HEADERS,
        wrapping=MULTILINE_COLUMNS,
    )
    tables = documents.mapInArrow(
        extract_lines,
        "bytes long, file_name string, part int, lines array<string>, fault string",
    )
    return tables.selectExpr("*", "posexplode(lines) AS (place, line_text)").selectExpr(
        "file_name",
        "part",
        "0L AS block",
        "bigint(place) AS position",
        "if(place = 0 AND fault IS NULL, bytes, 0) AS bytes",
        "line_text",
        "fault",
    )
