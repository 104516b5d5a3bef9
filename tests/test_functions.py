"""Tests for column expressions against Python equivalents, and for business rules at their boundary values."""

import csv
import io
from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql.functions import array

from tests.building import at, make_df
from txmart import schemas
from txmart.functions import labels, to_sql_literals, times
from txmart.functions.keys import json_hash_key, foreign_key, row_hash, surrogate_key
from txmart.functions.parsing import split_csv_line, unquote_csv_field, parse_value
from txmart.models.dimensions import build_date_dimension


def evaluate(spark, column, data_type: str, values) -> dict:
    """Evaluate an expression over column `x` and map each input value to its result."""
    return dict(
        make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select("x", column)
        .collect()
    )


def test_row_hash_preserves_null_positions_and_uses_canonical_formats(spark):
    df = make_df(
        spark,
        "a string, b string, c decimal(18,2), d timestamp_ntz",
        [("Zoë", None, Decimal("-0.5"), at("2025-06-01 03:30:14.250"))],
    )
    expected = md5("Zoë||-0.50|2025-06-01 03:30:14.25".encode()).hexdigest()
    assert df.select(row_hash("a", "b", "c", "d")).first()[0] == expected


def test_null_has_surrogate_key_but_no_foreign_key(spark):
    usd_key = md5(b"USD").hexdigest()
    null_key = md5(b"_null_").hexdigest()
    assert evaluate(spark, surrogate_key("x"), "string", ["USD", None]) == {
        "USD": usd_key,
        None: null_key,
    }
    assert evaluate(spark, foreign_key("x"), "string", ["USD", None]) == {
        "USD": usd_key,
        None: None,
    }


def test_json_hash_key_does_not_collide_on_nulls_or_delimiters(spark):
    pairs = list(product([None, "", "null", "a", "a-", "-a", '","'], repeat=2))
    assert make_df(spark, "a string, b string", pairs).select(
        json_hash_key("a", "b")
    ).distinct().count() == len(pairs)


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash", "\\'", "100%_", ""]
    assert list(spark.sql(f"SELECT {to_sql_literals(*values)}").first()) == values


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            schemas.AMOUNT,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "+7": Decimal(7),
                "0.004": 0,
            },
        ),
        (
            schemas.AMOUNT,
            dict.fromkeys(
                [" 1", "1\n", "1e3", ".5", "5.", "1,5", "NaN", "١٢", "9" * 16 + ".995"]
            ),
        ),
        (
            schemas.INT,
            {"+007": 7, "-2147483648": -(2**31), "2147483648": None, "4.0": None},
        ),
        (schemas.BOOLEAN, {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            schemas.TIME,
            {
                "2024-02-29": at("2024-02-29"),
                "2025-03-09T02:30:00.5+07:00": at("2025-03-09 02:30:00.5"),
            },
        ),
        (
            schemas.TIME,
            dict.fromkeys(
                ["2025-02-29", "2025-1-1", "2025-09-01Z", "2025-09-01T24:00:00", "now"]
            ),
        ),
    ],
)
def test_parse_value_enforces_strict_formats(as_if_large, kind, expected):
    assert evaluate(as_if_large, parse_value("x", kind), "string", expected) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(spark, quoting):
    def to_csv_line(record) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    records = list(
        product(
            ["a", " b ", ",", '"', '""', 'x","y', "雲" * 20000, "", "NULL", "Null"],
            repeat=2,
        )
    )
    expected = {
        to_csv_line(record): [
            None if field in ("", "NULL") else field for field in record
        ]
        for record in records
    }
    lines_df = make_df(spark, "x string", [(line,) for line in expected]).withColumn(
        "fields", split_csv_line("x")
    )
    assert (
        dict(
            lines_df.select(
                "x",
                array(unquote_csv_field("fields[0]"), unquote_csv_field("fields[1]")),
            ).collect()
        )
        == expected
    )


def test_split_csv_line_returns_null_for_malformed_quoting(spark):
    malformed_lines = [
        '"open',
        'a"b',
        '"a"b',
        '"a" ,b',
        ' "a"',
        '"a""',
        '"' + '""' * 20000,
    ]
    assert evaluate(
        spark, split_csv_line("x"), "string", malformed_lines
    ) == dict.fromkeys(malformed_lines)


def test_time_functions_ignore_session_time_zone(as_if_large):
    new_york_dst_gap = at("2025-03-09 02:37:10.25")
    df = make_df(as_if_large, "x timestamp_ntz", [(new_york_dst_gap,)]).withColumn(
        "instant", times.as_instant("x")
    )
    actual = df.select(
        times.hour_start("x"),
        times.time_bucket_start("x", timedelta(minutes=5)),
        times.month_start("x"),
        times.as_utc_time("instant"),
        times.seconds_between("TIMESTAMP_NTZ '2025-03-09 01:37:10'", "x"),
    ).first()
    assert actual == (
        at("2025-03-09 02:00"),
        at("2025-03-09 02:35"),
        at("2025-03-01"),
        new_york_dst_gap,
        3600.25,
    )


def test_time_bucket_size_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError):
        times.time_bucket_start("x", timedelta(minutes=7))


@pytest.mark.parametrize(
    "label, kind, expected",
    [
        (
            labels.age_group,
            "int",
            {
                -1: "18-24",
                24: "18-24",
                25: "25-34",
                64: "55-64",
                65: "65+",
                None: "65+",
            },
        ),
        (
            labels.region,
            "string",
            {
                "NY": "Northeast",
                "DC": "South",
                "TX": "Other",
                "ny": "Other",
                None: "Other",
            },
        ),
        (
            labels.transaction_tier,
            "int",
            {None: "low_value", 100: "low_value", 101: "medium_value"},
        ),
        (labels.transaction_tier, "int", {1000: "medium_value", 1001: "high_value"}),
        (
            labels.frequency_pattern,
            "int",
            {20: "occasional", 21: "regular", 50: "regular", 51: "frequent"},
        ),
        (
            labels.business_type,
            "string",
            {"Vargas": "automotive", "Gas & BANKS": "financial", "Café": "other"},
        ),
        (
            labels.category_group,
            "string",
            {"rent": "essential", "Rent": "other", None: "other"},
        ),
        (labels.currency_region, "string", {"MXN": "North America", "CAD": "Other"}),
        (
            labels.exchange_rate,
            "string",
            {"EUR": Decimal("0.85"), "eur": Decimal(1), None: Decimal(1)},
        ),
    ],
)
def test_labels_at_boundary_values(spark, label, kind, expected):
    assert evaluate(spark, label("x"), kind, expected) == expected


def test_date_dimension_matches_python_datetime(spark):
    def build_expected_row(day: date) -> tuple:
        fiscal_month = (day.month - 7) % 12 + 1
        return (
            *(
                md5(str(day).encode()).hexdigest(),
                day,
                day.year,
                (day.month + 2) // 3,
                day.month,
                f"{day:%b}",
            ),
            *(
                day.isocalendar().week,
                day.timetuple().tm_yday,
                day.isoweekday() % 7 + 1,
                f"{day:%a}",
            ),
            *(day.weekday() > 4, f"{day:%y%m%d}" in ("240101", "240704", "241225")),
            *(day.year + (day.month > 6), fiscal_month, (fiscal_month + 2) // 3),
        )

    assert build_date_dimension(spark).collect() == [
        build_expected_row(date(2024, 1, 1) + timedelta(days)) for days in range(1000)
    ]
