"""Tests for message decoding against Python's JSON parser. Malformed and adversarial payloads are synthetic."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from tests.building import at, make_df, message, payload
from txmart import schemas
from txmart.sources.topic import from_kafka_records
from txmart.streaming.messages import PAYLOAD_KEYS, REQUIRED_KEYS, decode

VALID_PAYLOAD = payload(
    "t",
    merchant='Zoë\'s "a|b" \\',
    timestamp="2025-09-01T10:00:00Z",
    extra=[1, {"tx_id": None}],
)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def expected_outcome(text: str) -> tuple:
    """Return the expected decode status and required field values for a payload."""
    null_fields = [None] * len(REQUIRED_KEYS)
    try:
        fields = json.loads(
            text,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "undecodable", *null_fields
    if not fields.keys() >= set(REQUIRED_KEYS):
        return "missing_field", *null_fields
    amount = fields.pop("amount")
    if isinstance(amount, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", amount):
        amount = Decimal(amount)
    is_valid_amount = (
        amount is None
        or isinstance(amount, Decimal)
        and abs(amount) < 10**16 - Decimal("0.005")
    )
    if (
        not is_valid_amount
        or fields["tx_id"] is None
        or not all(isinstance(fields.get(key), str | None) for key in PAYLOAD_KEYS)
    ):
        return "refused", *null_fields
    fields["amount"] = amount and amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return "ok", *[fields[key] for key in REQUIRED_KEYS]


def assert_matches_python_decoder(spark, payloads: list[str]) -> None:
    messages_df = make_df(
        spark,
        schemas.MESSAGE,
        [message(offset, text) for offset, text in enumerate(payloads)],
    )
    decoded_rows = (
        decode(messages_df)
        .orderBy("topic_offset")
        .select("status", *REQUIRED_KEYS)
        .collect()
    )
    for text, row in zip(payloads, decoded_rows, strict=True):
        assert tuple(row) == expected_outcome(text), text


def test_decode_handles_all_value_types_for_each_key(spark):
    values = """null "null" "null|" "" "|" true "true" 0 -0 12 "12" "+1.005" "1e2" 1.005 -1005e-3 1E+2 1e-400 1e400
        9999999999999999.994 9999999999999999.995 0.00499999999999999999999999999999999999999999 01 1. .5 +1 NaN
        [] {} ["a"] {"x":1,"x":2} 'a' "\\u0041\\n" "\\ud83d\\ude00" "\\q" "\\\\" nullx"""
    payloads = [
        f'{VALID_PAYLOAD[:-1]}, "{key}": {value}}}'
        for key in PAYLOAD_KEYS
        for value in values.split()
    ]
    assert_matches_python_decoder(spark, payloads)


def test_decode_requires_single_complete_json_object(spark):
    suffixes = [
        "",
        " \n",
        " x",
        ",",
        "}",
        "]",
        VALID_PAYLOAD,
        f",{VALID_PAYLOAD}",
        ', {"closing": true}]}',
        f'], "items": [{VALID_PAYLOAD}',
    ]
    invalid_payloads = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "{1: 2}",
        "{null: 2}",
        f"[{VALID_PAYLOAD}]",
        f"\ufeff{VALID_PAYLOAD}",
    ]
    escaped_key_payload = VALID_PAYLOAD.replace("tx_id", "\\u0074x_id")
    assert_matches_python_decoder(
        spark,
        [VALID_PAYLOAD + suffix for suffix in suffixes]
        + invalid_payloads
        + [escaped_key_payload],
    )


def test_decode_handles_truncated_and_fuzzed_payloads(spark):
    rng = Random(5)

    def mutate_payload() -> str:
        position = rng.randrange(len(VALID_PAYLOAD))
        return (
            VALID_PAYLOAD[:position]
            + rng.choice(["", *'"\\{}[]:,|e0.- \t'])
            + VALID_PAYLOAD[position + rng.randrange(3) :]
        )

    assert_matches_python_decoder(
        spark,
        [VALID_PAYLOAD[:end] for end in range(len(VALID_PAYLOAD))]
        + [mutate_payload() for _ in range(3000)],
    )


def test_invalid_timestamp_falls_back_to_arrival_time_and_missing_stays_null(spark):
    arrival_time = at("2025-09-02 08:00")
    payloads = [
        payload("t", timestamp=timestamp)
        for timestamp in ("2025-09-01T10:00:00+07:00", "yesterday", "", None)
    ]
    rows = [
        message(offset, text, arrival_time)
        for offset, text in enumerate([*payloads, payload("t")])
    ]
    decoded_df = (
        decode(make_df(spark, schemas.MESSAGE, rows))
        .orderBy("topic_offset")
        .select("tx_timestamp", "repaired")
    )
    assert (
        decoded_df.collect()
        == [(at("2025-09-01 10:00"), False)]
        + [(arrival_time, True)] * 2
        + [(None, False)] * 2
    )


def test_converts_kafka_records_to_messages_with_utc_timestamps(as_if_large):
    rows = [
        (3, 7, b"t", VALID_PAYLOAD.encode()),
        (3, 8, None, VALID_PAYLOAD.encode().replace(b"ann", b"\xff")),
    ]
    records_df = make_df(
        as_if_large, "partition int, offset long, key binary, value binary", rows
    )
    messages_df = from_kafka_records(
        records_df.selectExpr("*", "TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp")
    )
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MESSAGE
    ]
    assert messages_df.first() == (3, 7, at("2025-03-09 02:30"), "t", VALID_PAYLOAD)
    assert [row.status for row in decode(messages_df).collect()] == [
        "ok",
        "undecodable",
    ]
