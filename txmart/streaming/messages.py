"""Decode and validate transaction messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace, when

from txmart.functions import labels, alias_columns
from txmart.functions.parsing import parse_value
from txmart.operators.projection import with_columns_evaluated_once, with_columns
from txmart.schemas import AMOUNT, TIME, TRANSACTION_COLUMNS

REQUIRED_KEYS = ("tx_id", "user_id", "amount", "currency", "merchant", "category")
PAYLOAD_KEYS = (*REQUIRED_KEYS, "timestamp")

# Matches a JSON string (possibly unterminated), or a number or null that isn't used as a key.
_JSON_SCALAR_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"?|((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|null))(?!\s*+:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NULL_SENTINEL = "'null|'"


def _parse_payload(payload_col: str) -> Column:
    """Parse the fields of a JSON payload without losing type information or precision.

    By default, from_json treats 12 and "12" the same, can't distinguish null from missing, converts numbers through
    a double and ignores trailing text. To avoid this, each scalar is first rewritten as a type-tagged string:
    "|text" for a string, "12.5|" for a number and "null|" for null. A sentinel object is then appended and must
    directly follow the payload object. Its key is untagged, so a payload can't forge it.
    """
    tagged_json = regexp_replace(payload_col, _JSON_SCALAR_PATTERN, '"$2|$1"')
    fields = ", ".join(f"`|{key}`: string" for key in PAYLOAD_KEYS)
    schema = f"items array<struct<{fields}, closing: boolean>>, corrupt string"
    return from_json(
        concat(lit('{"items": ['), tagged_json, lit(', {"closing": true}]}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _amount(tagged_col: str) -> Column:
    """Parse a tagged value as an amount. Tiny numbers short-circuit to 0, as rounding a huge exponent would hang."""
    number_text = f"substring_index({tagged_col}, '|', 1)"
    cast_expr = f"if(abs(try_cast({number_text} AS double)) < 0.001, 0, try_cast({number_text} AS {AMOUNT.simpleString()}))"
    is_string = expr(f"startswith({tagged_col}, '|')")
    return when(is_string, parse_value(f"substr({tagged_col}, 2)", AMOUNT)).otherwise(
        expr(cast_expr)
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages, adding `status`, the seven transaction fields and a `repaired` timestamp flag.

    The status is 'undecodable' if the payload isn't a single JSON object, 'missing_field' if a required key is
    missing, 'refused' if tx_id is null or a value has the wrong type, and 'ok' otherwise. Fields are populated only
    for 'ok' messages, and the payload is kept only for the rest. An unparseable timestamp falls back to the
    arrival time; a missing one stays null.
    """
    parsed = with_columns_evaluated_once(messages, _json=_parse_payload("payload"))
    tagged = with_columns(
        parsed, **{f"_{key}": f"get(_json.items, 0).`|{key}`" for key in PAYLOAD_KEYS}
    )
    typed = with_columns_evaluated_once(
        tagged,
        _value=_amount("_amount"),
        _time=parse_value("substr(_timestamp, 2)", TIME),
    )

    is_single_object = "_json.corrupt IS NULL AND size(_json.items) = 2 AND get(_json.items, 1).closing"
    type_mismatches = {key: f"NOT startswith(_{key}, '|')" for key in PAYLOAD_KEYS} | {
        "amount": "_value IS NULL"
    }
    has_type_mismatch = " OR ".join(
        f"(_{key} <> {_NULL_SENTINEL} AND {condition})"
        for key, condition in type_mismatches.items()
    )
    error_conditions = {
        "undecodable": f"(is_valid_utf8(payload) AND {is_single_object}) IS NOT TRUE",
        "missing_field": " OR ".join(f"_{key} IS NULL" for key in REQUIRED_KEYS),
        "refused": f"_tx_id = {_NULL_SENTINEL} OR {has_type_mismatch}",
    }
    field_exprs = {
        key: f"if(_{key} = {_NULL_SENTINEL}, NULL, substr(_{key}, 2))"
        for key in REQUIRED_KEYS
    } | {
        "amount": "_value",
        "tx_timestamp": f"if(_timestamp <> {_NULL_SENTINEL}, coalesce(_time, received_at), NULL)",
    }
    return with_columns_evaluated_once(
        typed, status=labels.first_match(error_conditions, "ok")
    ).select(
        *[name for name in messages.columns if name != "payload"],
        *alias_columns(payload="if(status = 'ok', NULL, payload)"),
        "status",
        *alias_columns(
            **{
                name: f"if(status = 'ok', {field_exprs[name]}, NULL)"
                for name in TRANSACTION_COLUMNS
            }
        ),
        *alias_columns(
            repaired=f"(status = 'ok' AND _timestamp <> {_NULL_SENTINEL} AND _time IS NULL) IS TRUE"
        ),
    )
