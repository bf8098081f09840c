"""Tests for JSON message decoding and encoding. The malformed messages are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest

from saleslens.plans.quality.profiles import count_json_fields
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources.messages import (
    decode_payments,
    encode_payments,
    inspect_payments,
    with_current_payment_date,
)
from tests.compare import assert_rows, collect_rows
from tests.samples import message, make_messages_df, make_payment, make_payments_df

NOON = datetime(2024, 7, 1, 12, tzinfo=UTC)

# Pairs of (raw payload, expected non-null fields).
DECODE_CASES = [
    (None, {}),
    (b"", {}),
    (b"null", {}),
    (b"some prose", {}),
    (b'[{"amount": 1}]', {}),
    (b'{"amount": 1, "country": "Ur"', {}),
    (b"{'amount': 1}", {}),
    (b'{"amount": NaN, "country": "Ur"}', {}),
    (b' {"amount": 1} and more', {"amount": 1.0}),
    (b'{"Amount": 1, "card": {"amount": 2}, "city": ""}', {"city": ""}),
    (b'{"country": "A", "country": "B"}', {"country": "B"}),
    (b'{"amount": 1, "amount": "x", "city": "Ard"}', {"city": "Ard"}),
    (b'{"amount": 1, "\\u0061mount": true}', {}),
    (b'{"amount": 1e400, "payment_id": []}', {"amount": math.inf}),
    (b'{"amount": "x", "amount": 1}', {"amount": 1.0}),
    (b'{"amount": 1, "amount": null}', {}),
    (b'{"amount": {"value": 1}, "city": "Ard"}', {"city": "Ard"}),
    (b'{"amount": "7.5", "payment_id": 4.7, "customer_id": 3}', {"customer_id": 3}),
    (b'{"amount": "NaN", "payment_id": "4", "customer_id": true}', {}),
    (b'{"amount": -1e39, "payment_id": ""}', {"amount": -math.inf}),
    (b'{"amount": 16777217}', {"amount": 16777216.0}),
    (b'{"payment_id": 9223372036854775807}', {"payment_id": 2**63 - 1}),
    (b'{"payment_id": 9223372036854775808, "amount": 2}', {"amount": 2.0}),
    (b'{"payment_date": "2024-07-01T12:00:00"}', {"payment_date": NOON}),
    (b'{"payment_date": "2024-07-01 14:00:00+02:00"}', {"payment_date": NOON}),
    (b'{"payment_date": "2024-07-01T08:30:00-0330"}', {"payment_date": NOON}),
    (
        b'{"payment_date": "2024-07-01T12:00:00.000005Z"}',
        {"payment_date": NOON.replace(microsecond=5)},
    ),
    (b'{"payment_date": 1719835200}', {"payment_date": NOON}),
    (b'{"payment_date": "12:00:00"}', {}),
    (b'{"payment_date": "2024-07-01T14:00+02:00"}', {"payment_date": NOON}),
    (b'{"payment_date": "2024-07-01 12:00"}', {"payment_date": NOON}),
    (b'{"payment_date": "2024-07-01T13:00:00.0000000001+01"}', {"payment_date": NOON}),
    (b'{"payment_date": "2024-07-01"}', {"payment_date": NOON.replace(hour=0)}),
    (b'{"payment_date": "2024-07-0112:00:00"}', {}),
    (b'{"payment_date": "2024-07-01T 12:00:00"}', {}),
    (b'{"payment_date": "2024-07-01T12:00:00ZZ"}', {}),
    (b'{"payment_date": 1719835200000000}', {}),
    (b'{"payment_date": "1719835200"}', {}),
    (b'{"payment_date": 1719835200.0}', {}),
    (b'{"payment_date": 1719835200, "payment_date": [1]}', {}),
    (b'{"city": 1.50, "country": -1e400}', {"city": "1.50", "country": "-1e400"}),
    (b'{"city": 0.12345678901234567890123}', {"city": "0.12345678901234567890123"}),
    (b'{"city": "1.50 \\"2\\" \\\\", "a": {"city": 3.0}} 4', {"city": '1.50 "2" \\'}),
    (b'{"payment_date": "2024-02-30T12:00:00"}', {}),
    (
        b'{"city": 5, "district": {"a": [1, 2]}}',
        {"city": "5", "district": '{"a":[1,2]}'},
    ),
    (b'{"city": [1.50, -1e400, "2.0", null]}', {"city": '[1.50,-1e400,"2.0",null]'}),
    (
        b'{"city": {"|": "1|", "": "\\"|", "x": 0.10}}',
        {"city": '{"|":"1|","":"\\"|","x":0.10}'},
    ),
    (b'{"city": "[\\"|a\\",\\n\\"1.0|\\"]", "|city": 1}', {"city": '["|a",\n"1.0|"]'}),
    (b'{"country": "U\xffr \\u00e9"}', {"country": "U�r é"}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    messages = make_messages_df(spark, [message(value) for value, _ in DECODE_CASES])
    rows = decode_payments(messages, keep=["msg_value"]).toArrow().to_pylist()
    return {row.pop("msg_value"): row for row in rows}


@pytest.mark.parametrize(
    ("value", "fields"), DECODE_CASES, ids=[repr(value) for value, _ in DECODE_CASES]
)
def test_decodes_expected_fields(value, fields, decoded):
    assert decoded[value] == dict.fromkeys(PAYMENT_FIELDS) | fields


def test_decoding_field_subset_matches_full_decode(spark, decoded):
    messages = make_messages_df(spark, [message(value) for value in decoded])
    assert_rows(
        decode_payments(messages, ["amount", "country"], keep=["msg_value"]),
        [(value, row["amount"], row["country"]) for value, row in decoded.items()],
    )


def test_encoding_keys_by_payment_id_and_omits_nulls(spark):
    payments = make_payments_df(
        spark, [make_payment(2**40, district=None), dict.fromkeys(make_payment())]
    )
    expected_json = (
        '{"payment_id":1099511627776,"customer_id":7,"amount":5.0,'
        '"payment_date":"2024-09-01T00:00:00.000Z","city":"Ard","country":"Orvia"}'
    )
    assert_rows(
        encode_payments(payments), [("1099511627776", expected_json), (None, "{}")]
    )


def test_extreme_amounts_and_special_characters_round_trip(spark):
    amounts = [math.inf, -math.inf, math.nan, 0.1, 3.4e38, 1e-45]
    text = '"amount":"Infinity" \\ \n\x00 \U0001f30d'
    payments = make_payments_df(
        spark, [make_payment(amount=amount, city=text) for amount in amounts]
    )
    received = inspect_payments(
        encode_payments(payments).selectExpr("*", "'any' AS topic")
    )
    assert_rows(received.select(*PAYMENT_FIELDS), collect_rows(payments))


def test_with_current_payment_date_overwrites_column_and_moves_it_last(spark):
    start_time = datetime.now(UTC).replace(microsecond=0)
    [(_, value)] = collect_rows(
        encode_payments(
            with_current_payment_date(make_payments_df(spark, [make_payment()]))
        )
    )
    last_field, last_value = json.loads(value).popitem()
    assert last_field == "payment_date"
    assert start_time <= datetime.fromisoformat(last_value) <= datetime.now(UTC)


def test_count_json_fields_uses_type_of_last_value(spark):
    values = [
        '{"a": 5, "b": "5", "c": {"a": true}, "": [1]}',
        '{"a": "x", "a": -0.5, "b": "null", "c": false} tail',
        '{"a": null, "q\\"": "{"}',
        '{"a": 1',
        "[1]",
    ]
    assert_rows(
        count_json_fields(
            make_messages_df(spark, [message(value) for value in values])
        ),
        [
            ("a", "number", 2),
            ("a", "null", 1),
            ("b", "string", 2),
            ("c", "object", 1),
            ("c", "boolean", 1),
            ("", "array", 1),
            ('q"', "string", 1),
        ],
    )
