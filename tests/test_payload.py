"""Tests for payload encoding and decoding. The malformed messages are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tallylake.quality.messages import audit_payload_fields
from tallylake.streaming import payload
from tests.comparison import assert_same_rows
from tests.samples import (
    make_message,
    make_messages_df,
    payment,
    make_transactions_df,
    make_user,
    make_users_df,
)


def decode_column(spark, payloads, column: str) -> dict:
    payloads = list(payloads)
    decoded_df = payload.decode(
        make_messages_df(
            spark, *(make_message(*entry) for entry in enumerate(payloads))
        )
    )
    return {
        payloads[offset]: value
        for offset, value in decoded_df.select("topic_offset", column).collect()
    }


def test_accepts_only_a_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        "ping",
        "null",
        "12",
        '{"amount": 1',
        '{"amount": 1,}',
        '[{"amount": 1}]',
        '{"amount": 1} trailing',
        '{"amount": 1}{"amount": 2}',
        '{"amount": 1},{"amount": 2}]',
        "{'amount': 1}",
        '{"amount": NaN}',
    ]
    well_formed = [
        "{}",
        ' {"amount": 1}\n',
        '{"extra": {"amount": "n/a"}}',
        '{"a": 1, "a": 2}',
    ]
    expected = dict.fromkeys(malformed, "malformed") | dict.fromkeys(well_formed)
    assert decode_column(spark, expected, "reject_reason") == expected


def test_amount_must_be_number_or_plain_decimal_string(spark):
    valid = {
        "12.5": "12.50",
        '"12.50"': "12.50",
        '"-3"': "-3.00",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1.005": "1.01",
        "1e2": "100.00",
        "1e-300": "0.00",
        "9999999999.99": "9999999999.99",
    }
    invalid = [
        "null",
        "true",
        '"12,50"',
        '"n/a"',
        '""',
        '" 1"',
        '"1e2"',
        "[1]",
        "1e10",
        "1e999",
    ]
    invalid += ["9999999999.995", '{"cents": 1, "cents": 2}']
    amounts = {f'{{"amount": {text}}}': Decimal(value) for text, value in valid.items()}
    reasons = {f'{{"amount": {text}}}': "bad_amount" for text in invalid}
    assert decode_column(spark, [*amounts, "{}"], "amount") == amounts | {"{}": 0}
    assert decode_column(spark, reasons, "reject_reason") == reasons


def test_missing_category_defaults_to_unknown_and_null_is_preserved(spark):
    expected = {
        "{}": "unknown",
        '{"Category": "fuel"}': "unknown",
        '{"device": {"category": "phone"}}': "unknown",
        '{"category": null}': None,
        '{"category": " caf\\u00e9\\t"}': " café\t",
    }
    assert decode_column(spark, expected, "category") == expected


def test_only_json_true_is_fraud(spark):
    other_values = ["false", "null", '"true"', "1", "[true]"]
    expected = {
        f'{{"is_fraud": {text}}}': text == "true" for text in ["true", *other_values]
    }
    assert decode_column(spark, [*expected, "{}"], "is_fraud") == expected | {
        "{}": False
    }


def test_invalid_timestamp_decodes_to_null(spark):
    timestamps = {
        "2025-03-08 19:26:14.24": datetime(2025, 3, 8, 19, 26, 14, 240_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-30 10:00:00": None,
        "2025-03-08 24:00:00": None,
        "2025-03-08T19:26:14": None,
        "2025-03-08": None,
        "now": None,
    }
    expected = {json.dumps({"created_at": text}): ts for text, ts in timestamps.items()}
    assert decode_column(spark, expected, "created_at") == expected


def test_audit_reports_type_of_last_value_per_top_level_field(spark):
    fields = {
        "quoted": ('"12.5"', "string"),
        "lookalike": ('"{\\"true\\": \\\\"', "string"),
        "long": (json.dumps('é"' * 20_000), "string"),
        "": ("-1e3", "number"),
        "twice": ('"first", "twice": null', "null"),
        "flag": ("false", "boolean"),
        "nested": ('{"amount": 1, "amount": 2}', "object"),
        "list": ("[]", "array"),
    }
    text = (
        "{"
        + ", ".join(f'"{name}": {value}' for name, (value, _) in fields.items())
        + "}"
    )
    audit_df = audit_payload_fields(
        make_messages_df(spark, make_message(0, text), make_message(1, text[:-1]))
    )
    expected = [(name, json_type, 1) for name, (_, json_type) in fields.items()]
    absent = [(name, "absent", 1) for name in payload.PAYLOAD_FIELDS]
    assert_same_rows(audit_df.drop("publish_date").collect(), expected + absent)


def test_payload_round_trips_and_excludes_email_and_age(spark):
    payments_df = make_transactions_df(
        spark,
        payment(
            "t1", "9999999999.99", merchant='Say "Hi", \\ 商店 🛒\n', category=None
        ),
        payment(
            "t2",
            "-0.10",
            is_fraud=True,
            created_at=datetime(2025, 3, 1, 8, 5, 9, 250_000),
        ),
    )
    payload_df = payload.build_payload_rows(
        payments_df, make_users_df(spark, make_user(country=None))
    )
    payloads = sorted(
        text for (text,) in payload_df.select(payload.encode_payload()).collect()
    )
    objects = [json.loads(text) for text in payloads]
    assert all(tuple(fields) == payload.PAYLOAD_FIELDS for fields in objects)
    assert not {"email", "age"} & set(payload.PAYLOAD_FIELDS)
    assert [o["created_at"] for o in objects] == [
        "2025-03-31 12:00:00",
        "2025-03-01 08:05:09.25",
    ]

    events_df = payload.accepted_events(
        make_messages_df(spark, *(make_message(*e) for e in enumerate(payloads)))
    )
    assert_same_rows(
        events_df.select(*payload.PAYLOAD_FIELDS).collect(), payload_df.collect()
    )
