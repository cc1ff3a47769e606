"""Tests for tool call linking. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tallylake.llm.json_schema import find_violations
from tests.samples import create_df

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 1.5]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_SCHEMA, "ping": {}}


def make_tool_call(call_id, *depends_on, name="ping", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(turn, *calls, conv_id=1) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, text="ok", conv_id=1) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def test_reports_every_schema_violation(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": 1.50, "stops": [{"at": null}]}': [],
        '{"city": "Oslo", "days": null}': [],
        "[]": ["$: type"],
        '{"town": 1}': ["$.city: required", "$.town: additionalProperties"],
        '{"city": "x", "days": 7.5}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: maximum",
            "$.days: type",
        ],
        '{"city": null, "days": "3", "unit": "K"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "Oslo", "stops": [{}, {}, true]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
    }
    df = create_df(spark, "text string", [(text,) for text in cases])
    result_df = df.select(
        "text", F.sort_array(find_violations(F.parse_json("text"), WEATHER_SCHEMA))
    )
    assert dict(result_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"items": {"oneOf": []}})
