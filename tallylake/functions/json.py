"""Strict parsing of JSON objects with Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import collection_literal, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a non-numeric value's first character to its type, once strings have the marker prefix.
_STRING_MARKER = "s"
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str, sentinel_field: str
) -> DataFrame:
    """Add `json_col` parsed as `schema`, or null unless it is exactly one complete JSON object.

    `from_json` alone ignores trailing content and returns partial results for malformed input. To
    detect both, the input is parsed as the first element of an array whose second element is a
    sentinel. The sentinel is a hash of the input, so the input cannot spoof it. It is stored in
    `sentinel_field`, which must be a field of the schema.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{sentinel_field}":"'), sentinel, F.lit('"}]')
    )
    parsed_array = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    is_complete = (F.size(output_col) == 2) & (
        F.get(output_col, 1)[sentinel_field].cast("string") == sentinel
    )
    return df.withColumn(output_col, evaluate_once(parsed_array)).withColumn(
        output_col, evaluate_once(F.when(is_complete, F.get(output_col, 0)))
    )


def with_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Keep rows where `json_col` is a JSON object, and add the `names` and `types` of its fields.

    A type is string, number, boolean, null, object or array. Duplicate keys are all listed.
    """
    # Values are parsed as strings, so prefix each JSON string with a marker to tell "1" from 1.
    marked = df.withColumn(
        "marked", F.regexp_replace(json_col, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    )
    parsed = with_json_object(marked, "marked", "map<string,string>", "fields", "end")
    return parsed.where(F.col("fields").isNotNull()).select(
        *df.columns,
        F.transform(F.map_keys("fields"), lambda name: F.substr(name, F.lit(2))).alias(
            "names"
        ),
        F.transform(F.map_values("fields"), _json_type).alias("types"),
    )


def _json_type(value: Column) -> Column:
    type_from_prefix = collection_literal(_JSON_TYPES, "map<string,string>")[
        F.substring(value, 1, 1)
    ]
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(type_from_prefix, F.lit("number"))
    )
