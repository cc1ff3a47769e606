"""Validation of JSON values against the subset of JSON Schema used for tool parameters."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once

# Patterns that identify each type by the first character of its serialized JSON.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
}

# Maps each limit keyword to the type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}

_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    *_LIMIT_KEYWORDS,
    *_OBJECT_KEYWORDS,
    *_ANNOTATIONS,
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """The distinct ways in which a variant breaks a schema, such as `$.city: required`.

    SQL null, which stands for an absent value, breaks nothing. Raises `ValueError` for a keyword
    that is not supported, rather than letting values pass unchecked.
    """
    unsupported = schema.keys() - _SUPPORTED_KEYWORDS
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties")
    if unsupported:
        raise ValueError(f"{path}: unsupported schema keywords {sorted(unsupported)}")

    def validate(instance: Column) -> Column:
        keyword_errors = [
            F.when(is_violated, f"{path}: {keyword}")
            for keyword, is_violated in _keyword_checks(instance, schema)
        ]
        error_arrays = [F.array(*keyword_errors).cast("array<string>")]
        if "items" in schema:
            error_arrays.append(
                _nested_violations(
                    instance,
                    "array",
                    lambda items: _item_violations(items, schema, path),
                )
            )
        if schema.keys() & _OBJECT_KEYWORDS:
            error_arrays.append(
                _nested_violations(
                    instance,
                    "object",
                    lambda fields: _field_violations(fields, schema, path),
                )
            )
        return F.array_distinct(
            F.filter(F.concat(*error_arrays), lambda error: error.isNotNull())
        )

    return bind_once(value, validate)


def _has_type(value: Column, type_name: str) -> Column:
    has_prefix = F.to_json(value).rlike(_TYPE_PREFIX_PATTERNS[type_name])
    return (
        has_prefix & (value.try_cast("double") % 1 == 0)
        if type_name == "integer"
        else has_prefix
    )


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, violation condition) for each keyword that constrains the value itself."""
    text = value.try_cast("string")
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~reduce(
            operator.or_, (_has_type(value, name) for name in type_names)
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield "enum", ~F.to_json(value).isin(allowed)
    if "pattern" in schema:
        yield "pattern", _has_type(value, "string") & ~text.rlike(schema["pattern"])
    for keyword, (type_name, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield keyword, _has_type(value, type_name) & violates(
                _size_or_value(value, type_name), schema[keyword]
            )


def _size_or_value(value: Column, type_name: str) -> Column:
    if type_name == "string":
        return F.length(value.try_cast("string"))
    if type_name == "array":
        return F.array_size(value.try_cast("array<variant>"))
    return value.try_cast("double")


def _nested_violations(
    value: Column, type_name: str, validate: Callable[[Column], Column]
) -> Column:
    children = value.try_cast(
        "array<variant>" if type_name == "array" else "map<string,variant>"
    )
    return F.when(_has_type(value, type_name), bind_once(children, validate)).otherwise(
        F.array()
    )


def _item_violations(items: Column, schema: Mapping, path: str) -> Column:
    return F.flatten(
        F.transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
    )


def _field_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})

    def to_string_array(names: list[str]) -> Column:
        return F.lit(names).cast("array<string>")

    def format_errors(names: Column, suffix: str) -> Column:
        return F.transform(
            names, lambda name: F.concat(F.lit(f"{path}."), name, F.lit(suffix))
        )

    missing = F.array_except(
        to_string_array(list(schema.get("required", []))), F.map_keys(fields)
    )
    error_arrays = [format_errors(missing, ": required")]
    if not schema.get("additionalProperties", True):
        extra = F.array_except(F.map_keys(fields), to_string_array(list(properties)))
        error_arrays.append(format_errors(extra, ": additionalProperties"))
    error_arrays += [
        find_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    return F.concat(*error_arrays)
