"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, schema: str) -> Column:
    """Build a single literal from a list or dict; `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def evaluate_once(expression: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into each downstream filter.

    Wraps it in a single-row generator, since Spark cannot push down predicates on generator output.
    """
    return F.explode(F.array(expression))
