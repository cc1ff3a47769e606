"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array with a doubling scan in O(n log n)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.length(F.bin(F.size(values))) - 1
        # Make the elements nullable so the initial accumulator has the same type as later ones.
        initial = F.transform(values, lambda _, i: F.get(values, i))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return bind_once(numbers, scan)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash that works even with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
