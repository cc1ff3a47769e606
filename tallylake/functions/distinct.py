"""Approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error of 0.8 %.
_SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values, of any type, into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
