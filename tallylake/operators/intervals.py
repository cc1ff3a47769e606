"""Time-based operators: date ranges, overlapping time slices and interval merging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import MICROSECOND, epoch_micros, time_bucket_start


def calendar_span(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row with `days`, an array of all dates from the min to the max of `date_column`."""
    return df.agg(F.sequence(F.min(date_column), F.max(date_column)).alias("days"))


def with_overlapping_slices(
    df: DataFrame, time_column: str, width: timedelta, reach: timedelta
) -> DataFrame:
    """Add `time_slice`, used to sub-partition a per-key window without losing nearby rows.

    If a row's timestamp plus `reach` falls in another slice, the row is replicated there with
    `is_copy` set. With a positive `reach`, each row's slice therefore contains all rows up to
    `reach` before it (lookback). A negative `reach` does the same for later rows (lookahead).
    """
    if abs(reach) > width:
        raise ValueError("the reach must not exceed the width of a slice")
    base_slice = F.col("_micros") - F.pmod("_micros", F.lit(width // MICROSECOND))
    shifted_micros = F.col("_micros") + reach // MICROSECOND
    copy_slice = shifted_micros - F.pmod(shifted_micros, F.lit(width // MICROSECOND))
    slices = F.when(base_slice == copy_slice, F.array(base_slice)).otherwise(
        F.array(base_slice, copy_slice)
    )
    return (
        df.withColumn("_micros", epoch_micros(time_column))
        .select(*df.columns, F.posexplode(slices).alias("is_copy", "time_slice"))
        .withColumn("is_copy", F.col("is_copy") > 0)
    )


def preaggregate_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows into one interval (`start`, `end`) per key and time bucket of width `max_gap`.

    A bucket cannot hide a gap longer than `max_gap`, and the number of intervals per key is bounded
    by the time range.
    """
    return (
        df.groupBy(*keys, time_bucket_start(time_column, max_gap).alias("_slot"))
        .agg(
            F.min(time_column).alias("start"),
            F.max(time_column).alias("end"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("_slot")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prior_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("_opens", F.col("start") > prior_max_end + F.lit(max_gap))
        .withColumn("_stretch_no", F.count_if("_opens").over(window))
        .groupBy(*keys, "_stretch_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(
                F.sum(name).cast(intervals.schema[name].dataType).alias(name)
                for name in sum_columns
            ),
        )
        .drop("_stretch_no")
    )
