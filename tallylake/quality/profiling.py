"""Source data profiling: column statistics and time gap detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallylake.functions.calendar import day_of
from tallylake.functions.distinct import distinct_sketch
from tallylake.operators.intervals import preaggregate_intervals
from tallylake.quality.gates import FRESHNESS_THRESHOLD


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: nulls, space-padded values, lengths and approximate distinct count.

    All columns are profiled in one scan, and each task shuffles only a few kilobytes per column.
    """
    return df.select(
        F.inline(F.array(*(_column_profile_expr(field) for field in df.schema)))
    )


def _column_profile_expr(field: StructField) -> Column:
    value = F.col(field.name)
    padded_count = min_length = max_length = F.lit(None)
    if isinstance(field.dataType, StringType):
        padded_count = F.count_if(value.startswith(" ") | value.endswith(" "))
        min_length = F.min(F.length(value))
        max_length = F.max(F.length(value))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        padded_count.cast("long").alias("padded_count"),
        min_length.cast("int").alias("min_length"),
        max_length.cast("int").alias("max_length"),
        F.hll_sketch_estimate(distinct_sketch(field.name)).alias("distinct_estimate"),
    )


def find_source_gaps(transactions: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find gaps between consecutive payments that are longer than `gap_threshold`."""
    intervals = preaggregate_intervals(transactions, [], "created_at", gap_threshold)
    intervals = intervals.withColumn("day", day_of("start"))
    daily_bounds = intervals.groupBy("day").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    def compute_gaps(df: DataFrame, *keys: str) -> DataFrame:
        previous_end = F.lag("end").over(Window.partitionBy(*keys).orderBy("start"))
        return df.select(
            previous_end.alias("gap_start"), F.col("start").alias("gap_end")
        )

    # Intraday gaps are computed per day, so the unpartitioned window gets only one row per day.
    gaps = compute_gaps(intervals, "day").unionByName(compute_gaps(daily_bounds))
    duration = F.col("gap_end") - F.col("gap_start")
    return gaps.where(duration > F.lit(gap_threshold)).withColumns(
        {
            "gap_seconds": duration.cast("long"),
            "exceeds_lookback": duration > F.lit(FRESHNESS_THRESHOLD),
        }
    )
