"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.joins import join_groups

# Each bucket has a relative width of about 1.6%, so 64-bit values need at most 5,600 buckets.
_BUCKETS_PER_LOG_UNIT = 64


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group, with the value at rank ceil(percent * n / 100) for each percentile.

    `histogram` holds the `count` of each non-null value per group. Spark's `percentile` buffers all
    of a group's values in a single task's memory. This instead uses counts per log-scale bucket to
    locate each target rank, and sorts only the buckets that contain one.
    """
    log_bucket = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = histogram.withColumn(
        "_band", F.when(F.col(value_col) < 0, -log_bucket).otherwise(log_bucket)
    )

    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(group_window.orderBy("_band")) - F.col(
        "count"
    )
    group_size = F.sum("count").over(group_window)
    ranks_in_bucket = [
        (
            F.call_function("div", group_size * percent + 99, F.lit(100))
            - preceding_count
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    contains_target_rank = F.array_contains(
        F.array(*(F.col(name).between(1, F.col("count")) for name in percentiles)), True
    )
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .select(*keys, "_band", "count", *ranks_in_bucket)
        .where(contains_target_rank)
        .drop("count")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_groups(bucketed_df, target_buckets_df, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= F.col(name), F.col(value_col))).alias(
                    name
                )
                for name in percentiles
            )
        )
    )
