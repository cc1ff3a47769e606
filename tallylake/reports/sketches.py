"""Approximate reports on cleaned payments, computed from bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of, month_of, week_of
from tallylake.functions.distinct import distinct_sketch
from tallylake.plans.payments import clean_payments

# Rank and count errors are at most about 1 / _ACCURACY of the row count.
_ACCURACY = 10_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the payment count and a mergeable HLL sketch of user IDs per day and category."""
    return (
        clean_payments(transactions, "user_id", "category", "created_at")
        .groupBy(day_of("created_at").alias("day"), "category")
        .agg(F.count("*").alias("tx_count"), distinct_sketch("user_id").alias("users"))
    )


def unique_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up payment counts and estimated distinct payers per category and day, week or month."""
    period_starts = {
        "day": F.col("day"),
        "week": week_of("day"),
        "month": month_of("day"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["category", "tx_count", "users"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50, p90 and p99 amounts per category and currency."""
    quantiles = F.percentile_approx("amount", list(_QUANTILES.values()), _ACCURACY)
    return (
        clean_payments(transactions, "amount", "currency", "category")
        .groupBy("category", "currency")
        .agg(
            F.count("*").alias("tx_count"),
            F.min("amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("amount").alias("max_amount"),
        )
    )


def heavy_hitter_merchants(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find merchants that account for at least `min_share` of a month's payments.

    Each task emits one frequent-items sketch per month, regardless of merchant cardinality.
    The threshold is 10% below `min_share` so that sketch error causes no false negatives; merchants
    just below `min_share` may therefore be included.
    """
    threshold = 0.9 * min_share
    top_merchants = F.call_function(
        "approx_top_k",
        F.col("merchant"),
        F.lit(math.ceil(1 / threshold)),
        F.lit(_ACCURACY),
    )
    return (
        clean_payments(transactions, "merchant", "created_at")
        .where(F.col("merchant").isNotNull())
        .groupBy(month_of("created_at").alias("month"))
        .agg(top_merchants.alias("leaders"), F.count("*").alias("month_count"))
        .select(
            "month",
            F.inline("leaders").alias("merchant", "count_estimate"),
            "month_count",
        )
        .where(F.col("count_estimate") >= F.col("month_count") * threshold)
    )
