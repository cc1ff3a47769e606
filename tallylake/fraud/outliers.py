"""Outlier detection and alert thresholds for unusually large payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.moments import Moments, squared_cents
from tallylake.functions.money import CENTS_PER_BLOCK, cents
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.operators.lookback import PriorSum
from tallylake.operators.ordering import running_totals
from tallylake.plans.payments import (
    clean_payments,
    clean_payments_with_history,
    with_cleaned_codes,
)
from tallylake.schemas import MONEY
from tallylake.sources.workspace import checkpoint_summary, materialize

_CENTS_UPPER_BOUND = 10**MONEY.precision

# Broadcast the current thresholds for up to this many groups; otherwise use a shuffle join.
_MAX_BROADCAST_GROUPS = 100_000

# An iteration is a no-op for converged groups, so several can run between convergence checks.
_ITERATIONS_PER_CHECKPOINT = 4


def find_peer_outliers(transactions: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Return payments far above the mean for their day, category and currency, with Z-scores.

    The group statistics are materialized first so that Spark knows their size. If they are small,
    it filters for outliers during the scan, and only the outliers are shuffled for deduplication.
    """
    peer_keys = ["day", "category", "currency"]
    payments = transactions.where(F.col("amount") > 0).withColumn(
        "day", day_of("created_at")
    )
    moments = Moments.of("amount")
    peer_stats = materialize(
        clean_payments(payments, *peer_keys, "amount")
        .groupBy(*peer_keys)
        .agg(
            moments.count.alias("peer_count"),
            moments.mean.alias("peer_mean"),
            moments.stddev.alias("peer_stddev"),
            moments.limit_cents(num_stddevs).alias("limit"),
        )
    )
    candidates = with_cleaned_codes(
        payments.select("transaction_id", *peer_keys, "amount", "is_fraud")
    )
    return (
        join_groups(
            candidates, peer_stats, peer_keys, "inner", cents() > F.col("limit")
        )
        .drop("limit")
        .distinct()
        .withColumn(
            "z_score", (F.col("amount") - F.col("peer_mean")) / F.col("peer_stddev")
        )
    )


def find_user_outliers(
    transactions: DataFrame, num_stddevs: float = 2.0, min_history: int = 10
) -> DataFrame:
    """Return payments far above the mean of the same user's prior payments, with Z-scores."""
    measures = {
        "prior_count": PriorSum(F.lit(1)),
        "prior_total": PriorSum(F.col("amount")),
        "prior_squares": PriorSum(squared_cents()),
    }
    prior = Moments.stored(*measures)
    return (
        clean_payments_with_history(transactions, ["amount"], measures)
        .where((prior.count >= min_history) & (cents() > prior.mean_cents))
        .where((cents() > prior.limit_cents(num_stddevs)) & (prior.stddev > 0))
        .withColumns({"prior_mean": prior.mean, "prior_stddev": prior.stddev})
        .withColumn(
            "z_score", (F.col("amount") - F.col("prior_mean")) / F.col("prior_stddev")
        )
        .drop("prior_total", "prior_squares")
    )


def compute_clipped_thresholds(
    transactions: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute an outlier-robust alert threshold per category and currency by sigma clipping.

    Amounts more than `num_stddevs` standard deviations above the mean are dropped iteratively until
    convergence. The retained set is always every amount up to some cutoff, so the moments for all
    cutoffs are precomputed. An iteration only looks up each group's next cutoff, without
    rescanning the payments.
    """
    group_keys = ["category", "currency"]
    cutoff_stats = materialize(
        _compute_cutoff_stats(transactions, group_keys, num_stddevs)
    )
    state = cutoff_stats.where(F.col("cents") == _CENTS_UPPER_BOUND).withColumns(
        {"tx_count": F.col("kept_count"), "rounds": F.lit(0)}
    )
    can_broadcast = state.count() <= _MAX_BROADCAST_GROUPS

    has_outliers = F.coalesce(F.col("largest_kept") > F.col("limit"), F.lit(False))
    is_next_cutoff = (F.col("largest_kept") <= F.col("ceiling")) & (
        F.col("ceiling") < F.col("cents")
    )
    for iteration in range(1, max_iterations + 1):
        upper_bounds = state.select(
            *group_keys,
            "tx_count",
            (F.col("rounds") + has_outliers.cast("int")).alias("rounds"),
            F.least("limit", "largest_kept").alias("ceiling"),
        )
        lookup = F.broadcast(upper_bounds) if can_broadcast else upper_bounds
        state = join_groups(cutoff_stats, lookup, group_keys, "inner", is_next_cutoff)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            state = checkpoint_summary(state)
            if state.where(has_outliers).isEmpty():
                break
    return state.select(
        *group_keys,
        "tx_count",
        "rounds",
        "kept_count",
        "kept_mean",
        (F.col("limit") / 100).alias("amount_limit"),
    )


def _compute_cutoff_stats(
    transactions: DataFrame, group_keys: list[str], num_stddevs: float
) -> DataFrame:
    """For each group and cutoff (`cents`), compute statistics of the amounts strictly below it."""
    moments = Moments.of("amount")
    histogram = (
        clean_payments(transactions, "amount", *group_keys)
        .groupBy(*group_keys, cents().alias("cents"))
        .agg(
            moments.count.alias("count"),
            moments.total.alias("total"),
            moments.squares.alias("squares"),
        )
    )
    sentinel_cutoffs = (
        histogram.select(*group_keys)
        .distinct()
        .withColumn("cents", F.lit(_CENTS_UPPER_BOUND))
    )
    cumulative = running_totals(
        union_by_name([histogram, sentinel_cutoffs]),
        group_keys,
        "cents",
        CENTS_PER_BLOCK,
        sums=["count", "total", "squares"],
        maxima=["cents"],
        inclusive=False,
    )
    clipped_moments = Moments.stored(
        "running_count", "running_total", "running_squares"
    )
    return cumulative.select(
        *group_keys,
        "cents",
        F.col("running_cents").alias("largest_kept"),
        clipped_moments.count.alias("kept_count"),
        clipped_moments.mean.alias("kept_mean"),
        clipped_moments.limit_cents(num_stddevs).alias("limit"),
    )
