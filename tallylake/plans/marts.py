"""Gold marts: the daily summary and user metrics.

Both sum amounts without currency conversion and compare strings exactly. They take staging rows as
input; pass `stage_payments(silver)` to build them from Silver instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.moments import Moments
from tallylake.functions.money import percentage, total
from tallylake.plans.payments import USER_DETAILS, with_user_details

HIGH_VALUE_DEVIATIONS = 2.0


def daily_summary(staged: DataFrame) -> DataFrame:
    """Aggregate volume, amount, fraud, failure and user metrics by day, category and currency."""
    amount_stats = Moments.of("amount")
    return staged.groupBy("transaction_date", "category", "currency").agg(
        amount_stats.count.alias("tx_count"),
        amount_stats.total.alias("total_amount"),
        amount_stats.rounded_mean.alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        amount_stats.rounded_stddev.alias("stddev_amount"),
        F.count_if("is_fraud").alias("fraud_count"),
        percentage(F.count_if("is_fraud"), amount_stats.count).alias("fraud_rate_pct"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def user_metrics(
    staged: DataFrame, users: DataFrame, deviations: float = HIGH_VALUE_DEVIATIONS
) -> DataFrame:
    """Compute spending, fraud and behavioral metrics per user.

    A user is high-value if their mean amount exceeds the global mean by more than `deviations`
    standard deviations of all amounts.
    """
    threshold_cents = staged.agg(Moments.of("amount").limit_cents(deviations)).scalar()
    return _with_high_value_flag(
        compute_user_totals(staged, users), threshold_cents
    ).drop("squares")


def compute_user_totals(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the user metrics that depend only on each user's own rows.

    Includes the sum of `squares`, which `flag_high_value_users` uses to derive the global standard
    deviation.
    """
    return finalize_user_totals(compute_user_partial_aggregates(staged), users)


def compute_user_partial_aggregates(
    staged: DataFrame, *period_cols: Column
) -> DataFrame:
    """Compute mergeable partial aggregates by user, category and, optionally, period."""
    amount_stats = Moments.of("amount")
    return staged.groupBy("user_id", "category", *period_cols).agg(
        amount_stats.count.alias("tx_count"),
        amount_stats.total.alias("spent"),
        amount_stats.squares.alias("squares"),
        F.max("amount").alias("largest"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.count_if("is_weekend").alias("weekend_count"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Roll up partial aggregates across periods into one row per user and category."""
    additive_cols = ("tx_count", "squares", "fraud_count", "weekend_count")
    return partial_aggs.groupBy("user_id", "category").agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        total("spent").alias("spent"),
        F.max("largest").alias("largest"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def finalize_user_totals(category_aggs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute user totals from partial aggregates with one row per user and category."""
    amount_stats = Moments(F.sum("tx_count"), total("spent"), F.sum("squares"))
    user_totals = category_aggs.groupBy("user_id").agg(
        amount_stats.count.alias("total_transactions"),
        amount_stats.total.alias("total_spent"),
        amount_stats.rounded_mean.alias("avg_transaction"),
        F.max("largest").alias("max_transaction"),
        amount_stats.rounded_stddev.alias("stddev_amount"),
        F.sum("fraud_count").alias("fraud_count"),
        F.min("first_at").alias("first_transaction_at"),
        F.max("last_at").alias("last_transaction_at"),
        top_category("tx_count").alias("top_category"),
        percentage(F.sum("weekend_count"), amount_stats.count).alias("weekend_tx_pct"),
        amount_stats.squares.alias("squares"),
    )
    metric_cols = user_totals.columns[1:]
    return with_user_details(user_totals, users).select(
        "user_id", *USER_DETAILS, *metric_cols
    )


def flag_high_value_users(
    user_totals: DataFrame, deviations: float = HIGH_VALUE_DEVIATIONS
) -> DataFrame:
    """Add the high-value flag using the totals of all users, without rescanning payments."""
    global_stats = Moments(
        F.sum("total_transactions"), total("total_spent"), F.sum("squares")
    )
    return _with_high_value_flag(
        user_totals, user_totals.agg(global_stats.limit_cents(deviations)).scalar()
    )


def top_category(count_col: str) -> Column:
    """Aggregate per-category counts into the most frequent non-null category.

    Ties are broken by category in ascending order.
    """
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col(count_col), "category")
    )
    return F.min_by("category", sort_key)


def _with_high_value_flag(user_totals: DataFrame, threshold_cents: Column) -> DataFrame:
    user_stats = Moments.stored("total_transactions", "total_spent", "squares")
    is_high_value = F.coalesce(user_stats.mean_cents > threshold_cents, F.lit(False))
    return user_totals.withColumn("is_high_value_user", is_high_value)
