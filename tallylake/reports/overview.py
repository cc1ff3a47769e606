"""Summaries of the raw source, with no deduplication, amount filtering or text normalization."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import truncate_to_hour, timestamp
from tallylake.functions.money import rounded_mean, total


def transaction_count(transactions: DataFrame) -> DataFrame:
    """Return a single row with the total payment count."""
    return transactions.agg(F.count("*").alias("total_transactions"))


def category_stats(transactions: DataFrame) -> DataFrame:
    """Compute count, total and mean amount per category, ordered by count descending."""
    return (
        transactions.groupBy("category")
        .agg(
            F.count("*").alias("tx_count"),
            total().alias("total_amount"),
            rounded_mean(total(), F.count("amount")).alias("avg_amount"),
        )
        .orderBy(F.desc("tx_count"), "category")
    )


def fraud_stats(transactions: DataFrame) -> DataFrame:
    """Compute count, mean and maximum amount by fraud flag."""
    return transactions.groupBy("is_fraud").agg(
        F.count("*").alias("count"),
        rounded_mean(total(), F.count("amount")).alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def hourly_category_summary(transactions: DataFrame) -> DataFrame:
    """Compute count, total, unrounded mean and fraud count per hour and category."""
    return transactions.groupBy(
        truncate_to_hour("created_at").alias("hour"), "category"
    ).agg(
        F.count("*").alias("tx_count"),
        total().alias("total_amount"),
        F.try_divide(total().cast("double"), F.count("amount")).alias("avg_amount"),
        F.count_if("is_fraud").alias("fraud_count"),
    )


def hourly_activity(
    transactions: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute hourly count and volume of payments after `now - lookback`, latest hour first."""
    return (
        transactions.where(F.col("created_at") > timestamp(now - lookback))
        .groupBy(truncate_to_hour("created_at").alias("hour"))
        .agg(F.count("*").alias("tx_count"), total().alias("volume"))
        .orderBy(F.desc("hour"))
    )


def recent_transactions(
    transactions: DataFrame, users: DataFrame, count: int = 10
) -> DataFrame:
    """Return the latest `count` payments by known users, with their usernames."""
    detail_cols = (
        "amount",
        "currency",
        "category",
        "merchant",
        "is_fraud",
        "created_at",
    )
    return (
        transactions.join(users.select("user_id", "username"), "user_id")
        .select("transaction_id", "username", *detail_cols)
        .orderBy(F.desc("created_at"), "transaction_id")
        .limit(count)
    )


def top_spenders(
    transactions: DataFrame, users: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` known users by total spending."""
    spending = transactions.groupBy("user_id").agg(
        F.count("*").alias("tx_count"), total().alias("total_spent")
    )
    return (
        users.select("user_id", "username", "country")
        .join(spending, "user_id")
        .orderBy(F.desc_nulls_last("total_spent"), "user_id")
        .limit(count)
    )
