"""Merchant reports on cleaned payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.money import percentage, total
from tallylake.operators.percentiles import exact_percentiles
from tallylake.plans.payments import clean_payments


def merchant_metrics(transactions: DataFrame) -> DataFrame:
    """Compute volume, exact median amount, user counts and fraud and failure rates per merchant."""
    payments = clean_payments(
        transactions,
        "user_id",
        "amount",
        "merchant",
        "status",
        "is_fraud",
        "created_at",
    ).where(F.col("merchant").isNotNull())
    day = day_of("created_at")
    user_totals = payments.groupBy("merchant", "user_id").agg(
        F.count("*").alias("payments"),
        total().alias("spent"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        (F.min(day) < F.max(day)).alias("came_back"),
    )
    tx_count = F.sum("payments")
    metrics = user_totals.groupBy("merchant").agg(
        tx_count.alias("tx_count"),
        total("spent").alias("total_amount"),
        F.count("*").alias("unique_users"),
        F.count_if("came_back").alias("repeat_users"),
        percentage(F.sum("fraud_count"), tx_count).alias("fraud_rate_pct"),
        percentage(F.sum("failed_count"), tx_count).alias("failed_rate_pct"),
    )
    amount_counts = payments.groupBy("merchant", "amount").count()
    medians = exact_percentiles(
        amount_counts, ["merchant"], "amount", {"median_amount": 50}
    )
    return metrics.join(medians, "merchant").select(
        *metrics.columns[:3], "median_amount", *metrics.columns[3:]
    )
