"""Tools for auditing the fraud flags and the rules that could replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import CENTS_PER_BLOCK, cents
from tallylake.operators.joins import join_groups
from tallylake.operators.ordering import running_totals
from tallylake.plans.payments import clean_payments
from tallylake.sources.workspace import checkpoint_summary


def sweep_thresholds(transactions: DataFrame) -> DataFrame:
    """Compute alert count, precision and recall with each amount as an inclusive threshold."""
    counts_by_amount = checkpoint_summary(
        clean_payments(transactions, "amount", "is_fraud")
        .groupBy("amount")
        .agg(F.count("*").alias("alerts"), F.count_if("is_fraud").alias("hits"))
        .withColumn("from_top", -cents())
    )
    total_fraud_count = counts_by_amount.agg(F.sum("hits")).scalar()
    return running_totals(
        counts_by_amount, [], "from_top", CENTS_PER_BLOCK, ["alerts", "hits"]
    ).select(
        F.col("amount").alias("threshold"),
        F.col("running_alerts").alias("alerts"),
        F.col("running_hits").alias("true_alerts"),
        (F.col("running_hits") / F.col("running_alerts")).alias("alert_precision"),
        F.try_divide("running_hits", total_fraud_count).alias("alert_recall"),
    )


def stratified_sample(
    transactions: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `size` payments per category and fraud flag, and add their sampling weights.

    The payments with the smallest id hashes are selected, so the sample depends on the seed but
    not on row order or duplicates. Each task emits only its local top `size` rows per stratum.
    """
    stratum_keys = ["category", "is_fraud"]
    payments = clean_payments(transactions, *stratum_keys, "amount", "created_at")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = payments.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= size
    )
    stratum_sizes = payments.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return join_groups(sampled.drop("draw"), stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
