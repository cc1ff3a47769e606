"""Temporal patterns in a user's payments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import MICROSECOND, day_of, timestamp
from tallylake.functions.text import pack_id
from tallylake.operators.intervals import with_overlapping_slices
from tallylake.operators.joins import join_groups
from tallylake.operators.lookback import (
    PriorMax,
    IsNew,
    PriorSum,
    with_lookback_measures,
)
from tallylake.plans.payments import clean_payments, clean_payments_with_history
from tallylake.schemas import MONEY_TOTAL

# Payments that match on these columns are attempts at the same purchase.
_PURCHASE_KEY = ("user_id", "merchant", "amount", "currency")


def velocity_alerts(
    transactions: DataFrame, span: timedelta = timedelta(minutes=10), min_count: int = 5
) -> DataFrame:
    """Return payments that bring a user to at least `min_count` payments in less than `span`."""
    sum_exprs = {
        "span_count": F.lit(1),
        "span_amount": F.col("amount"),
        "span_failed": (F.col("status") == "failed").cast("int"),
    }
    measures = {
        name: PriorSum(expr, within=span - MICROSECOND, with_ties=True)
        for name, expr in sum_exprs.items()
    }
    return (
        clean_payments_with_history(transactions, ["amount", "status"], measures)
        .where(F.col("span_count") >= min_count)
        .withColumn("span_amount", F.col("span_amount").cast(MONEY_TOTAL))
        .drop("amount", "status")
    )


def find_duplicate_charges(
    transactions: DataFrame, within: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return completed payments that duplicate another under a new id, at most `within` later."""
    charges = clean_payments(
        transactions, *_PURCHASE_KEY, "status", "created_at"
    ).where((F.col("status") == "completed") & F.col("merchant").isNotNull())
    purchase_window = Window.partitionBy(*_PURCHASE_KEY, "time_slice").orderBy(
        "created_at", "transaction_id"
    )
    is_within_interval = F.col("created_at") <= F.col("previous_created_at") + F.lit(
        within
    )
    return (
        with_overlapping_slices(charges, "created_at", width=15 * within, reach=within)
        .select(
            "transaction_id",
            "user_id",
            "merchant",
            "amount",
            "created_at",
            F.lag("transaction_id")
            .over(purchase_window)
            .alias("previous_transaction_id"),
            F.lag("created_at").over(purchase_window).alias("previous_created_at"),
            "is_copy",
        )
        .where(~F.col("is_copy") & is_within_interval)
        .drop("is_copy")
    )


def match_failed_payment_retries(
    transactions: DataFrame, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each failed payment to its first successful retry at most `within` later, if any."""
    is_failed = F.col("status") == "failed"
    is_retry_candidate = (F.col("status") == "completed") & F.col(
        "merchant"
    ).isNotNull()
    attempts = clean_payments(
        transactions, *_PURCHASE_KEY, "status", "created_at"
    ).where(is_failed | is_retry_candidate)
    # In descending time order, the last completed payment in the frame is the earliest later one.
    # Failures sort first on ties, so they don't match completed payments with the same timestamp.
    descending_window = (
        Window.partitionBy(*_PURCHASE_KEY, "time_slice")
        .orderBy(F.desc("created_at"), is_failed.desc(), F.desc("transaction_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    success = F.when(is_retry_candidate, F.struct("transaction_id", "created_at"))
    is_within_interval = F.col("next_success.created_at") <= F.col(
        "created_at"
    ) + F.lit(within)
    recovery = F.when(is_within_interval, F.col("next_success"))
    return (
        with_overlapping_slices(attempts, "created_at", width=6 * within, reach=-within)
        .withColumn(
            "next_success", F.last(success, ignorenulls=True).over(descending_window)
        )
        .where(is_failed & ~F.col("is_copy"))
        .select(
            "transaction_id",
            "user_id",
            "amount",
            "created_at",
            recovery.isNotNull().alias("recovered"),
            recovery["transaction_id"].alias("recovery_transaction_id"),
            recovery["created_at"].alias("recovered_at"),
        )
    )


def find_alert_followups(payments: DataFrame, within: timedelta) -> DataFrame:
    """Return unflagged payments made at most `within` after a flagged payment by the same user."""
    measures = {
        "alerts": PriorSum(F.col("is_fraud").cast("int"), within),
        "last_alert_at": PriorMax(F.when(F.col("is_fraud"), F.col("created_at"))),
    }
    return (
        with_lookback_measures(payments, "user_id", "created_at", measures)
        .where(~F.col("is_fraud") & (F.col("alerts") > 0))
        .select(
            "transaction_id", "user_id", "merchant", "amount", "created_at", *measures
        )
    )


def compute_risk_signals(transactions: DataFrame) -> DataFrame:
    """Compute point-in-time user and merchant features for every payment."""
    one_day = timedelta(hours=24)
    measures = {
        "user_count_24h": PriorSum(F.lit(1), one_day),
        "user_amount_24h": PriorSum(F.col("amount"), one_day),
        "previous_created_at": PriorMax(F.col("created_at")),
        "new_merchant": IsNew(F.col("merchant")),
    }
    payments = clean_payments_with_history(
        transactions, ["amount", "merchant"], measures
    )
    return (
        with_merchant_history(payments, transactions)
        .withColumn("user_amount_24h", F.col("user_amount_24h").cast(MONEY_TOTAL))
        .select(
            "transaction_id", *measures, "merchant_prior_count", "merchant_prior_fraud"
        )
    )


def with_merchant_history(
    df: DataFrame, transactions: DataFrame, until: datetime = datetime.max
) -> DataFrame:
    """Add the merchant's total and flagged payment counts over all prior days.

    Only payments before `until` are counted. Both counts are null when the merchant is null.
    """
    # The ids are only needed for deduplication, so pack them to reduce the shuffle size.
    packed = transactions.withColumn("transaction_id", pack_id("transaction_id"))
    payments = clean_payments(packed, "merchant", "is_fraud", "created_at")
    day = day_of("created_at")
    is_before_cutoff = F.col("created_at") < timestamp(until)
    prior_days_window = (
        Window.partitionBy("merchant")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conditions = {
        "merchant_prior_count": is_before_cutoff,
        "merchant_prior_fraud": is_before_cutoff & F.col("is_fraud"),
    }
    agg_exprs = [
        F.when(
            F.col("merchant").isNotNull(),
            F.zeroifnull(F.sum(F.count_if(condition)).over(prior_days_window)),
        ).alias(name)
        for name, condition in conditions.items()
    ]
    history = payments.withColumn("day", day).groupBy("merchant", "day").agg(*agg_exprs)
    return join_groups(df.withColumn("day", day), history, ["merchant", "day"]).drop(
        "day"
    )
