"""Categorical payment features for the scorecards, with short, human-readable levels.

Features are never null and never depend on later payments or on the payment's own fraud label.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.fraud.patterns import with_merchant_history
from tallylake.functions.calendar import day_of, timestamp
from tallylake.functions.text import normalize_codes
from tallylake.operators.lookback import PriorMax, IsNew, PriorSum
from tallylake.plans.payments import clean_payments_with_history

Features = dict[str, Column]

# Logarithms are summed as integer thousandths so the result is independent of row order.
_LOG_SCALE = 1000


def transaction_features() -> Features:
    """Return features derived only from the fields of a single payment or message."""
    codes = normalize_codes()
    amount_bucket = _log2_bucket(F.col("amount"))
    return _to_categorical(
        amount_size=amount_bucket,
        amount_in_category=F.concat_ws(" ", codes["category"], amount_bucket),
        payment_category=codes["category"],
        payment_currency=codes["currency"],
        payment_status=codes["status"],
        hour_of_day=F.hour("created_at"),
    )


def with_user_history(
    transactions: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Return clean payments with the inputs to `user_history_features` and `accounts` columns."""
    measures = {
        "prior_count": PriorSum(F.lit(1)),
        "prior_logs": PriorSum(F.round(F.log("amount") * _LOG_SCALE).cast("long")),
        "hour_count": PriorSum(F.lit(1), within=timedelta(hours=1)),
        "previous_at": PriorMax(F.col("created_at")),
        "is_new_merchant": IsNew(F.col("merchant")),
    }
    columns = ["amount", "currency", "category", "merchant", "status", "is_fraud"]
    return clean_payments_with_history(transactions, columns, measures, accounts)


def user_history_features() -> Features:
    """Return features that compare a payment with the user's earlier payments."""
    geometric_mean = F.exp(F.try_divide("prior_logs", "prior_count") / _LOG_SCALE)
    gap_minutes = (F.col("created_at") - F.col("previous_at")).cast("long") / 60
    return _to_categorical(
        percent_of_usual_amount=_log2_bucket(100 * F.col("amount") / geometric_mean),
        payments_in_last_hour=_log2_bucket(F.col("hour_count")),
        minutes_since_previous=_log2_bucket(gap_minutes),
        first_time_at_merchant=F.col("is_new_merchant"),
    )


def with_merchant_and_account(
    transactions: DataFrame, users: DataFrame, label_cutoff: datetime
) -> DataFrame:
    """Extend `with_user_history` with the inputs to `merchant_and_account_features`.

    Fraud labels at or after `label_cutoff` are not used. Earlier payments are only used for
    training, so their `transaction_id`, the largest field in a row, is nulled after deduplication.
    """
    accounts = users.select("user_id", day_of("created_at").alias("signed_up_on"))
    scored_id = F.when(
        F.col("created_at") >= timestamp(label_cutoff), F.col("transaction_id")
    )
    payments = with_user_history(transactions, accounts).withColumn(
        "transaction_id", scored_id
    )
    return with_merchant_history(payments, transactions, label_cutoff)


def merchant_and_account_features() -> Features:
    """Return merchant history and account age features."""
    # Smooth the fraud rate of low-volume merchants by adding ten non-fraud pseudo-counts.
    fraud_percent = (
        100 * F.col("merchant_prior_fraud") / (F.col("merchant_prior_count") + 10)
    )
    return _to_categorical(
        merchant_fraud_percent=_log2_bucket(fraud_percent),
        merchant_payments=_log2_bucket(F.col("merchant_prior_count")),
        account_age_days=_log2_bucket(F.datediff(day_of("created_at"), "signed_up_on")),
    )


def _log2_bucket(value: Column) -> Column:
    """Bucket a value between consecutive powers of two, e.g. '64-128'."""
    lower = F.pow(2, F.floor(F.log2(value) + 1e-9)).cast("long")
    return F.when(value < 1, "under 1").when(
        value >= 1, F.concat_ws("-", lower, lower * 2)
    )


def _to_categorical(**values: Column) -> Features:
    unknown = F.lit("unknown")
    return {
        name: F.coalesce(value.cast("string"), unknown)
        for name, value in values.items()
    }
