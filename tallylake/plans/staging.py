"""The staging model that feeds the marts.

Unlike Silver, it mirrors the source: duplicates are kept, text is not normalized, and
`day_of_week` starts at 0 for Sunday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import is_weekend, truncate_to_day
from tallylake.functions.money import amount_bucket
from tallylake.operators.skew import KeyDistribution
from tallylake.plans.payments import USER_DETAILS, with_user_details


def stage_payments(transactions: DataFrame) -> DataFrame:
    """Build staging rows without user details, which marts can join after aggregating."""
    return transactions.where(F.col("amount") > 0).withColumns(
        {
            "transaction_date": truncate_to_day("created_at"),
            "hour_of_day": F.hour("created_at"),
            "day_of_week": F.dayofweek("created_at") - 1,
            "is_weekend": is_weekend("created_at"),
            "amount_bucket": amount_bucket(),
        }
    )


def stg_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return positive-amount payments with user details, calendar fields and amount bucket."""
    staged = stage_payments(transactions)
    leading_columns = ["transaction_id", "user_id", *USER_DETAILS]
    other_columns = [name for name in staged.columns if name not in leading_columns]
    distribution = KeyDistribution.of(transactions, "user_id")
    salted = distribution.deal(staged, "transaction_id")
    return with_user_details(salted, users, distribution).select(
        *leading_columns, *other_columns
    )
