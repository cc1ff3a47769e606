"""Payment cleaning and enrichment shared by Silver, the reports and the fraud jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import normalize_codes
from tallylake.operators.joins import join_groups
from tallylake.operators.lookback import Measure, with_lookback_measures
from tallylake.operators.skew import KeyDistribution

USER_DETAILS = ("username", "country", "age")


def clean_payments(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated payments with a positive amount and normalized codes.

    Only `transaction_id` and `columns` are selected. Rows that share an ID are exact duplicates, so
    any projection that includes the ID is safe to deduplicate. Column pruning keeps the shuffle
    small, and duplicates are also dropped map-side before it.
    """
    return with_cleaned_codes(
        _filter_positive_amounts(transactions, *columns).distinct()
    )


def clean_payments_with_history(
    transactions: DataFrame,
    columns: Sequence[str],
    measures: Mapping[str, Measure],
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Clean payments as in `clean_payments`, adding `measures` over each user's earlier payments.

    The columns of `accounts` are joined on `user_id` and are null for unknown users.
    """
    payments = with_cleaned_codes(
        _filter_positive_amounts(transactions, "user_id", "created_at", *columns)
    )
    return with_lookback_measures(payments, "user_id", "created_at", measures, accounts)


def with_cleaned_codes(rows: DataFrame) -> DataFrame:
    """Clean whichever of category, currency and status the rows have."""
    return rows.withColumns(
        {k: v for k, v in normalize_codes().items() if k in rows.columns}
    )


def with_user_details(
    rows: DataFrame, users: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Add username, country and age, which are null for unknown users.

    If `rows` is salted, pass the `distribution` that was used to salt it.
    """
    if distribution:
        return distribution.join(rows, users.select("user_id", *USER_DETAILS), "left")
    return with_user_columns(rows, users, *USER_DETAILS)


def with_known_user_flag(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `known_user` flag that is true if the row's `user_id` exists in `users`."""
    flagged = with_user_columns(rows, users, F.lit(True).alias("known_user"))
    return flagged.fillna({"known_user": False})


def with_user_columns(
    rows: DataFrame, users: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join user columns on `user_id`. No broadcast hint, as `users` grows with the data."""
    user_lookup = users.where(F.col("user_id").isNotNull()).select("user_id", *columns)
    return join_groups(rows, user_lookup, ["user_id"], "left")


def _filter_positive_amounts(transactions: DataFrame, *columns: str) -> DataFrame:
    return transactions.where(F.col("amount") > 0).select("transaction_id", *columns)
