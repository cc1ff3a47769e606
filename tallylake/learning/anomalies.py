"""Unsupervised anomaly scoring for payments. Fraud labels are not used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.learning.features import (
    user_history_features,
    transaction_features,
    with_user_history,
)
from tallylake.learning.scorecard import fit_outlier_scorecard
from tallylake.sources.workspace import materialize

# Summing per-feature scores assumes independence, so redundant features are excluded.
_ANOMALY_FEATURES = (
    "amount_in_category",
    "percent_of_usual_amount",
    "hour_of_day",
    "payment_status",
    "first_time_at_merchant",
)


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return an anomaly score for each payment. Rarer feature values give higher scores."""
    features_df = materialize(
        with_user_history(transactions)
        .withColumns(transaction_features() | user_history_features())
        .select("transaction_id", "is_fraud", *_ANOMALY_FEATURES)
    )
    model = fit_outlier_scorecard(features_df, _ANOMALY_FEATURES)
    return features_df.select(
        "transaction_id", "is_fraud", model.total().alias("score")
    )
