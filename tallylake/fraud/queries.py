"""Named queries that run the fraud analyses over an extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.fraud import audit, networks, outliers, patterns
from tallylake.sources.extracts import read_transactions


def transaction_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a Z-score above 2 within their day, category and currency."""
    return outliers.find_peer_outliers(read_transactions(spark, data_dir))


def user_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a Z-score above 2 relative to the user's prior payments."""
    return outliers.find_user_outliers(read_transactions(spark, data_dir))


def clipped_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert thresholds per category and currency by iterative sigma clipping."""
    return outliers.compute_clipped_thresholds(read_transactions(spark, data_dir))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more payments by one user within ten minutes."""
    return patterns.velocity_alerts(read_transactions(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: the same completed payment under a new id within a minute."""
    return patterns.find_duplicate_charges(read_transactions(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment was successfully retried within an hour."""
    return patterns.match_failed_payment_retries(read_transactions(spark, data_dir))


def payment_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user and merchant features for every payment."""
    return patterns.compute_risk_signals(read_transactions(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of users linked by flagged payments at the same merchant on the same day."""
    return networks.find_fraud_rings(read_transactions(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user and merchant with ten iterations of fraud risk propagation."""
    return networks.propagate_risk(read_transactions(spark, data_dir))


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a rule that flags large amounts as fraud, at every possible threshold."""
    return audit.sweep_thresholds(read_transactions(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample 100 flagged and 100 unflagged payments per category for manual audit."""
    return audit.stratified_sample(read_transactions(spark, data_dir))
