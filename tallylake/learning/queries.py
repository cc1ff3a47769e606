"""ML jobs exposed as named queries over a directory of extracts."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.defaults import TRAINING_END
from tallylake.learning import anomalies, forecast, fraud_model, segments
from tallylake.sources.extracts import read_transactions, read_users, stream_table
from tallylake.sources.files import Journal
from tallylake.sources.workspace import new_temp_location

log = logging.getLogger(__name__)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    model_location: str | None = None,
) -> DataFrame:
    """Train a fraud model, save it with its evaluation metrics, and return the held-out scores."""
    model, held_out = fraud_model.train_on_history(
        read_transactions(spark, data_dir), read_users(spark, data_dir), training_end
    )
    scored = fraud_model.score(held_out, model)
    metrics = fraud_model.evaluate_scores(scored)
    location = model_location or new_temp_location(spark, "fraud-model")
    model.save(spark, location)
    Journal(spark, f"{location}/quality").append(metrics)
    log.info(
        "stored the fraud model in %s; on held-out payments: %s", location, metrics
    )
    return scored


def fraud_score_reasons(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the top three reasons for each held-out payment with a fraud score of at least 0.5."""
    model, held_out = fraud_model.train_on_history(
        read_transactions(spark, data_dir), read_users(spark, data_dir), training_end
    )
    return fraud_model.explain_scores(held_out, model)


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a payload-only fraud model, then use it to score each streamed message."""
    model_location = new_temp_location(spark, "payload-model")
    model = fraud_model.train_on_payloads(
        read_transactions(spark, data_dir), training_end
    )
    model.save(spark, model_location)
    job = fraud_model.MessageScorer(
        spark, new_temp_location(spark, "scores"), model_location
    )
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.result()


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unsupervised anomaly score for each payment."""
    return anomalies.anomaly_scores(read_transactions(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by frequency, ticket size and recency."""
    return segments.user_segments(read_transactions(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 18)
) -> DataFrame:
    """Return a two-week forecast of daily payment counts per category, alongside the actuals."""
    return forecast.forecast_volume(read_transactions(spark, data_dir), first_day)
