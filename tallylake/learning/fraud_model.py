"""Fraud models trained on historical labels, for daily batch and streaming scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import timestamp
from tallylake.learning import features
from tallylake.learning.scorecard import Scorecard, fit_logistic_scorecard
from tallylake.plans.payments import clean_payments
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.workspace import materialize
from tallylake.streaming.job import AppendOnlyJob
from tallylake.streaming.payload import accepted_events

# Scores are ranked within equal-width buckets to avoid sorting them all in a single task.
_SCORE_BUCKETS = 10_000


def train_on_history(
    transactions: DataFrame, users: DataFrame, training_end: datetime
) -> tuple[Scorecard, DataFrame]:
    """Train on payments before `training_end`; return the model and the later payments to score."""
    feature_columns = (
        features.transaction_features()
        | features.user_history_features()
        | features.merchant_and_account_features()
    )
    features_df = materialize(
        features.with_merchant_and_account(transactions, users, training_end)
        .withColumns(feature_columns)
        .select("transaction_id", "is_fraud", "created_at", *feature_columns)
    )
    is_training = F.col("created_at") < timestamp(training_end)
    model = fit_logistic_scorecard(
        features_df.where(is_training), list(feature_columns), "is_fraud"
    )
    return model, features_df.where(~is_training)


def score(payments: DataFrame, model: Scorecard) -> DataFrame:
    """Return each payment's fraud probability alongside its label."""
    return payments.select(
        "transaction_id", "is_fraud", model.probability().alias("score")
    )


def explain_scores(
    payments: DataFrame, model: Scorecard, min_score: float = 0.5, max_reasons: int = 3
) -> DataFrame:
    """Return the top positive feature contributions for each payment scoring at least `min_score`.

    A feature's `contribution` is the log-odds of its level minus the average across `payments`.
    For an additive model this is the exact Shapley value. `odds_factor` is the same contribution
    expressed as an odds multiplier.
    """
    feature_points = {feature: model.points_of(feature) for feature in model.points}
    baseline = payments.agg(
        *(F.avg(points).alias(name) for name, points in feature_points.items())
    ).first()
    reasons = [
        F.struct(
            F.round(points - F.lit(baseline[name]), 4).alias("contribution"),
            F.lit(name).alias("feature"),
            F.col(name).alias("level"),
        )
        for name, points in feature_points.items()
    ]
    top_reasons = F.slice(F.sort_array(F.array(*reasons), asc=False), 1, max_reasons)
    return (
        payments.withColumn("score", model.probability())
        .where(F.col("score") >= min_score)
        .select(
            "transaction_id",
            "score",
            F.posexplode(top_reasons).alias("index", "reason"),
        )
        .where(F.col("reason.contribution") > 0)
        .select(
            "transaction_id",
            "score",
            (F.col("index") + 1).alias("place"),
            "reason.feature",
            "reason.level",
            "reason.contribution",
            F.exp("reason.contribution").alias("odds_factor"),
        )
    )


def evaluate_scores(scored: DataFrame) -> dict[str, float | None]:
    """Compute the payment count, fraud rate, mean score and exact ROC AUC."""
    by_score = scored.groupBy(
        F.floor(F.col("score") * _SCORE_BUCKETS).alias("range"), "score"
    ).agg(
        F.count_if("is_fraud").alias("flagged"),
        F.count_if(~F.col("is_fraud")).alias("unflagged"),
    )
    cumulative_negatives = F.sum("unflagged").over(
        Window.partitionBy("range").orderBy("score")
    )
    buckets = (
        by_score.withColumn(
            "pairs", F.col("flagged") * (cumulative_negatives - F.col("unflagged") / 2)
        )
        .withColumn("scores", F.col("score") * (F.col("flagged") + F.col("unflagged")))
        .groupBy("range")
        .sum("flagged", "unflagged", "pairs", "scores")
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bucket_positives, bucket_negatives, bucket_pairs, bucket_score_sum in sorted(
        buckets.collect()
    ):
        concordant_pairs += bucket_positives * negatives + bucket_pairs
        positives += bucket_positives
        negatives += bucket_negatives
        score_sum += bucket_score_sum
    payment_count = positives + negatives
    return {
        "payments": payment_count,
        "flagged_share": positives / payment_count if payment_count else None,
        "mean_score": score_sum / payment_count if payment_count else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def train_on_payloads(transactions: DataFrame, training_end: datetime) -> Scorecard:
    """Train on payments before `training_end`, using only fields present in a message payload."""
    training_df = transactions.where(F.col("created_at") < timestamp(training_end))
    feature_columns = _payload_features()
    payments = clean_payments(training_df, *TRANSACTIONS.names[2:]).withColumns(
        feature_columns
    )
    return fit_logistic_scorecard(payments, list(feature_columns), "is_fraud")


class MessageScorer(AppendOnlyJob):
    """Scores every accepted message with the latest payload model stored at `model_location`."""

    def __init__(self, spark: SparkSession, location: str, model_location: str):
        super().__init__(spark, location)
        self._model = Scorecard.load(spark, model_location)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            accepted_events(messages)
            .withColumns(_payload_features())
            .withColumn("score", self._model.probability())
            .select(
                "topic_partition", "topic_offset", "transaction_id", "is_fraud", "score"
            )
        )


def _payload_features() -> features.Features:
    return features.transaction_features() | {
        "merchant_name": F.coalesce("merchant", F.lit("unknown"))
    }
