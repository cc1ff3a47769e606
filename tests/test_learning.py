"""Tests for the ML jobs: model quality on held-out payments and absence of data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylake.defaults import TRAINING_END
from tallylake.functions.calendar import timestamp
from tallylake.learning import anomalies, forecast, fraud_model, queries
from tallylake.learning.scorecard import (
    Scorecard,
    fit_logistic_scorecard,
    fit_outlier_scorecard,
    slot_of,
)
from tallylake.sources.extracts import read_transactions, read_users
from tallylake.sources.files import Journal
from tallylake.sql_specs import sql_spec
from tests.comparison import assert_same_rows, run_sql
from tests.samples import payment, create_df, write_tables

FIRST_FORECAST_DAY = date(2025, 3, 18)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_sql(spec_name: str, columns: str, data_dir: str) -> pd.DataFrame:
    schema, rows = run_sql(f"SELECT {columns} FROM ({sql_spec(spec_name)})", data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in schema])


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def payments(large_dir) -> pd.DataFrame:
    columns = "transaction_id, user_id, category, amount::DOUBLE AS amount, created_at::DATE AS day"
    return run_reference_sql("clean_payments", columns, large_dir)


@pytest.fixture(scope="module")
def trained(spark, large_dir):
    sources = read_transactions(spark, large_dir), read_users(spark, large_dir)
    return fraud_model.train_on_history(*sources, TRAINING_END)


def test_classifier_outperforms_amount_baseline_on_holdout(trained, payments):
    model, holdout_df = trained
    scores_df = fraud_model.score(holdout_df, model)
    scored = to_pandas(scores_df).merge(payments, on="transaction_id", validate="1:1")
    auc = area_under_roc(scored.is_fraud, scored.score)
    assert len(scored) == (payments.day >= TRAINING_END.date()).sum()
    assert auc > max(0.85, area_under_roc(scored.is_fraud, scored.amount))
    assert 0.5 < scored.score.mean() / scored.is_fraud.mean() < 2
    assert fraud_model.evaluate_scores(scores_df)["area_under_roc"] == pytest.approx(
        auc, abs=1e-9
    )


def test_score_reasons_are_top_feature_contributions(trained):
    model, holdout_df = trained
    levels = to_pandas(holdout_df).set_index("transaction_id")
    slots = holdout_df.withColumns(
        {name: slot_of(name).cast("string") for name in model.points}
    )
    slots = to_pandas(slots).set_index("transaction_id")
    points = pd.DataFrame(
        {name: slots[name].map(model.points[name]) for name in model.points}
    )
    points = points.fillna(0.0)
    contributions = (points - points.mean())[model.base + points.sum(axis=1) >= 0]

    reasons = to_pandas(fraud_model.explain_scores(holdout_df, model))
    assert set(reasons.transaction_id) == set(contributions.index) != set()
    for reason in reasons.itertuples():
        expected = contributions.loc[reason.transaction_id]
        assert reason.level == levels.at[reason.transaction_id, reason.feature]
        assert reason.contribution == pytest.approx(expected[reason.feature], abs=1e-3)
        assert reason.contribution == pytest.approx(
            sorted(expected)[-reason.place], abs=1e-3
        )


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, awkward_dir):
    def train_and_score(df):
        users_df = read_users(spark, awkward_dir)
        model, holdout_df = fraud_model.train_on_history(df, users_df, TRAINING_END)
        return fraud_model.score(holdout_df, model).drop("is_fraud").collect()

    df = read_transactions(spark, awkward_dir)
    flipped_label = F.col("is_fraud") != (
        F.col("created_at") >= timestamp(TRAINING_END)
    )
    original = train_and_score(df)
    assert original and all(0 <= row.score <= 1 for row in original)
    assert_same_rows(
        train_and_score(df.withColumn("is_fraud", flipped_label)), original
    )


def test_scorecard_fits_known_probabilities_and_round_trips_through_storage(
    spark, location
):
    examples = [("risky", n < 500) for n in range(1000)] + [
        ("safe", n < 50) for n in range(5000)
    ]
    model = fit_logistic_scorecard(
        create_df(spark, "kind string, flag boolean", examples), ["kind"], "flag"
    )
    model.save(spark, location)
    assert Scorecard.load(spark, location) == model
    kinds_df = create_df(spark, "kind string", [("risky",), ("safe",), ("unseen",)])
    probabilities = dict(kinds_df.select("kind", model.probability()).collect())
    assert (probabilities["risky"], probabilities["safe"]) == pytest.approx(
        (0.5, 0.01), rel=0.1
    )
    assert probabilities["safe"] < probabilities["unseen"] < probabilities["risky"]


def test_rare_level_of_high_cardinality_feature_gets_its_own_weight(spark):
    common_rows = [
        (f"chain {n}", visit == 0) for n in range(600) for visit in range(10)
    ]
    train_df = create_df(
        spark, "shop string, flag boolean", common_rows + [("kiosk", True)] * 4
    )
    shops_df = create_df(spark, "shop string", [("kiosk",), ("unseen",)])
    logistic_model = fit_logistic_scorecard(train_df, ["shop"], "flag")
    outlier_model = fit_outlier_scorecard(train_df, ["shop"])
    kiosk, unseen = shops_df.select(
        logistic_model.probability(), outlier_model.total()
    ).collect()
    assert kiosk[0] > 3 * unseen[0]
    assert unseen[1] - kiosk[1] == pytest.approx(math.log(4), abs=1e-3)


def test_saved_classifier_reproduces_reported_scores_and_metrics(
    spark, medium_dir, location
):
    scored_df = queries.fraud_classifier(spark, medium_dir, model_location=location)
    sources = read_transactions(spark, medium_dir), read_users(spark, medium_dir)
    _, holdout_df = fraud_model.train_on_history(*sources, TRAINING_END)
    rescored_df = fraud_model.score(holdout_df, Scorecard.load(spark, location))
    assert_same_rows(rescored_df.collect(), scored_df.collect())
    metrics = Journal(spark, f"{location}/quality").last()
    scores = to_pandas(scored_df)
    assert metrics["payments"] == len(scores)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scores.is_fraud, scores.score)
    )


def test_stream_scoring_meets_auc_threshold_using_only_payload(spark, large_dir):
    scored = to_pandas(queries.stream_fraud_scoring(spark, large_dir))
    assert area_under_roc(scored.is_fraud, scored.score) > 0.8


def test_all_accepted_messages_are_scored_despite_missing_fields(spark, awkward_dir):
    scored = to_pandas(queries.stream_fraud_scoring(spark, awkward_dir))
    events = run_reference_sql("accepted_events", "*", awkward_dir)
    assert sorted(scored.topic_offset) == sorted(events.topic_offset)
    assert scored.score.between(0, 1).all()
    payload_columns = [
        "amount",
        "currency",
        "category",
        "merchant",
        "status",
        "created_at",
    ]
    by_payload = events.merge(scored, on="topic_offset").groupby(
        payload_columns, dropna=False
    )
    assert by_payload.score.nunique().max() == 1


def test_anomaly_scores_outperform_amount_baseline(spark, large_dir, payments):
    scored = to_pandas(queries.anomaly_scores(spark, large_dir)).merge(
        payments, validate="1:1"
    )
    assert len(scored) == len(payments)
    auc = area_under_roc(scored.is_fraud, scored.score)
    assert auc > max(0.8, area_under_roc(scored.is_fraud, scored.amount))


def test_labels_do_not_leak_into_anomaly_scores(spark, awkward_dir):
    df = read_transactions(spark, awkward_dir)
    original, flipped = (
        anomalies.anomaly_scores(source_df).drop("is_fraud").collect()
        for source_df in (df, df.withColumn("is_fraud", ~F.col("is_fraud")))
    )
    assert original and all(math.isfinite(row.score) for row in original)
    assert_same_rows(flipped, original)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_dir, payments
):
    segments = (
        to_pandas(queries.user_segments(spark, large_dir))
        .set_index("user_id")
        .sort_index()
    )
    by_user = payments.groupby("user_id")
    last_payment_dates = pd.to_datetime(by_user.day.max())
    idle_days = (last_payment_dates.max() - last_payment_dates).dt.days
    features = np.column_stack(
        [np.log(by_user.size()), np.log(by_user.amount.mean()), idle_days]
    )
    assert np.allclose(segments[["log_count", "log_mean", "idle_days"]], features)

    scaled = (features - features.mean(0)) / features.std(0)
    labels = segments.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == segment].mean(0) for segment in range(5)])
    nearest = ((scaled[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.5 * (scaled**2).sum()


@pytest.mark.parametrize(
    "amounts", [["10.00", "10.00"], ["10.00", "10.00", "75.00"]], ids=len
)
def test_segmentation_handles_fewer_users_than_segments(spark, tmp_path, amounts):
    rows = [
        payment(f"t{n}", amount, user_id=f"u{n}") for n, amount in enumerate(amounts)
    ]
    result = queries.user_segments(spark, write_tables(tmp_path, raw_transactions=rows))
    segments = [row.segment for row in result.orderBy("user_id").collect()]
    assert len(segments) == len(amounts) and segments[0] == segments[1]
    assert set(segments) == set(range(len(set(amounts))))


def test_forecast_outperforms_trailing_four_week_mean(spark, large_dir, payments):
    result = to_pandas(queries.volume_forecast(spark, large_dir)).fillna(
        {"category": ""}
    )
    counts = payments.fillna({"category": ""}).groupby(["category", "day"]).size()
    keys = zip(result.category, result.day)
    assert list(result.actual_count) == [counts.get(key, 0) for key in keys]

    lag_days = np.array([(FIRST_FORECAST_DAY - day).days for _, day in counts.index])
    baseline = counts[(lag_days >= 1) & (lag_days <= 28)].groupby("category").sum() / 28
    baseline_error = (
        (result.category.map(baseline).fillna(0) - result.actual_count).abs().sum()
    )
    assert (result.forecast_count - result.actual_count).abs().sum() < baseline_error


def test_future_payments_do_not_leak_into_forecast(spark, awkward_dir):
    df = read_transactions(spark, awkward_dir)
    with_future, history_only = (
        forecast.forecast_volume(source_df, FIRST_FORECAST_DAY)
        .drop("actual_count")
        .collect()
        for source_df in (df, df.where(F.to_date("created_at") < FIRST_FORECAST_DAY))
    )
    assert len(with_future) == 14 * len({row.category for row in with_future}) > 0
    assert all(0 <= row.forecast_count < math.inf for row in with_future)
    assert_same_rows(with_future, history_only)


def test_forecast_uses_oldest_history(spark, medium_dir):
    df = read_transactions(spark, medium_dir)
    full_total, truncated_total = (
        forecast.forecast_volume(source_df, FIRST_FORECAST_DAY)
        .agg(F.sum("forecast_count"))
        .first()[0]
        for source_df in (df, df.where(F.to_date("created_at") >= date(2024, 12, 17)))
    )
    assert full_total != pytest.approx(truncated_total)
