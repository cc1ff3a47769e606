"""Shuffle cost tests for jobs that enrich each payment with its user's history."""

import random

import pytest
from pyspark.sql import functions as F

from tallylake.fraud.patterns import compute_risk_signals, with_merchant_history
from tallylake.learning import anomalies, features, fraud_model
from tallylake.operators import skew
from tallylake.operators.lookback import (
    PriorMax,
    IsNew,
    PriorSum,
    with_lookback_measures,
)
from tests.comparison import assert_same_rows
from tests.costs import (
    BUSY_PAYMENTS,
    PAYMENTS,
    generate_payments,
    generate_users,
    measured,
)
from tests.samples import (
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    payment,
    create_df,
    make_transactions_df,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

TRAINING_END = NOON - 999 * MINUTE


def test_lookback_results_are_independent_of_skew_threshold(spark, monkeypatch):
    rng, value_col = random.Random(7), F.col("value")
    timestamps = [
        None,
        *(NOON + 5 * (n // 2) * MINUTE + n % 2 * MICROSECOND for n in range(40)),
    ]
    choices = (
        ["hot", "hot", "hot", "cold", "gone", None],
        timestamps,
        [None, -3, 40],
        [None, *"abcdef"],
    )
    events = [(event_id, *map(rng.choice, choices)) for event_id in range(300)]
    schema = "id int, key string, at timestamp_ntz, value long, shop string"
    events_df = create_df(spark, schema, events + events[:40])
    lookup_df = create_df(
        spark, "rank int, key string", enumerate(["hot", "hot", "cold", None])
    )
    measures = {
        "ever": PriorSum(value_col),
        "lately": PriorSum(value_col, within=30 * MINUTE),
        "lately_with_ties": PriorSum(value_col, within=5 * MINUTE, with_ties=True),
        "greatest": PriorMax(value_col),
        "new_shop": IsNew(F.col("shop")),
    }
    results = {}
    for rows_per_share in (1, 100, 1_000):
        monkeypatch.setattr(skew, "ROWS_PER_SHARE", rows_per_share)
        hot_key_count = len(skew.KeyDistribution.of(events_df, "key").shares_by_slot)
        results[hot_key_count] = with_lookback_measures(
            events_df, "key", "at", measures, lookup_df
        ).collect()
    assert len(results[4]) == len(events) + sum(event[1] == "hot" for event in events)
    assert_same_rows(results[1], results[4])
    assert_same_rows(results[0], results[4])


def test_lookback_splits_hot_key_across_tasks(spark):
    measures = {"earlier": PriorSum(F.lit(1))}
    with measured(spark) as metrics:
        result = with_lookback_measures(
            generate_payments(spark), "user_id", "created_at", measures
        ).collect()
    assert max(row.earlier for row in result) >= BUSY_PAYMENTS
    assert metrics.most_rows_in_a_task < BUSY_PAYMENTS


def test_training_shuffles_payments_three_times(spark):
    sources = generate_payments(spark, busy=0), generate_users(spark)
    with measured(spark) as metrics:
        model, holdout_df = fraud_model.train_on_history(*sources, TRAINING_END)
        assert len(fraud_model.score(holdout_df, model).collect()) == 1_000
    assert metrics.shuffled_rows < 3.5 * PAYMENTS


def test_explain_scores_adds_no_payment_shuffle_to_training(spark):
    sources = generate_payments(spark, busy=0), generate_users(spark)
    with measured(spark) as metrics:
        model, holdout_df = fraud_model.train_on_history(*sources, TRAINING_END)
        assert fraud_model.explain_scores(holdout_df, model, min_score=0).collect()
    assert metrics.shuffled_rows < 3.5 * PAYMENTS


def test_merchant_shuffle_includes_ids_only_for_scored_payments(spark):
    sources = generate_payments(spark, busy=0), generate_users(spark)

    def measure_shuffle_bytes(scored_count: int) -> int:
        with measured(spark) as metrics:
            rows = features.with_merchant_and_account(
                *sources, NOON - (scored_count - 1) * MINUTE
            ).collect()
        assert len(rows) == PAYMENTS
        assert len({row.transaction_id for row in rows} - {None}) == scored_count
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(1_000) < measure_shuffle_bytes(PAYMENTS) - 25 * (
        PAYMENTS - 1_000
    )


def test_risk_signals_shuffle_payments_three_times(spark):
    with measured(spark) as metrics:
        assert (
            len(compute_risk_signals(generate_payments(spark, busy=0)).collect())
            == PAYMENTS
        )
    assert metrics.shuffled_rows < 3.5 * PAYMENTS


def test_merchant_history_deduplicates_on_packed_ids(spark):
    payments_df = generate_payments(spark)
    later_df = make_transactions_df(
        spark, payment("later", created_at=NOON + 24 * HOUR)
    )
    with measured(spark) as metrics:
        (row,) = with_merchant_history(
            later_df, payments_df.union(payments_df).union(later_df)
        ).collect()
    assert row.merchant_prior_count == PAYMENTS
    assert row.merchant_prior_fraud == payments_df.where("is_fraud").count()
    assert metrics.shuffled_bytes < 2 * 42 * PAYMENTS


def test_anomaly_scoring_shuffles_payments_once(spark):
    with measured(spark) as metrics:
        assert (
            len(anomalies.anomaly_scores(generate_payments(spark, busy=0)).collect())
            == PAYMENTS
        )
    assert metrics.shuffled_rows < 1.2 * PAYMENTS
