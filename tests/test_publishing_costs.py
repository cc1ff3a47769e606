"""Tests for shuffle volume and handling of skewed user keys in polling and publishing."""

import pytest

from tallylake.streaming import queries
from tallylake.streaming.outbox import Outbox
from tests.costs import BUSY_PAYMENTS, PAYMENTS, generate_payments, measured
from tests.samples import HOUR, NOON, payment, make_transactions_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_sweep_shuffles_only_ids_of_existing_payments(spark, location):
    outbox = Outbox(spark, location)
    payments_df = generate_payments(spark)
    assert outbox.sweep(payments_df, NOON) == PAYMENTS
    late_df = make_transactions_df(spark, payment("late"), payment("late"))
    with measured(spark) as metrics:
        assert outbox.sweep(payments_df.union(late_df), NOON + HOUR) == 1
    assert metrics.shuffled_bytes < 2 * 25 * PAYMENTS


def test_publisher_distributes_skewed_user_across_tasks(spark, busy_dir):
    with measured(spark) as metrics:
        keys = [row.msg_key for row in queries.event_publish(spark, busy_dir).collect()]
    assert len(keys) == len(set(keys)) == PAYMENTS
    assert metrics.most_rows_in_a_task < BUSY_PAYMENTS


def test_streaming_pipeline_distributes_skewed_user_across_tasks(spark, busy_dir):
    with measured(spark) as metrics:
        (totals,) = queries.publish_and_consume(spark, busy_dir).collect()
    assert totals.tx_count == PAYMENTS
    assert metrics.most_rows_in_a_task < BUSY_PAYMENTS
