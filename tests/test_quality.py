"""Tests for data quality checks, gates and reconciliation on rows with known violations."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.plans.silver import silver_rows
from tallylake.plans.staging import stg_transactions
from tallylake.quality import checks, gates
from tallylake.quality.quarantine import ValidatedPayments
from tallylake.quality.reconciliation import reconcile_layers
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import (
    MICROSECOND,
    NOON,
    payment,
    create_df,
    make_transactions_df,
    make_user,
    make_users_df,
)


def test_checks_count_violations_in_a_single_scan(spark, location):
    codes = ["a", "a", "a", "b", "b", "long", "", None, None]
    create_df(spark, "size int, code string", enumerate(codes)).write.parquet(location)
    relations = {
        "items": spark.read.parquet(location),
        "codes": create_df(
            spark, "code string", [("a",), ("a",), ("unused",), (None,)]
        ),
    }
    expected = {
        checks.NotNull("items", "code"): 2,
        checks.NotNull("items", "size"): 0,
        checks.MaxLength("items", "code", 1): 1,
        checks.InRange("items", "size", 1, 6): 3,
        checks.AcceptedValues("items", "code", ("long",)): 3,
        checks.Unique("items", "code"): 2,
        checks.UniqueKey("items", "code"): 3,
        checks.Unique("items", "size"): 0,
        checks.ForeignKey("items", "code", parent="codes"): 4,
    }
    report_df = checks.run_checks(list(expected), relations)
    assert get_physical_plan(report_df).count("ReadSchema") == 1
    assert_same_rows(
        report_df.collect(),
        [("items", check.column, check.name, n) for check, n in expected.items()],
    )


@pytest.mark.parametrize(
    ("extra_age", "passed"), [(timedelta(0), True), (MICROSECOND, False)]
)
def test_freshness_threshold_is_25_hours_inclusive(spark, extra_age, passed):
    now = NOON + timedelta(hours=25) + extra_age
    assert (
        gates.freshness(make_transactions_df(spark, payment("t1")), now).first().passed
        == passed
    )


def test_quality_gate_allows_ten_percent_fraud_rate_and_null_amounts(spark):
    df = make_transactions_df(
        spark, *(payment(f"t{n}", None, is_fraud=n == 0) for n in range(10))
    )
    gates.enforce_quality_gate(
        gates.run_business_checks(df, make_users_df(spark, make_user()))
    )


def test_quality_gate_error_lists_all_failed_checks(spark):
    df = make_transactions_df(
        spark, payment("t1", "0.00", user_id="unknown", is_fraud=True)
    )
    reports = gates.freshness(df, NOON + timedelta(2)), gates.run_business_checks(
        df, make_users_df(spark)
    )
    with pytest.raises(gates.QualityGateError) as exc_info:
        gates.enforce_quality_gate(*reports)
    for name in (
        "recent_count",
        "nonpositive_amounts",
        "orphan_transactions",
        "fraud_rate_pct",
    ):
        assert name in str(exc_info.value)


def test_every_payment_is_either_valid_or_quarantined(spark, location):
    valid = payment("fine", status=" PENDING")
    invalid = payment("bad", "-1.00", user_id="unknown", status="refunded")
    validated = ValidatedPayments(spark, location)
    counts = validated.rebuild(
        make_transactions_df(spark, valid, valid, invalid, invalid),
        make_users_df(spark, make_user()),
    )
    assert counts == {"valid": 1, "quarantined": 1}
    assert validated.valid().first().asDict() == valid
    reasons = "nonpositive_amount,unknown_user,bad_status"
    assert validated.quarantined().first().asDict() == invalid | {
        "reasons": reasons,
        "copies": 2,
    }


def test_reconciliation_detects_row_dropped_between_layers(spark):
    sources = make_transactions_df(
        spark, payment("t1"), payment("t1"), payment("t2")
    ), make_users_df(spark)
    incomplete_silver_df = silver_rows(*sources).where(F.col("transaction_id") != "t2")
    totals = reconcile_layers(
        sources[0], stg_transactions(*sources), incomplete_silver_df
    ).first()
    assert totals.staging_rows - totals.repeated_rows - totals.silver_rows == 1
    assert totals.staging_amount - totals.repeated_amount - totals.silver_amount == 10
