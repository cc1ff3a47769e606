"""Quality gates for the daily run: a freshness check before it and business checks after it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import MICROSECOND, day_of, timestamp
from tallylake.functions.money import percentage
from tallylake.operators.intervals import calendar_span
from tallylake.operators.joins import union_by_name
from tallylake.plans.payments import with_known_user_flag
from tallylake.schemas import MONEY_TOTAL
from tallylake.sources.workspace import checkpoint_summary

# The daily run starts at 06:00, requires a payment in the last 25 hours and allows up to 10% fraud.
RUN_HOUR = timedelta(hours=6)
FRESHNESS_THRESHOLD = timedelta(hours=25)
MAX_FRAUD_PCT = 10


class QualityGateError(RuntimeError):
    """Raised when one or more checks in a quality gate fail."""


def enforce_quality_gate(*reports: DataFrame) -> None:
    """Raise a single `QualityGateError` listing all report rows where `passed` is false, if any."""
    failures = [
        ", ".join(
            f"{name}={value}"
            for name, value in row.asDict().items()
            if name != "passed"
        )
        for report in reports
        for row in report.where(~F.col("passed")).collect()
    ]
    if failures:
        raise QualityGateError(
            "\n".join([f"{len(failures)} check(s) failed:", *failures])
        )


def freshness(
    transactions: DataFrame, as_of: datetime, max_age: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Return a one-row report that counts payments at most `max_age` old and passes if any exist."""
    recent = transactions.where(F.col("created_at") >= timestamp(as_of - max_age))
    return recent.agg(
        timestamp(as_of).alias("as_of"),
        F.count("*").alias("recent_count"),
        (F.count("*") > 0).alias("passed"),
    )


def run_business_checks(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Check non-positive amounts, orphan transactions and the fraud rate, with one row per check."""
    metrics = _gate_counts(transactions, users).select(
        F.zeroifnull("nonpositive_amounts")
        .cast(MONEY_TOTAL)
        .alias("nonpositive_amounts"),
        F.zeroifnull("orphan_transactions")
        .cast(MONEY_TOTAL)
        .alias("orphan_transactions"),
        _rate_or_zero("fraud_count", "row_count")
        .cast(MONEY_TOTAL)
        .alias("fraud_rate_pct"),
    )
    threshold = F.when(
        F.col("check_name") == "fraud_rate_pct", MAX_FRAUD_PCT
    ).otherwise(0)
    return (
        metrics.unpivot([], metrics.columns, "check_name", "observed")
        .withColumn("threshold", threshold.cast(MONEY_TOTAL))
        .withColumn("passed", F.col("observed") <= F.col("threshold"))
    )


def gate_history(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Backtest both quality gates for every past run date in a single pass over the payments."""

    def first_run_date_at_or_after(ts: Column) -> Column:
        return F.date_add((ts - F.lit(RUN_HOUR + MICROSECOND)).cast("date"), 1)

    created_at = F.col("created_at")
    dated_transactions = transactions.withColumns(
        {
            "day": day_of("created_at"),
            "seen_from": first_run_date_at_or_after(created_at),
            "stale_from": first_run_date_at_or_after(
                created_at + F.lit(FRESHNESS_THRESHOLD + MICROSECOND)
            ),
        }
    )
    counts = checkpoint_summary(
        _gate_counts(dated_transactions, users, "day", "seen_from", "stale_from")
    )

    arrivals = counts.select(
        F.col("seen_from").alias("run_date"),
        "row_count",
        "nonpositive_amounts",
        "orphan_transactions",
        "fraud_count",
        F.col("row_count").alias("recent_count"),
        F.col("fraud_count").alias("recent_fraud"),
    )
    expirations = counts.select(
        F.col("stale_from").alias("run_date"),
        (-F.col("row_count")).alias("recent_count"),
        (-F.col("fraud_count")).alias("recent_fraud"),
    )
    date_spine = calendar_span(counts, "day").select(
        F.posexplode("days").alias("day_no", "run_date")
    )

    # One row per date, so the unpartitioned window stays small.
    cumulative_window = Window.orderBy("run_date")
    running_totals = [
        F.zeroifnull(F.sum(F.sum(n)).over(cumulative_window)).alias(n)
        for n in arrivals.columns[1:]
    ]
    runs = (
        union_by_name([arrivals, expirations, date_spine])
        .groupBy("run_date")
        .agg(F.max("day_no").alias("day_no"), *running_totals)
        .where(F.col("day_no") > 0)
    )
    fraud_rate = _rate_or_zero("fraud_count", "row_count")
    violation_count = F.col("nonpositive_amounts") + F.col("orphan_transactions")
    return runs.select(
        "run_date",
        "row_count",
        "nonpositive_amounts",
        "orphan_transactions",
        fraud_rate.alias("fraud_rate_pct"),
        "recent_count",
        _rate_or_zero("recent_fraud", "recent_count").alias("recent_fraud_rate_pct"),
        (F.col("recent_count") > 0).alias("fresh"),
        ((violation_count == 0) & (fraud_rate <= MAX_FRAUD_PCT)).alias("gate_passed"),
    )


def _gate_counts(transactions: DataFrame, users: DataFrame, *keys: str) -> DataFrame:
    """Compute the quality gate counts, pre-aggregating to join per user rather than per payment."""
    per_user = transactions.groupBy(*keys, "user_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive_amounts"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
    return (
        with_known_user_flag(per_user, users)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("nonpositive_amounts").alias("nonpositive_amounts"),
            F.sum(F.when(~F.col("known_user"), F.col("row_count"))).alias(
                "orphan_transactions"
            ),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )


def _rate_or_zero(numerator: str, denominator: str) -> Column:
    return F.zeroifnull(percentage(F.col(numerator), F.col(denominator))).cast(
        "decimal(5,2)"
    )
