"""Data quality suites: source and model tests, and source schema constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import AMOUNT_BUCKETS
from tallylake.functions.text import VALID_STATUSES
from tallylake.plans.gold import MODELS
from tallylake.plans.payments import USER_DETAILS
from tallylake.plans.staging import stg_transactions
from tallylake.quality.checks import (
    AcceptedValues,
    Check,
    ForeignKey,
    InRange,
    MaxLength,
    NotNull,
    Unique,
    UniqueKey,
    run_checks,
)
from tallylake.schemas import AGE_RANGE, TRANSACTIONS, USERS
from tallylake.sources.workspace import materialize


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [NotNull(relation, column) for column in columns]


MODEL_TESTS = (
    *_not_null_checks("raw_transactions", "transaction_id", "amount"),
    Unique("raw_transactions", "transaction_id"),
    AcceptedValues("raw_transactions", "status", VALID_STATUSES),
    *_not_null_checks("raw_users", "user_id", "email"),
    Unique("raw_users", "user_id"),
    Unique("raw_users", "email"),
    *_not_null_checks("stg_transactions", "transaction_id", "amount", "amount_bucket"),
    Unique("stg_transactions", "transaction_id"),
    AcceptedValues("stg_transactions", "amount_bucket", AMOUNT_BUCKETS),
    *_not_null_checks(
        "daily_summary", "transaction_date", "tx_count", "fraud_rate_pct"
    ),
    *_not_null_checks(
        "user_metrics", "user_id", "total_transactions", "is_high_value_user"
    ),
    Unique("user_metrics", "user_id"),
)

# Constraints the source database should enforce: required values, keys and column lengths.
SOURCE_CONSTRAINTS = (
    *_not_null_checks("raw_users", *USERS.names),
    UniqueKey("raw_users", "user_id"),
    UniqueKey("raw_users", "username"),
    UniqueKey("raw_users", "email"),
    MaxLength("raw_users", "username", 50),
    MaxLength("raw_users", "email", 100),
    MaxLength("raw_users", "country", 50),
    InRange("raw_users", "age", *AGE_RANGE),
    *_not_null_checks("raw_transactions", *TRANSACTIONS.names),
    UniqueKey("raw_transactions", "transaction_id"),
    ForeignKey("raw_transactions", "user_id", parent="raw_users"),
    MaxLength("raw_transactions", "currency", 3),
    MaxLength("raw_transactions", "category", 50),
    MaxLength("raw_transactions", "merchant", 100),
    MaxLength("raw_transactions", "status", 20),
)


def build_test_relations(
    transactions: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Return the sources and models keyed by name, for use when no Gold layer is persisted.

    Staging is materialized once, without the wide columns that no test or mart reads.
    """
    staging = materialize(
        stg_transactions(transactions, users).drop("merchant", *USER_DETAILS)
    )
    relations = {
        "raw_transactions": transactions,
        "raw_users": users,
        "stg_transactions": staging,
    }
    return {name: model.over(relations) for name, model in MODELS.items()} | relations


def model_test_report(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Run `MODEL_TESTS` on the named sources and models and return each test's result."""
    return run_checks(MODEL_TESTS, relations).withColumn(
        "passed", F.col("failures") == 0
    )


def constraint_report(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint in `SOURCE_CONSTRAINTS`."""
    report = run_checks(
        SOURCE_CONSTRAINTS, {"raw_transactions": transactions, "raw_users": users}
    )
    return report.toDF("table_name", "column_name", "rule", "violations")
