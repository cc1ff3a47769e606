"""Identify and quarantine the invalid payments that cause a quality gate to fail."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import total
from tallylake.functions.text import VALID_STATUSES, normalize_codes
from tallylake.plans.payments import with_known_user_flag
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.tables import Table

log = logging.getLogger(__name__)


def validate_payments(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate source rows, adding occurrence counts (`copies`) and failed rules (`reasons`)."""
    rules = {
        "null_amount": F.col("amount").isNull(),
        "nonpositive_amount": F.col("amount") <= 0,
        "unknown_user": ~F.col("known_user"),
        "bad_status": ~normalize_codes()["status"].isin(*VALID_STATUSES),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    deduplicated = transactions.groupBy(*TRANSACTIONS.names).agg(
        F.count("*").alias("copies")
    )
    return with_known_user_flag(deduplicated, users).select(
        *TRANSACTIONS.names, reasons.alias("reasons"), "copies"
    )


class ValidatedPayments:
    """An extract split into valid and quarantined partitions in a single write."""

    def __init__(self, spark: SparkSession, location: str):
        validation_status = F.when(F.col("reasons") == "", "valid").otherwise(
            "quarantined"
        )
        self._table = Table(spark, location, {"verdict": validation_status})

    def rebuild(self, transactions: DataFrame, users: DataFrame) -> dict[str, int]:
        """Overwrite both partitions and return the number of payments in each."""
        written_count = self._table.replace(validate_payments(transactions, users))
        quarantined_count = self.quarantined().count()
        counts = {
            "valid": written_count - quarantined_count,
            "quarantined": quarantined_count,
        }
        log.info("screened payments: %s", counts)
        return counts

    def valid(self) -> DataFrame:
        """Return the deduplicated payments that pass all validation rules."""
        return self._table.read_partitions({("valid",)}).select(*TRANSACTIONS.names)

    def quarantined(self) -> DataFrame:
        """Return the invalid payments with all raw source columns, plus `reasons` and `copies`."""
        return self._table.read_partitions({("quarantined",)})


def find_orphan_users(
    transactions: DataFrame, users: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find paying user IDs missing from `users`, with payment stats and last snapshot details."""
    payment_stats = transactions.groupBy("user_id").agg(
        F.count("*").alias("tx_count"),
        total().alias("total_amount"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
    )
    last_seen = snapshots.groupBy("user_id").agg(
        F.max("run_date").alias("last_seen_on"),
        F.max_by("username", "run_date").alias("last_username"),
    )
    closed_accounts = last_seen.join(users, "user_id", "left_anti")
    return payment_stats.join(users, "user_id", "left_anti").join(
        closed_accounts, "user_id", "left"
    )
