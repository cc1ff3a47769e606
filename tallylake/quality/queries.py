"""Data quality jobs exposed as named queries over a directory of extracts.

These queries report failures without raising. Pass a report to `gates.enforce_quality_gate` to use
it as a quality gate.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.defaults import RETENTION_START, RUN_TIME
from tallylake.operators.joins import union_by_name
from tallylake.plans.bronze import SNAPSHOT_TABLES
from tallylake.plans.silver import silver_rows, silver_table
from tallylake.plans.staging import stg_transactions
from tallylake.quality import (
    gates,
    messages,
    profiling,
    quarantine,
    reconciliation,
    suites,
)
from tallylake.sources.extracts import read_table, read_transactions, read_users
from tallylake.sources.open_tables import OpenTable
from tallylake.sources.workspace import new_temp_location
from tallylake.streaming.deliveries import deduplicate_events
from tallylake.streaming.payload import accepted_events


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty declared column tests on the sources, staging and marts."""
    sources = read_transactions(spark, data_dir), read_users(spark, data_dir)
    return suites.model_test_report(suites.build_test_relations(*sources))


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each source schema constraint."""
    return suites.constraint_report(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Check whether the source has payments from the last 25 hours."""
    return gates.freshness(read_transactions(spark, data_dir), as_of)


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the business checks: no non-positive amounts, no unknown users, fraud rate <= 10%."""
    return gates.run_business_checks(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def dq_gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the freshness and business checks for every past daily run."""
    return gates.gate_history(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into valid and quarantined rows; return the latter with failure reasons."""
    validated = quarantine.ValidatedPayments(
        spark, new_temp_location(spark, "screened")
    )
    validated.rebuild(read_transactions(spark, data_dir), read_users(spark, data_dir))
    return validated.quarantined().select(
        "transaction_id",
        "user_id",
        "amount",
        "status",
        "created_at",
        "reasons",
        "copies",
    )


def dq_orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paying user IDs missing from the users table, and when each was last seen."""
    return quarantine.find_orphan_users(
        read_transactions(spark, data_dir),
        read_users(spark, data_dir),
        read_table(spark, data_dir, "user_snapshots"),
    )


def lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging and Silver tables, then reconcile them against the source by day."""
    sources = read_transactions(spark, data_dir), read_users(spark, data_dir)
    lake_dir = new_temp_location(spark, "lake")
    staging = OpenTable(spark, f"{lake_dir}/staging")
    silver = silver_table(spark, f"{lake_dir}/silver")
    staging.replace(stg_transactions(*sources))
    silver.replace(silver_rows(*sources))
    return reconciliation.reconcile_layers(sources[0], staging.read(), silver.read())


def topic_reconciliation(
    spark: SparkSession, data_dir: str, retained_since: date = RETENTION_START
) -> DataFrame:
    """Find missing, extra and mismatched payments in the topic compared with the source."""
    events = deduplicate_events(
        accepted_events(read_table(spark, data_dir, "topic_messages"))
    )
    return reconciliation.reconcile_topic(
        read_transactions(spark, data_dir),
        read_users(spark, data_dir),
        events,
        retained_since,
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: payload fields that appear, go missing or change type."""
    return messages.audit_payload_fields(read_table(spark, data_dir, "topic_messages"))


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hour, how long payments take to reach the topic."""
    return messages.publish_lag(
        accepted_events(read_table(spark, data_dir, "topic_messages"))
    )


def source_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find source outages: gaps between payments that exceed `longer_than`."""
    return profiling.find_source_gaps(read_transactions(spark, data_dir), longer_than)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, unnormalized text, lengths, approximate cardinality."""
    return union_by_name(
        profiling.profile_columns(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in SNAPSHOT_TABLES
    )
