"""Data lake jobs exposed as named queries over a directory of extracts.

Each query writes its tables to a new location in the session's shared directory and returns the
result. To choose the output location, call the jobs directly or use the CLI.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.defaults import RUN_DATE, RUN_TIME
from tallylake.plans import gold, incremental, marts, silver, staging
from tallylake.plans.bronze import SNAPSHOT_TABLES, Bronze
from tallylake.plans.daily_run import Locations, run_daily_pipeline
from tallylake.plans.erasure import PersonalStores
from tallylake.plans.payments import clean_payments
from tallylake.plans.user_history import (
    UserHistory,
    last_run_date,
    diff_snapshots,
    with_point_in_time_user_details,
)
from tallylake.sources.extracts import (
    FolderSource,
    read_table,
    read_transactions,
    read_users,
)
from tallylake.sources.workspace import new_temp_location
from tallylake.streaming.payload import accepted_events


def bronze_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest both source tables unchanged into Bronze for a run date and return a summary."""
    bronze = Bronze(spark, new_temp_location(spark, "bronze"))
    bronze.land_snapshot(FolderSource(spark, data_dir), run_date)
    return bronze.describe(run_date)


def live_source_extract(
    spark: SparkSession, data_dir: str, cut: datetime = RUN_TIME
) -> DataFrame:
    """Ingest both tables as one verified snapshot as of `cut` and return a summary."""
    bronze = Bronze(spark, new_temp_location(spark, "bronze"))
    bronze.land_cut(FolderSource(spark, data_dir), cut)
    return bronze.describe(cut.date())


def bronze_read(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 2, 17)
) -> DataFrame:
    """Write all user snapshots partitioned by date, then read one date with partition pruning."""
    bronze = Bronze(spark, new_temp_location(spark, "bronze"))
    bronze.land_history("raw_users", read_table(spark, data_dir, "user_snapshots"))
    return bronze.read("raw_users", run_date)


def silver_transactions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build Silver from a Bronze snapshot: deduplicate, clean and enrich the valid payments."""
    locations = Locations.under(new_temp_location(spark, "lake"))
    bronze = Bronze(spark, locations.bronze)
    table = silver.silver_table(spark, locations.silver)
    silver.extract_and_transform(FolderSource(spark, data_dir), bronze, table, run_date)
    return table.read().drop("processed_at")


def bronze_silver_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract to Bronze, transform to Silver, and report by category and amount bucket."""
    return silver.bucket_report(silver_transactions(spark, data_dir, run_date))


def silver_partition_scan(
    spark: SparkSession, data_dir: str, category: str = "home/garden"
) -> DataFrame:
    """Write Silver, then read one category with partition pruning."""
    table = silver.silver_table(spark, new_temp_location(spark, "silver"))
    table.replace(
        silver.silver_rows(
            read_transactions(spark, data_dir), read_users(spark, data_dir)
        )
    )
    return silver.read_category(table, category).drop("processed_at")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the staging view: payments with user, calendar and bucket columns."""
    staged = staging.stg_transactions(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )
    return gold.register_temp_view(staged, "stg_transactions")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily mart as a view and return it sorted by date and total, descending."""
    mart = marts.daily_summary(
        staging.stage_payments(read_transactions(spark, data_dir))
    )
    return gold.register_temp_view(mart, "daily_summary").orderBy(
        F.desc("transaction_date"), F.desc("total_amount")
    )


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the user mart as a view and return it sorted by total spent, descending."""
    staged = staging.stage_payments(read_transactions(spark, data_dir))
    mart = marts.user_metrics(staged, read_users(spark, data_dir))
    return gold.register_temp_view(mart, "user_metrics").orderBy(
        F.desc("total_spent"), "user_id"
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish staging and both marts, and return their control totals."""
    store = gold.GoldStore(spark, new_temp_location(spark, "gold"))
    store.build({name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES})
    return gold.control_totals(store.open())


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the six daily steps, stopping at the first failure, and return each step's status."""
    locations = Locations.under(new_temp_location(spark, "lake"))
    source = FolderSource(spark, data_dir)
    return run_daily_pipeline(
        spark, source, locations, run_time, retry_delay=timedelta(0)
    ).summary()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize Silver, then upsert each day's new, late-arriving and corrected payments."""
    users = read_users(spark, data_dir)
    store = incremental.IncrementalSilver(spark, new_temp_location(spark, "silver"))
    store.start(read_transactions(spark, data_dir), users)
    store.apply(read_table(spark, data_dir, "transaction_deltas"), users)
    return store.read().drop("processed_at")


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the daily mart, then refresh the dates affected by transaction deltas."""
    transactions = read_transactions(spark, data_dir)
    mart = incremental.IncrementalDailySummary(
        spark, new_temp_location(spark, "daily-summary")
    )
    mart.start(transactions)
    mart.refresh(transactions, read_table(spark, data_dir, "transaction_deltas"))
    return mart.table.read().orderBy(F.desc("transaction_date"), F.desc("total_amount"))


def user_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the user mart, refresh the users affected by deltas, and recompute all flags."""
    transactions = read_transactions(spark, data_dir)
    users = read_users(spark, data_dir)
    mart = incremental.IncrementalUserMetrics(
        spark, new_temp_location(spark, "user-metrics")
    )
    mart.start(transactions, users)
    mart.refresh(transactions, read_table(spark, data_dir, "transaction_deltas"), users)
    return mart.read().orderBy(F.desc("total_spent"), "user_id")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment status transitions between consecutive extracts."""
    deltas = read_table(spark, data_dir, "transaction_deltas")
    return incremental.status_transitions(read_transactions(spark, data_dir), deltas)


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed users from consecutive snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "user_snapshots"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user history from earlier snapshots, then merge in the latest one."""
    snapshots = read_table(spark, data_dir, "user_snapshots")
    latest_date = last_run_date(snapshots) or RUN_DATE
    history = UserHistory(spark, new_temp_location(spark, "user-history"))
    history.start(snapshots.where(F.col("run_date") < latest_date))
    history.merge(snapshots.where(F.col("run_date") == latest_date), latest_date)
    return history.table.read()


def point_in_time_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with the user's point-in-time country and age, and their current country."""
    payments = clean_payments(
        read_transactions(spark, data_dir), "user_id", "amount", "created_at"
    )
    snapshots = read_table(spark, data_dir, "user_snapshots")
    return with_point_in_time_user_details(
        payments, snapshots, read_users(spark, data_dir)
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user snapshots and messages, erase closed accounts, and count the remaining records."""
    stores = PersonalStores(spark, new_temp_location(spark, "personal"))
    users = read_users(spark, data_dir)
    stores.fill(
        read_table(spark, data_dir, "user_snapshots"),
        accepted_events(read_table(spark, data_dir, "topic_messages")),
    )
    stores.erase_closed_accounts(users)
    return stores.report(users)
