"""Apply daily batches of new, late-arriving and corrected payments to Silver and the stored marts.

Each delta row is a complete new version of a payment, and `run_date` identifies its extract. Each
table commits its last applied run date together with the data, so any of these jobs can be safely
interrupted and restarted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of, month_of
from tallylake.functions.money import total
from tallylake.operators.joins import join_groups, join_sparse, union_by_name
from tallylake.plans import marts
from tallylake.plans.payments import with_cleaned_codes
from tallylake.plans.silver import category_partitioning, enrich_payments, silver_rows
from tallylake.plans.staging import stage_payments
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.revisions import MergeOnReadTable
from tallylake.sources.tables import WriteDistribution, Table
from tallylake.sources.workspace import materialize


class IncrementalSilver:
    """A merge-on-read Silver table in which each row is versioned by `run_date`.

    Daily corrections are few but scattered across months. A merge therefore appends only the new
    rows and the IDs they supersede, and `read` filters out the older versions. `purge` then
    physically deletes those versions, in a single rewrite for any number of run dates.
    """

    def __init__(self, spark: SparkSession, location: str):
        # Also partition by month so corrections to recent payments don't rewrite older partitions.
        partitioning = category_partitioning() | {"month": month_of("created_at")}
        self.table = Table(
            spark, f"{location}/payments", partitioning, WriteDistribution.BALANCED
        )
        self._superseded = Table(spark, f"{location}/superseded")

    def start(self, transactions: DataFrame, users: DataFrame) -> None:
        """Initialize Silver from a full extract if the table does not exist."""
        if not self.table.exists:
            null_run_date = F.lit(None).cast("date")
            self.table.replace(
                silver_rows(transactions, users).withColumn("run_date", null_run_date)
            )

    def apply(self, deltas: DataFrame, users: DataFrame) -> list[date]:
        """Merge pending run dates, oldest first, then purge. Return the merged dates."""
        pending_dates = _pending_run_dates(self.table, deltas)
        for run_date in pending_dates:
            self.merge(deltas, users, run_date)
        self.purge()
        return pending_dates

    def merge(self, deltas: DataFrame, users: DataFrame, run_date: date) -> None:
        """Upsert one run date's deltas. A version without a positive amount acts as a delete."""
        batch_df = deltas.where(F.col("run_date") == run_date)
        checkpoint = run_date.isoformat()
        superseded_ids = batch_df.select(
            "transaction_id", F.col("run_date").alias("superseded_on")
        )
        self._superseded.append(superseded_ids, checkpoint)
        self.table.append(
            enrich_payments(batch_df.distinct(), users, "run_date"), checkpoint
        )

    def read(self) -> DataFrame:
        """Return the current version of each payment."""
        df = self.table.read()
        return (
            self._match_outdated(df, "left_anti") if self._has_outdated_rows() else df
        )

    def purge(self) -> None:
        """Delete superseded rows, rewriting only the partitions that contain them."""
        if not self._has_outdated_rows():
            return
        affected_partitions = self.table.partitions_of(
            self._match_outdated(self.table.read(), "left_semi")
        )
        current_df = self._match_outdated(
            self.table.read_partitions(affected_partitions), "left_anti"
        )
        self.table.replace_partitions(current_df, affected_partitions)
        self._superseded.replace(self._superseded.read().where(~self._is_merged()))

    def _has_outdated_rows(self) -> bool:
        return self.table.position is not None and bool(self._superseded.partitions())

    def _is_merged(self) -> Column:
        """Whether a superseded ID's new rows are committed; a merge can fail between the writes."""
        return F.col("superseded_on") <= date.fromisoformat(self.table.position)

    def _match_outdated(self, df: DataFrame, how: str) -> DataFrame:
        superseded_ids = self._superseded.read().where(self._is_merged())
        is_older_version = F.col("run_date").isNull() | (
            F.col("run_date") < F.col("superseded_on")
        )
        return join_sparse(df, superseded_ids, "transaction_id", how, is_older_version)


class MonthlyExtract:
    """A copy of the initial extract, partitioned by month so refreshes read only affected months.

    The original extract would need a full scan, because Spark cannot skip row groups based on a
    TIMESTAMP_NTZ filter. Deltas don't include the previous version's creation time, so each row
    also stores an 8-byte hash of its ID. Only that column is read from unaffected months.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location, {"month": F.col("month")})

    def start(self, transactions: DataFrame) -> None:
        """Initialize the table from a full extract if it does not exist."""
        if not self._table.exists:
            self._table.replace(
                transactions.select(*TRANSACTIONS.names, _id_hash(), _month_column())
            )

    def read(self, months: list[date]) -> DataFrame:
        """Read the payments for `months`, each given as the first day of the month."""
        return self._table.read(F.col("month").isin(months)).select(*TRANSACTIONS.names)

    def versions_of_changed(self, deltas: DataFrame, since: date) -> DataFrame:
        """Return all versions of the payments that have a delta on or after `since`."""
        changed_ids = _distinct_transaction_ids(
            deltas.where(F.col("run_date") >= since)
        )
        matched_df = self._table.read().join(
            changed_ids.select(_id_hash()), "id_hash", "left_semi"
        )
        versions = self.read(_collect_months(matched_df)).unionByName(
            deltas.drop("run_date")
        )
        return join_groups(versions, changed_ids, ["transaction_id"], "left_semi")


class IncrementalDailySummary:
    """The daily summary mart, partitioned by day so a refresh rewrites only the affected days.

    Creates its own `MonthlyExtract` unless a shared one is provided.
    """

    def __init__(
        self, spark: SparkSession, location: str, extract: MonthlyExtract | None = None
    ):
        self.table = Table(
            spark,
            location,
            {"day": day_of("transaction_date")},
            WriteDistribution.ONE_FILE,
        )
        self._extract = extract or MonthlyExtract(spark, f"{location}/extract")

    def start(self, transactions: DataFrame) -> None:
        """Initialize the mart from a full extract if the table does not exist."""
        self._extract.start(transactions)
        if not self.table.exists:
            self.table.replace(marts.daily_summary(stage_payments(transactions)))

    def refresh(self, transactions: DataFrame, deltas: DataFrame) -> list[date]:
        """Recompute and return the days affected by pending `deltas`.

        `transactions` is the initial extract, and `deltas` holds all subsequent versions.
        """
        pending_dates = _pending_run_dates(self.table, deltas)
        if not pending_dates:
            return []
        self._extract.start(transactions)
        versions = self._extract.versions_of_changed(deltas, pending_dates[0])
        affected_partitions = self.table.partitions_of(stage_payments(versions))
        affected_days = sorted(
            date.fromisoformat(day) for (day,) in affected_partitions
        )
        base_df = self._extract.read(
            sorted({day.replace(day=1) for day in affected_days})
        )
        current_df = get_current_records(base_df, deltas)
        staged_df = stage_payments(
            current_df.where(day_of("created_at").isin(affected_days))
        )
        self.table.replace_partitions(
            marts.daily_summary(staged_df),
            affected_partitions,
            pending_dates[-1].isoformat(),
        )
        return affected_days


class IncrementalUserMetrics:
    """The user metrics mart, backed by partial aggregates per user, category and month.

    A refresh re-aggregates only the months in which a user's payments changed, and writes only
    those users. The high-value flag depends on all users, so it is computed at read time.
    Creates its own `MonthlyExtract` unless a shared one is provided.
    """

    def __init__(
        self, spark: SparkSession, location: str, extract: MonthlyExtract | None = None
    ):
        self._sums = MergeOnReadTable(spark, f"{location}/sums", ["user_id", "month"])
        self._totals = MergeOnReadTable(spark, f"{location}/totals", ["user_id"])
        self._extract = extract or MonthlyExtract(spark, f"{location}/extract")
        self.table = self._totals.table

    def start(self, transactions: DataFrame, users: DataFrame) -> None:
        """Initialize the mart from a full extract if the table does not exist."""
        self._extract.start(transactions)
        if not self._sums.table.exists:
            self._sums.revise(
                marts.compute_user_partial_aggregates(
                    stage_payments(transactions), _month_column()
                )
            )
        if not self.table.exists:
            self._totals.revise(
                marts.finalize_user_totals(
                    marts.merge_partial_aggregates(self._sums.read()), users
                )
            )

    def refresh(
        self, transactions: DataFrame, deltas: DataFrame, users: DataFrame
    ) -> list[date]:
        """Recompute metrics for users affected by pending `deltas` and return the months read.

        `transactions` is the initial extract, and `deltas` holds all subsequent versions.
        """
        pending_dates = _pending_run_dates(self.table, deltas)
        if not pending_dates:
            return []
        self._extract.start(transactions)
        versions = self._extract.versions_of_changed(deltas, pending_dates[0])
        affected_keys = materialize(
            versions.select("user_id", _month_column()).distinct()
        )
        affected_months = _collect_months(affected_keys)
        current_df = get_current_records(self._extract.read(affected_months), deltas)
        staged_df = stage_payments(current_df).select("*", _month_column())
        affected_payments = join_groups(
            staged_df, affected_keys, ["user_id", "month"], "left_semi"
        )
        self._sums.revise(
            marts.compute_user_partial_aggregates(affected_payments, F.col("month")),
            affected_keys,
            pending_dates[-1].isoformat(),
        )

        affected_users = affected_keys.select("user_id").distinct()
        category_aggs = marts.merge_partial_aggregates(
            self._sums.read().join(affected_users, "user_id", "left_semi")
        )
        self._totals.revise(
            marts.finalize_user_totals(category_aggs, users),
            affected_users,
            pending_dates[-1].isoformat(),
        )
        return affected_months

    def read(self) -> DataFrame:
        """Read the mart and add the high-value flag."""
        return marts.flag_high_value_users(self._totals.read()).drop("squares")

    def compact(self) -> None:
        """Compact the underlying tables to remove rows superseded by refreshes."""
        self._sums.compact()
        self._totals.compact()


def apply_deltas(
    transactions: DataFrame, deltas: DataFrame, users: DataFrame, location: str
) -> None:
    """Apply `deltas` to Silver and both marts under `location`, initializing any missing tables."""
    spark = transactions.sparkSession
    silver = IncrementalSilver(spark, f"{location}/silver")
    silver.start(transactions, users)
    silver.apply(deltas, users)

    extract = MonthlyExtract(spark, f"{location}/extract")
    daily_mart = IncrementalDailySummary(spark, f"{location}/daily_summary", extract)
    daily_mart.start(transactions)
    daily_mart.refresh(transactions, deltas)

    user_mart = IncrementalUserMetrics(spark, f"{location}/user_metrics", extract)
    user_mart.start(transactions, users)
    user_mart.refresh(transactions, deltas, users)


def get_current_records(transactions: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return `transactions` upserted with the latest delta for each transaction ID."""
    latest_versions = deltas.groupBy("transaction_id").agg(
        F.max_by(F.struct(*TRANSACTIONS.names), "run_date").alias("version")
    )
    unchanged_df = join_sparse(
        transactions, _distinct_transaction_ids(deltas), "transaction_id", "left_anti"
    )
    return unchanged_df.unionByName(latest_versions.select("version.*"))


def status_transitions(transactions: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the payment count, total amount and maximum age per run date and status transition."""
    statuses = transactions.select("transaction_id", "status")
    initial_statuses = join_groups(
        statuses, _distinct_transaction_ids(deltas), ["transaction_id"], "left_semi"
    )
    updates = deltas.select(
        "transaction_id", "status", "run_date", "amount", "created_at"
    )
    versions = with_cleaned_codes(union_by_name([updates, initial_statuses]).distinct())
    version_window = Window.partitionBy("transaction_id").orderBy(
        F.asc_nulls_first("run_date")
    )
    return (
        versions.withColumn("from_status", F.lag("status").over(version_window))
        .where(F.col("from_status") != F.col("status"))
        .groupBy("run_date", "from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("tx_count"),
            total().alias("total_amount"),
            F.max(F.datediff("run_date", day_of("created_at"))).alias("max_age_days"),
        )
    )


def _month_column() -> Column:
    return month_of("created_at").alias("month")


def _collect_months(df: DataFrame) -> list[date]:
    return sorted(row.month for row in df.select("month").distinct().collect())


def _id_hash() -> Column:
    return F.xxhash64("transaction_id").alias("id_hash")


def _distinct_transaction_ids(df: DataFrame) -> DataFrame:
    return df.select("transaction_id").distinct()


def _pending_run_dates(table: Table, deltas: DataFrame) -> list[date]:
    if table.position is not None:
        deltas = deltas.where(F.col("run_date") > date.fromisoformat(table.position))
    return sorted(
        row.run_date for row in deltas.select("run_date").distinct().collect()
    )
