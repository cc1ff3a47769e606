"""Streaming jobs that analyse each user's payments over time: sessions and fraud follow-ups.

Only payments published on time are used, which limits a batch's lookback to a few hours. Each batch
writes only the changed rows for the users it contains.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud.patterns import find_alert_followups
from tallylake.functions.calendar import day_of, timestamp
from tallylake.operators.intervals import merge_intervals, preaggregate_intervals
from tallylake.operators.joins import join_groups
from tallylake.sources.revisions import MergeOnReadTable
from tallylake.sources.tables import WriteDistribution, Partition, Table
from tallylake.sources.workspace import cached
from tallylake.streaming.deliveries import DeliveryChanges, UniquePayments
from tallylake.streaming.payload import is_on_time


class UserSessions(UniquePayments):
    """Groups each user's payments into sessions that end after `max_gap` of inactivity."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, location)
        self._max_gap = max_gap
        partition_by = {"day": day_of("end")}
        self.sessions = MergeOnReadTable(
            spark, f"{location}/sessions", ["user_id", "end"], partition_by
        )

    def result(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        renames = {"start": "session_start", "end": "session_end"}
        return self.sessions.read().withColumnsRenamed(renames)

    def compact(self) -> None:
        self.sessions.compact()

    def _apply(self, changes: DeliveryChanges) -> None:
        payment_changes = changes.where(_is_on_time_with_user() & (F.col("amount") > 0))
        if not self.sessions.table.exists:
            self.sessions.revise(
                self._sessions_of(payment_changes.added), None, changes.batch_id
            )
        elif time_range := _get_time_range(payment_changes.touched):
            since = time_range[0] - self._max_gap
            partitions = _date_partitions_between(
                self.sessions.table, since, datetime.max
            )
            recent_sessions = self.sessions.read(
                partitions, F.col("end") >= timestamp(since)
            )
            bounds = _time_bounds_per_user(
                payment_changes.touched, self._max_gap, self._max_gap
            )
            with cached(_within(recent_sessions, bounds, "start", "end")) as affected:
                if payment_changes.withdrawn is None:
                    updated = self._sessions_of(payment_changes.added, affected)
                else:
                    updated = self._sessions_of(
                        self._payments_behind(payment_changes, affected)
                    )
                self.sessions.revise(updated, affected, changes.batch_id)

    def _payments_behind(
        self, changes: DeliveryChanges, sessions: DataFrame
    ) -> DataFrame:
        """Return the payments needed to recompute `sessions`, which a retraction may have split."""
        endpoints = sessions.select(
            "user_id", F.explode(F.array("start", "end")).alias("created_at")
        )
        event_times = endpoints.union(changes.touched.select("user_id", "created_at"))
        start, end = _get_time_range(event_times)
        candidates = changes.history().where(_created_between(start, end))
        return _within(candidates, _time_bounds_per_user(event_times))

    def _sessions_of(
        self, payments: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Sessionize `payments`, merging them with any `existing` sessions."""
        metrics = {
            "tx_count": F.lit(1),
            "total_amount": F.col("amount"),
            "fraud_count": F.col("is_fraud").cast("int"),
        }
        intervals = preaggregate_intervals(
            payments.withColumns(metrics),
            ["user_id"],
            "created_at",
            self._max_gap,
            list(metrics),
        )
        if existing is not None:
            intervals = intervals.unionByName(existing)
        return merge_intervals(intervals, ["user_id"], self._max_gap, list(metrics))


class FraudFollowups(UniquePayments):
    """Finds unflagged payments made `within` a given time after a flagged one by the same user."""

    def __init__(
        self, spark: SparkSession, location: str, within: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, location)
        self._within = within
        partition_by = {"day": day_of("created_at")}
        self._payments = Table(
            spark, f"{location}/payments", partition_by, WriteDistribution.BALANCED
        )
        self.followups = MergeOnReadTable(
            spark, f"{location}/followups", ["transaction_id"], partition_by
        )

    def result(self) -> DataFrame:
        """Return the payments to review, each with its prior alert count and latest alert."""
        return self.followups.read()

    def compact(self) -> None:
        self.followups.compact()

    def _apply(self, changes: DeliveryChanges) -> None:
        """Recompute every row the batch may affect, as an alert can arrive after its follow-ups."""
        columns = (
            "transaction_id",
            "user_id",
            "merchant",
            "amount",
            "is_fraud",
            "created_at",
        )
        payment_changes = changes.where(_is_on_time_with_user()).map(
            lambda df: df.select(*columns)
        )
        payment_changes.copy_to(self._payments)
        if not self.followups.table.exists:
            self.followups.revise(
                find_alert_followups(payment_changes.added, self._within),
                None,
                changes.batch_id,
            )
        elif time_range := _get_time_range(payment_changes.touched):
            self._reassess(payment_changes.touched, *time_range, changes.batch_id)

    def _reassess(
        self, changed: DataFrame, start: datetime, end: datetime, batch_id: int
    ) -> None:
        start = start - self._within
        end = end + min(self._within, datetime.max - end)
        in_range = _created_between(start, end)
        candidates = self._payments.read_partitions(
            _date_partitions_between(self._payments, start, end)
        )
        user_payments = _within(
            candidates.where(in_range),
            _time_bounds_per_user(changed, self._within, self._within),
        )
        existing = self.followups.read(
            _date_partitions_between(self.followups.table, start, end), in_range
        )
        affected_bounds = _time_bounds_per_user(changed, after=self._within)
        updated = _within(
            find_alert_followups(user_payments, self._within), affected_bounds
        )
        self.followups.revise(updated, _within(existing, affected_bounds), batch_id)


def _time_bounds_per_user(
    payments: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Return each user's first and last payment times, padded by `before` and `after`."""
    return payments.groupBy("user_id").agg(
        (F.min("created_at") - F.lit(before)).alias("reach_start"),
        (F.max("created_at") + F.lit(after)).alias("reach_end"),
    )


def _within(
    df: DataFrame,
    bounds: DataFrame,
    start_col: str = "created_at",
    end_col: str = "created_at",
) -> DataFrame:
    """Return the rows that overlap their user's time bounds."""
    overlaps = (F.col(end_col) >= F.col("reach_start")) & (
        F.col(start_col) <= F.col("reach_end")
    )
    return join_groups(df, bounds, ["user_id"], "left_semi", overlaps)


def _is_on_time_with_user() -> Column:
    return is_on_time() & F.col("user_id").isNotNull()


def _created_between(start: datetime, end: datetime) -> Column:
    return F.col("created_at").between(timestamp(start), timestamp(end))


def _get_time_range(payments: DataFrame) -> tuple[datetime, datetime] | None:
    start, end = payments.agg(F.min("created_at"), F.max("created_at")).first()
    return None if start is None else (start, end)


def _date_partitions_between(
    table: Table, start: datetime, end: datetime
) -> set[Partition]:
    partitions = table.partitions()
    return {
        (day,)
        for (day,) in partitions
        if start.date() <= date.fromisoformat(day) <= end.date()
    }
