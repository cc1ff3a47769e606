"""Silver and summary tables, updated incrementally from the deduplicated payment stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import truncate_to_hour, truncate_to_day, week_of
from tallylake.functions.distinct import distinct_sketch
from tallylake.functions.money import total
from tallylake.operators.joins import join_groups
from tallylake.plans.marts import top_category
from tallylake.plans.payments import with_cleaned_codes
from tallylake.plans.silver import category_partitioning, enrich_payments
from tallylake.sources.extracts import Source
from tallylake.sources.revisions import MergeOnReadTable
from tallylake.sources.tables import WriteDistribution, Table
from tallylake.streaming.deliveries import DeliveryChanges, UniquePayments
from tallylake.streaming.payload import is_on_time


class Metric(NamedTuple):
    """A summary metric: an aggregate expression and a function that merges partial aggregates."""

    of_rows: Column
    combine: Callable[[str], Column]


def base_metrics() -> dict[str, Metric]:
    """Return the metrics shared by all streaming summaries."""
    return {
        "tx_count": Metric(F.count("*"), F.sum),
        "total_amount": Metric(total(), total),
        "fraud_count": Metric(F.count_if("is_fraud"), F.sum),
    }


def is_positive_dated_payment() -> Column:
    """Return whether an event has a positive amount and a non-null payment timestamp."""
    return (F.col("amount") > 0) & F.col("created_at").isNotNull()


def update_summary(
    table: Table,
    changes: DeliveryChanges,
    keys: Sequence[str],
    metrics: Mapping[str, Metric],
) -> None:
    """Merge a micro-batch into a summary table, overwriting only the affected partitions.

    History is reread only for groups with a retracted payment. Those groups must be recomputed
    because a value cannot be removed from a maximum or a sketch.
    """
    agg_exprs = [metric.of_rows.alias(name) for name, metric in metrics.items()]
    if not table.exists:
        table.replace(changes.added.groupBy(*keys).agg(*agg_exprs), changes.batch_id)
        return
    affected_partitions = table.partitions_of(changes.touched)
    existing = table.read_partitions(affected_partitions)
    payments = changes.added
    if changes.withdrawn is not None:
        stale_keys = changes.withdrawn.select(*keys).distinct()
        existing = join_groups(existing, stale_keys, keys, "left_anti")
        payments = join_groups(payments, stale_keys, keys, "left_anti").unionByName(
            join_groups(changes.history(), stale_keys, keys, "left_semi")
        )
    updated = (
        existing.unionByName(payments.groupBy(*keys).agg(*agg_exprs))
        .groupBy(*keys)
        .agg(*(metric.combine(name).alias(name) for name, metric in metrics.items()))
    )
    table.replace_partitions(updated, affected_partitions, changes.batch_id)


class LiveSilver(UniquePayments):
    """Appends payments to Silver, enriched with user details from `source`, not the payload.

    The users table is reloaded for each micro-batch to pick up new sign-ups.
    """

    keeps_rejects = True

    def __init__(self, spark: SparkSession, location: str, source: Source):
        super().__init__(spark, location)
        self._source = source
        self.silver = Table(spark, f"{location}/silver", category_partitioning())

    def result(self) -> DataFrame:
        """Return the Silver table."""
        return self.silver.read()

    def _apply(self, changes: DeliveryChanges) -> None:
        payments = changes.where(is_positive_dated_payment())
        users = self._source.read("raw_users")
        payments.map(lambda df: enrich_payments(df, users)).copy_to(self.silver)


class LiveHourlySummary(UniquePayments):
    """Aggregates by payment hour and category. Late and undated payments go to `set_aside`.

    Lateness is derived from each message's event time and publish time. A watermark would depend
    on the other messages read so far, making results vary with micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._hours = Table(
            spark,
            f"{location}/hours",
            {"week": week_of("hour")},
            WriteDistribution.ONE_FILE,
        )
        self.set_aside = Table(spark, f"{location}/set_aside")

    def result(self) -> DataFrame:
        """Return hourly counts, totals, averages and fraud counts, including the latest hour."""
        avg_amount = F.col("total_amount").cast("double") / F.col("tx_count")
        return self._hours.read().select(
            "hour",
            "category",
            "tx_count",
            "total_amount",
            avg_amount.alias("avg_amount"),
            "fraud_count",
        )

    def _apply(self, changes: DeliveryChanges) -> None:
        changes.where(~is_on_time()).copy_to(self.set_aside)
        hourly_changes = changes.where(is_on_time()).map(
            lambda df: df.withColumn("hour", truncate_to_hour("created_at"))
        )
        update_summary(
            self._hours, hourly_changes, ["hour", "category"], base_metrics()
        )


class LiveDailySummary(UniquePayments):
    """Maintains a daily mart grouped by cleaned codes. Late-arriving payments update past days."""

    _KEYS = ("transaction_date", "category", "currency")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        partitioning = {"week": week_of("transaction_date")}
        self._days = Table(
            spark, f"{location}/days", partitioning, WriteDistribution.ONE_FILE
        )

    def result(self) -> DataFrame:
        """Return the daily mart. `unique_users` is approximate; all other metrics are exact."""
        return self._days.read().select(
            *self._KEYS,
            "tx_count",
            "total_amount",
            "max_amount",
            "fraud_count",
            "failed_count",
            F.hll_sketch_estimate("users").alias("unique_users"),
        )

    def _apply(self, changes: DeliveryChanges) -> None:
        metrics = base_metrics() | {
            "max_amount": Metric(F.max("amount"), F.max),
            "failed_count": Metric(F.count_if(F.col("status") == "failed"), F.sum),
            "users": Metric(distinct_sketch("user_id"), F.hll_union_agg),
        }
        daily_changes = (
            changes.where(is_positive_dated_payment())
            .map(with_cleaned_codes)
            .map(
                lambda df: df.withColumn(
                    "transaction_date", truncate_to_day("created_at")
                )
            )
        )
        update_summary(self._days, daily_changes, self._KEYS, metrics)


class LiveUserProfiles(UniquePayments):
    """Maintains user profiles as partial aggregates per user and category, merged on read.

    Each micro-batch appends its own partial aggregates without reading or rewriting existing ones.
    Only users with a retracted payment are recomputed from history.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.sums = MergeOnReadTable(spark, f"{location}/user_sums", ["user_id"])
        self._figures = base_metrics() | {
            "largest": Metric(F.max("amount"), F.max),
            "first_at": Metric(F.min("created_at"), F.min),
            "latest": Metric(
                F.max(F.struct("created_at", "transaction_id", "merchant")), F.max
            ),
        }

    def result(self) -> DataFrame:
        """Return the totals, latest merchant and top category for each user."""
        return (
            self._merged(self.sums.read())
            .groupBy("user_id")
            .agg(
                F.sum("tx_count").alias("total_transactions"),
                total("total_amount").alias("total_spent"),
                F.max("largest").alias("max_transaction"),
                F.sum("fraud_count").alias("fraud_count"),
                F.min("first_at").alias("first_transaction_at"),
                F.max("latest")["created_at"].alias("last_transaction_at"),
                F.max("latest")["merchant"].alias("last_merchant"),
                top_category("tx_count").alias("top_category"),
            )
        )

    def compact(self) -> None:
        self.sums.compact(self._merged)

    def _apply(self, changes: DeliveryChanges) -> None:
        valid_changes = changes.where(
            is_positive_dated_payment() & F.col("user_id").isNotNull()
        )
        payments, stale_users = valid_changes.added, None
        if valid_changes.withdrawn is not None:
            stale_users = valid_changes.withdrawn.select("user_id").distinct()
            payments = join_groups(
                payments, stale_users, ["user_id"], "left_anti"
            ).unionByName(
                join_groups(
                    valid_changes.history(), stale_users, ["user_id"], "left_semi"
                )
            )
        agg_exprs = (
            metric.of_rows.alias(name) for name, metric in self._figures.items()
        )
        self.sums.revise(
            payments.groupBy("user_id", "category").agg(*agg_exprs),
            stale_users,
            changes.batch_id,
        )

    def _merged(self, partial_aggregates: DataFrame) -> DataFrame:
        merge_exprs = (
            metric.combine(name).alias(name) for name, metric in self._figures.items()
        )
        return partial_aggregates.groupBy("user_id", "category").agg(*merge_exprs)
