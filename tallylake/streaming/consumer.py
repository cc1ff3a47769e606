"""Streaming jobs that do not deduplicate: archiving, decoding, running totals and fraud alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.calendar import day_of, month_of
from tallylake.functions.money import percentage, total
from tallylake.operators.joins import join_groups, union_by_name
from tallylake.quality.gates import MAX_FRAUD_PCT
from tallylake.sources.tables import WriteDistribution, Table
from tallylake.sources.workspace import cached
from tallylake.streaming.job import (
    STATE_PARTITIONS,
    AppendOnlyJob,
    StreamJob,
    advance_state,
)
from tallylake.streaming.payload import (
    PAYLOAD_FIELDS,
    accepted,
    accepted_events,
    decode,
    is_accepted,
    filter_rejected_messages,
)

# For state that does not grow with message volume. Rows are pre-aggregated before the shuffle.
_SMALL_STATE_CONF = {STATE_PARTITIONS: "4"}


def category_totals(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate message count, total amount and fraud count by category and any `extra_keys`."""
    return events.groupBy("category", *extra_keys).agg(
        F.count("*").alias("tx_count"),
        total().alias("total_amount"),
        F.count_if("is_fraud").alias("fraud_count"),
    )


def fraud_alerts(events: DataFrame) -> DataFrame:
    """Return one alert for each fraud-flagged message."""
    return events.where("is_fraud").select(
        "topic_partition",
        "topic_offset",
        "transaction_id",
        "username",
        "amount",
        "currency",
        "merchant",
        "category",
    )


def archive_manifest(archive: DataFrame) -> DataFrame:
    """Return message count, offset range, null count and byte size per day and topic partition."""
    return archive.groupBy("publish_date", "topic_partition").agg(
        F.count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
    )


class TopicArchive(AppendOnlyJob):
    """Archives raw messages by day so they can be replayed after the topic's retention period."""

    partition_by = ("publish_date",)

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("publish_date", day_of("published_at"))


class FraudAlerts(AppendOnlyJob):
    """Stores an alert for every fraud-flagged message."""

    def transform(self, messages: DataFrame) -> DataFrame:
        # JSON has only one spelling of true, so a substring filter avoids parsing most messages.
        return fraud_alerts(
            accepted_events(messages.where(F.col("msg_value").contains("true")))
        )


class CategoryTotals(StreamJob):
    """Keeps running totals per category in Spark's state store, and publishes them every batch."""

    settings = _SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._totals = Table(spark, f"{location}/totals")

    def result(self) -> DataFrame:
        """Return per-category totals alongside the grand totals, by descending message count."""
        totals = self._totals.read()
        grand_totals = totals.agg(
            F.sum("tx_count").alias("all_messages"),
            F.sum("fraud_count").alias("all_fraud"),
        ).select(F.struct("all_messages", "all_fraud"))
        return (
            totals.withColumn("overall", grand_totals.scalar())
            .select(*totals.columns, "overall.*")
            .orderBy(F.desc("tx_count"), "category")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        totals = category_totals(accepted_events(stream))
        return totals.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        if self._totals.has_reached(batch_id):
            advance_state(totals)
        else:
            self._totals.replace(totals, batch_id)


class FraudRateWindows(StreamJob):
    """Monitors the fraud rate over one-hour windows that slide every 15 minutes.

    There is no watermark, so messages from a lagging partition are still counted. The state grows
    by only 96 windows a day.
    """

    settings = _SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        partition_by = {"month": month_of("window_start")}
        self._windows = Table(
            spark, f"{location}/windows", partition_by, WriteDistribution.ONE_FILE
        )

    def result(self) -> DataFrame:
        """Return all non-empty windows; `breached` flags those above the quality gate threshold."""
        return self._windows.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        fraud_rate = percentage(F.col("fraud_count"), F.col("tx_count"))
        windows = (
            accepted_events(stream)
            .groupBy(F.window("published_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("tx_count"),
                F.count_if("is_fraud").alias("fraud_count"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "tx_count",
                "fraud_count",
                fraud_rate.alias("fraud_rate_pct"),
                (fraud_rate > MAX_FRAUD_PCT).alias("breached"),
            )
        )
        return windows.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if self._windows.has_reached(batch_id):
            advance_state(updates)
            return
        with cached(updates):
            self._windows.merge(updates, updates.select("window_start"), batch_id)


class Decoder(AppendOnlyJob):
    """Writes accepted messages as typed rows and quarantines rejected ones, in a single pass."""

    partition_by = ("verdict",)

    def transform(self, messages: DataFrame) -> DataFrame:
        status = F.when(is_accepted(), "accepted").otherwise("rejected")
        return decode(messages).withColumn("verdict", status)

    def events(self) -> DataFrame:
        """Return the accepted messages."""
        return accepted(super().result().where(F.col("verdict") == "accepted"))

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw text and reject reason."""
        return filter_rejected_messages(
            super().result().where(F.col("verdict") == "rejected")
        )

    def result(self) -> DataFrame:
        """Return one row per message, with its payload or reject reason."""
        decoded = super().result()
        return decoded.select(
            "topic_partition", "topic_offset", "reject_reason", *PAYLOAD_FIELDS
        )


class Consumer(StreamJob):
    """Writes totals, alerts and quarantine from a single checkpoint, reading each message once.

    Writes are idempotent: each table tracks its last committed batch, so when Spark retries a batch
    after a crash, only the tables that have not committed it are updated.
    """

    # Let Spark coalesce the small partitions of a cached batch to write fewer files.
    settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.totals = Table(spark, f"{location}/totals")
        self.alerts = Table(spark, f"{location}/alerts")
        self.quarantine = Table(spark, f"{location}/quarantine")

    def result(self) -> DataFrame:
        """Return the totals and the number of stored alerts per category."""
        alert_counts = (
            self.alerts.read()
            .groupBy("category")
            .agg(F.count("*").alias("alerts_stored"))
        )
        return join_groups(
            self.totals.read(), alert_counts, ["category"], "left"
        ).fillna({"alerts_stored": 0})

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take)

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        # Keep full rows only for the few flagged or rejected messages; just aggregate the rest.
        decoded = decode(messages)
        detail = F.when(F.col("is_fraud") | ~is_accepted(), F.struct(*decoded.columns))
        with cached(category_totals(decoded, detail.alias("notable"))) as subtotals:
            flagged_or_rejected = subtotals.where(F.col("notable").isNotNull()).select(
                "notable.*"
            )
            self.quarantine.append(
                filter_rejected_messages(flagged_or_rejected), batch_id
            )
            self.alerts.append(fraud_alerts(flagged_or_rejected), batch_id)
            self._add_to_totals(
                subtotals.where(F.col("notable.reject_reason").isNull()), batch_id
            )

    def _add_to_totals(self, subtotals: DataFrame, batch_id: int) -> None:
        if self.totals.exists:
            subtotals = union_by_name([subtotals, self.totals.read()])
        totals = subtotals.groupBy("category").agg(
            F.sum("tx_count").alias("tx_count"),
            total("total_amount").alias("total_amount"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        self.totals.replace(totals, batch_id)
