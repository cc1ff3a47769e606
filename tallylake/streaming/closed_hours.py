"""Finalized hourly aggregates with bounded state, for consumers that cannot handle updates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.calendar import day_of, truncate_to_hour, timestamp
from tallylake.functions.money import total
from tallylake.sources.files import Journal
from tallylake.sources.tables import WriteDistribution, Table
from tallylake.sources.workspace import cached
from tallylake.streaming.job import StreamJob
from tallylake.streaming.payload import DELIVERY_ORDER, MAX_DELAY, decode, is_on_time

_RETAINED_COLUMNS = (
    *DELIVERY_ORDER,
    "transaction_id",
    "created_at",
    "category",
    "amount",
    "is_fraud",
)


class ClosedHours(StreamJob):
    """Appends each hour's per-category metrics once, when no more on-time payments can arrive.

    An hour is finalized when all topic `partitions` have been read to `MAX_DELAY` plus `tolerance`
    past its end, so results do not depend on the order in which partitions are read. `tolerance` is
    how far a partition may be out of order, or the source's clock ahead of the broker's. An idle
    partition stalls the watermark, unless it lags the newest by more than `idle_after`.

    Payments are deduplicated, keeping the first delivery. Unlike `LiveHourlySummary`, the job
    retains an id only while an on-time redelivery is possible, at the cost of omitting the most
    recent hours. Every excluded message is stored in `left_out` with its reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitions: Collection[int],
        tolerance: timedelta = timedelta(hours=1),
        idle_after: timedelta | None = None,
    ):
        super().__init__(spark, location)
        self._partitions = [str(partition) for partition in partitions]
        self._slack = tolerance
        self._patience = MAX_DELAY + tolerance
        self._idle_after = idle_after
        self._open = Table(
            spark,
            f"{location}/open",
            {"day": day_of("published_at")},
            WriteDistribution.BALANCED,
        )
        self._hours = Table(spark, f"{location}/hours")
        self.left_out = Table(spark, f"{location}/left_out")
        self._progress = Journal(spark, f"{location}/progress")

    def result(self) -> DataFrame:
        """Return payment count, total amount and fraud count per finalized hour and category."""
        return self._hours.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            decode(stream)
            .select(*_RETAINED_COLUMNS, "reject_reason")
            .writeStream.foreachBatch(self._take)
        )

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, saving progress last so that a retry finalizes the same hours."""
        progress = self._progress.last() or {
            "batch": -1,
            "read_to": {},
            "closed": str(datetime.min),
        }
        if batch_id <= progress["batch"]:
            return
        prev_watermark = datetime.fromisoformat(progress["closed"])
        with cached(
            messages.select(
                *_RETAINED_COLUMNS, self._reason(prev_watermark).alias("reason")
            )
        ) as classified:
            latest_times = self._read_to(classified, progress["read_to"])
            watermark = max(prev_watermark, self._closable(latest_times.values()))
            self._hold(
                classified.where(F.col("reason").isNull()).drop("reason"),
                prev_watermark,
                batch_id,
            )
            with cached(self._deliveries(prev_watermark, watermark)) as finalized:
                self._hours.append(
                    _figures(finalized.where(F.col("reason").isNull())), batch_id
                )
                self.left_out.append(
                    classified.union(finalized).dropna(subset="reason"), batch_id
                )
        serialized_times = {
            partition: str(time) for partition, time in latest_times.items()
        }
        self._progress.append(
            {"batch": batch_id, "read_to": serialized_times, "closed": str(watermark)}
        )

    def _reason(self, watermark: datetime) -> Column:
        created_at = F.col("created_at")
        return F.coalesce(
            "reject_reason",
            F.when(F.col("transaction_id").isNull(), "no_id")
            .when(created_at.isNull(), "undated")
            .when(~is_on_time(), "late")
            .when(
                created_at > F.col("published_at") + F.lit(self._slack), "future_dated"
            )
            .when(created_at < timestamp(watermark), "hour_closed"),
        )

    def _read_to(
        self, messages: DataFrame, saved_times: dict[str, str]
    ) -> dict[str, datetime]:
        """Return the latest publish time seen in each topic partition."""
        latest_times = dict.fromkeys(self._partitions, datetime.min)
        latest_times |= {
            partition: datetime.fromisoformat(time)
            for partition, time in saved_times.items()
        }
        batch_max_times = messages.groupBy(F.col("topic_partition").cast("string")).agg(
            F.max("published_at")
        )
        for partition, time in batch_max_times.collect():
            latest_times[partition] = max(time, latest_times.get(partition, time))
        return latest_times

    def _closable(self, latest_times: Collection[datetime]) -> datetime:
        """Return the hour-aligned watermark before which all on-time payments have been read."""
        min_time = min(latest_times, default=datetime.min)
        if self._idle_after is not None:
            min_time = max(
                min_time,
                _subtract_clamped(
                    max(latest_times, default=min_time), self._idle_after
                ),
            )
        return _subtract_clamped(min_time, self._patience).replace(
            minute=0, second=0, microsecond=0
        )

    def _needed_from(self, watermark: datetime) -> datetime:
        """Return the earliest publish time needed to deduplicate payments in open hours."""
        return _subtract_clamped(watermark, self._slack + self._patience)

    def _hold(
        self, on_time_deliveries: DataFrame, watermark: datetime, batch_id: int
    ) -> None:
        cutoff_date = str(self._needed_from(watermark).date())
        if expired := {
            partition
            for partition in self._open.partitions()
            if partition[0] < cutoff_date
        }:
            self._open.replace_partitions(on_time_deliveries, expired, batch_id)
        else:
            self._open.append(on_time_deliveries, batch_id)

    def _deliveries(self, start: datetime, end: datetime) -> DataFrame:
        """Return on-time deliveries created in [start, end), with `reason` set on duplicates."""
        payment_window = Window.partitionBy("transaction_id").orderBy(*DELIVERY_ORDER)
        prev_published_at = F.lag("published_at").over(payment_window)
        is_duplicate = F.col("published_at") <= prev_published_at + F.lit(
            self._patience
        )
        in_publish_range = F.col("published_at").between(
            timestamp(self._needed_from(start)), timestamp(end + MAX_DELAY)
        )
        return (
            self._open.read(in_publish_range & F.lit(start < end))
            .withColumn("reason", F.when(is_duplicate, "redelivered"))
            .where(
                (F.col("created_at") >= timestamp(start))
                & (F.col("created_at") < timestamp(end))
            )
        )


def list_topic_partitions(messages: DataFrame) -> list[int]:
    """Return the topic partitions that contain at least one message."""
    return [
        partition
        for (partition,) in messages.select("topic_partition").distinct().collect()
    ]


def _subtract_clamped(time: datetime, delta: timedelta) -> datetime:
    return time - min(delta, time - datetime.min)


def _figures(payments: DataFrame) -> DataFrame:
    return payments.groupBy(
        truncate_to_hour("created_at").alias("hour"), "category"
    ).agg(
        F.count("*").alias("tx_count"),
        total().alias("total_amount"),
        F.count_if("is_fraud").alias("fraud_count"),
    )
