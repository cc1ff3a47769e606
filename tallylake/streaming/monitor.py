"""Streaming freshness monitoring: alarms for idle topics and consumer lag."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallylake.functions.calendar import (
    MICROSECOND,
    day_of,
    epoch_micros,
    timestamp,
    utc_now,
)
from tallylake.operators.intervals import merge_intervals, preaggregate_intervals
from tallylake.operators.joins import union_by_name
from tallylake.operators.ordering import running_totals
from tallylake.sources.files import Journal
from tallylake.sources.tables import Table
from tallylake.sources.workspace import cached
from tallylake.streaming.job import StreamJob

MAX_IDLE_TIME = timedelta(minutes=30)
MAX_CONSUMER_LAG = timedelta(minutes=10)


class StreamMonitor(StreamJob):
    """Maintains a table of alarms with the times they were raised and cleared.

    'silent' is raised once the topic has been idle for `max_silence`, and cleared by the next
    message. 'behind' is raised once a message has waited `max_wait` to be read, and cleared by the
    first check with no overdue messages. `clock` returns the current time on the topic's clock.

    A topic that has never received a message counts as idle since the first check. Timestamps more
    than `max_wait` in the future are invalid, and those messages neither clear nor delay an alarm.

    Message state is limited to contiguous activity intervals, so it grows by one row per outage.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_silence: timedelta = MAX_IDLE_TIME,
        max_wait: timedelta = MAX_CONSUMER_LAG,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, location)
        self._max_silence = max_silence
        self._max_wait = max_wait
        self._clock = clock
        self._traffic = Table(spark, f"{location}/traffic")
        self._alarms = Table(spark, f"{location}/alarms")
        self._first_check = Journal(spark, f"{location}/first_check")

    def result(self) -> DataFrame:
        """Return all alarms raised so far, oldest first."""
        is_active = F.col("cleared_at").isNull()
        return (
            self._alarms.read()
            .withColumn("is_active", is_active)
            .orderBy("raised_at", "alarm")
        )

    def start(
        self, stream: DataFrame, trigger_interval: timedelta = timedelta(minutes=1)
    ) -> StreamingQuery:
        """Start monitoring. Adds a rate source as a heartbeat, since Spark skips empty batches."""
        heartbeats = (
            self.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        return super().start(union_by_name([stream, heartbeats]), trigger_interval)

    def check(self, messages: DataFrame) -> None:
        """Update the alarms from a micro-batch of messages, which may be empty."""
        now = self._clock()
        if self._first_check.last() is None:
            self._first_check.append({"at": now.isoformat()})
        arrivals = messages.where(
            F.col("published_at") <= timestamp(now + self._max_wait)
        ).select(F.least("published_at", timestamp(now)).alias("published_at"))
        with cached(
            preaggregate_intervals(arrivals, [], "published_at", self._max_silence)
        ) as new_intervals:
            intervals = (
                union_by_name([new_intervals, self._traffic.read()])
                if self._traffic.exists
                else new_intervals
            )
            self._traffic.replace(merge_intervals(intervals, [], self._max_silence))
            self._alarms.replace(
                union_by_name([self._silences(now), self._backlogs(new_intervals, now)])
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        publish_times = stream.select("published_at")
        return publish_times.writeStream.foreachBatch(
            lambda messages, _: self.check(messages)
        )

    def _silences(self, now: datetime) -> DataFrame:
        traffic = self._traffic.read()
        # Measure idle time from the first check only if no message precedes it.
        first_check_at = timestamp(
            datetime.fromisoformat(self._first_check.last()["at"])
        )
        start_time = F.least(F.min("start"), first_check_at)
        idle_alarms = union_by_name(
            [traffic, traffic.agg(start_time.alias("start"), start_time.alias("end"))]
        ).select(
            F.lit("silent").alias("alarm"),
            (F.col("end") + F.lit(self._max_silence)).alias("raised_at"),
            F.lead("start").over(Window.orderBy("start", "end")).alias("cleared_at"),
        )
        return idle_alarms.where(
            F.col("raised_at") < F.coalesce("cleared_at", timestamp(now))
        )

    def _backlogs(self, new_intervals: DataFrame, now: datetime) -> DataFrame:
        overdue_at = F.col("start") + F.lit(self._max_wait)
        lag_alarms = new_intervals.where(overdue_at < timestamp(now)).select(
            F.lit("behind").alias("alarm"),
            overdue_at.alias("raised_at"),
            F.lit(None).cast("timestamp_ntz").alias("cleared_at"),
            F.lit(True).alias("is_overdue"),
        )
        if self._alarms.exists:
            lag_alarms = union_by_name(
                [lag_alarms, self._alarms.read().where(F.col("alarm") == "behind")]
            )
        # The active alarm is grouped with the overdue messages, and is cleared if there are none.
        recovered_at = F.when(F.count("is_overdue") == 0, timestamp(now))
        return (
            lag_alarms.groupBy("alarm", "cleared_at")
            .agg(
                F.min("raised_at").alias("raised_at"),
                recovered_at.alias("recovered_at"),
            )
            .withColumn("cleared_at", F.coalesce("cleared_at", "recovered_at"))
            .drop("recovered_at")
        )


class ReplayMonitor(StreamMonitor):
    """Reconstructs the alarms that a live monitor would have raised up to `now`.

    Each message is treated as read at its publish time, so the replay's own lag raises no alarms.
    Use `backlog_alarms` to find when the real consumer was lagging.
    """

    def __init__(
        self, spark: SparkSession, location: str, now: datetime, **thresholds: timedelta
    ):
        super().__init__(spark, location, clock=lambda: now, **thresholds)

    def _backlogs(self, new_intervals: DataFrame, now: datetime) -> DataFrame:
        return super()._backlogs(new_intervals.limit(0), now)


def backlog_alarms(
    messages: DataFrame,
    commits: DataFrame,
    now: datetime,
    max_wait: timedelta = MAX_CONSUMER_LAG,
    block_size: int = 100_000,
) -> DataFrame:
    """Compute 'behind' alarms for another consumer from the offsets it committed up to `now`.

    A message is consumed once a commit on its partition reaches its offset, even if a lower offset
    is committed later. An alarm stays active while any message has waited longer than `max_wait`.
    Partitions are processed in blocks of `block_size` offsets, so no task holds a whole partition.
    """
    committed = commits.where(F.col("committed_at") <= timestamp(now))
    published = messages.where(F.col("published_at") <= timestamp(now))
    offsets = union_by_name(
        [published.select("topic_partition", "topic_offset", "published_at"), committed]
    )
    # In descending offset order, the running max of negated timestamps gives the earliest commit.
    negated_columns = {
        "back": -F.col("topic_offset"),
        "negated": -epoch_micros("committed_at"),
    }
    with_first_commit = running_totals(
        offsets.withColumns(negated_columns),
        ["topic_partition"],
        "back",
        block_size,
        [],
        ["negated"],
    )
    consumed_at = timestamp(datetime(1970, 1, 1)) - F.lit(MICROSECOND) * F.col(
        "running_negated"
    )
    overdue = with_first_commit.select(
        (F.col("published_at") + F.lit(max_wait)).alias("start"),
        F.coalesce(consumed_at, timestamp(datetime.max)).alias("end"),
    ).where(F.col("start") < F.least("end", timestamp(now)))
    # Pre-aggregate by commit time, leaving only one interval to merge per late commit.
    lag_intervals = overdue.groupBy("end").agg(F.min("start").alias("start"))
    daily_intervals = merge_intervals(
        lag_intervals.withColumn("day", day_of("end")), ["day"], timedelta(0)
    )
    is_active = F.col("end") > timestamp(now)
    return merge_intervals(daily_intervals.drop("day"), [], timedelta(0)).select(
        F.lit("behind").alias("alarm"),
        F.col("start").alias("raised_at"),
        F.when(~is_active, F.col("end")).alias("cleared_at"),
        is_active.alias("is_active"),
    )
