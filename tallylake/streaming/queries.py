"""The streaming pipeline, exposed as named queries over a directory of extracts.

Each streaming query processes all available input, writes its checkpoint and tables to a new
location in the session's shared directory, and returns the stored result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.defaults import RUN_TIME
from tallylake.sources.extracts import (
    FolderSource,
    read_table,
    read_transactions,
    read_users,
    stream_table,
)
from tallylake.sources.topics import FolderTopic
from tallylake.sources.workspace import new_temp_location
from tallylake.streaming import behaviour, consumer, marts, paging
from tallylake.streaming.closed_hours import ClosedHours, list_topic_partitions
from tallylake.streaming.dead_letters import DeadLetterQueue
from tallylake.streaming.deliveries import UniquePayments
from tallylake.streaming.job import StreamJob
from tallylake.streaming.monitor import ReplayMonitor, backlog_alarms
from tallylake.streaming.payload import accepted_events
from tallylake.streaming.publisher import Publisher, parse_published_messages
from tallylake.streaming.replay import periodic_summaries

_DEFAULT_CURSOR = paging.Cursor(
    datetime(2025, 2, 14, 3), "80000000-0000-0000-0000-000000000000"
)


def source_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's latest payment timestamp, where a polling publisher would start."""
    return paging.high_watermark(read_transactions(spark, data_dir))


def incremental_poll(
    spark: SparkSession, data_dir: str, cursor: paging.Cursor = _DEFAULT_CURSOR
) -> DataFrame:
    """Return the next 500 payments after `cursor`, including those that share its timestamp."""
    return paging.next_page(
        read_transactions(spark, data_dir), read_users(spark, data_dir), cursor
    )


def backfill_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full history into pages of 500, each with a cursor for resuming a backfill."""
    return paging.backfill_pages(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all payments from known users and return the messages as a subscriber sees them."""
    topic = _publish(spark, data_dir)
    return parse_published_messages(topic.read(spark))


def publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source, then consume exactly those messages to produce totals and alerts."""
    topic = _publish(spark, data_dir)
    job = consumer.Consumer(spark, new_temp_location(spark, "consumer"))
    job.catch_up(topic.subscribe(spark))
    return job.result()


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed row, with a reject reason if it is invalid."""
    return _run_consumer_job(spark, data_dir, consumer.Decoder)


def running_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts, totals and fraud counts per category, including redeliveries."""
    return _run_consumer_job(spark, data_dir, consumer.CategoryTotals)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every fraud-flagged message."""
    return _run_consumer_job(spark, data_dir, consumer.FraudAlerts).drop("category")


def running_summary_every_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per category after every 50th message."""
    return periodic_summaries(
        accepted_events(read_table(spark, data_dir, "topic_messages"))
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw message exactly once and return the archive manifest."""
    return consumer.archive_manifest(
        _run_consumer_job(spark, data_dir, consumer.TopicArchive)
    )


def stream_fraud_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fraud rate against a 10% threshold in one-hour windows sliding every 15 minutes."""
    return _run_consumer_job(spark, data_dir, consumer.FraudRateWindows)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per payment, regardless of how often or how late it is delivered."""
    return _run_consumer_job(spark, data_dir, UniquePayments)


def hourly_category_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by hour and category, routing late payments to a separate table."""
    return _run_consumer_job(spark, data_dir, marts.LiveHourlySummary)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final metrics once per hour and category, after all partitions have passed that hour."""
    partitions = list_topic_partitions(read_table(spark, data_dir, "topic_messages"))
    return _run_consumer_job(spark, data_dir, ClosedHours, partitions=partitions)


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the stream: decode, deduplicate, filter, enrich and clean."""
    source = FolderSource(spark, data_dir)
    return _run_consumer_job(spark, data_dir, marts.LiveSilver, source=source).drop(
        "processed_at"
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily mart with approximate user counts. Late-arriving payments update past days."""
    return _run_consumer_job(spark, data_dir, marts.LiveDailySummary)


def stream_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user from the stream: totals, top category and latest payment."""
    return _run_consumer_job(spark, data_dir, marts.LiveUserProfiles)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's payments with a 30-minute inactivity gap."""
    return _run_consumer_job(spark, data_dir, behaviour.UserSessions)


def stream_fraud_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged payments made within an hour after a fraud alert for the same user."""
    return _run_consumer_job(spark, data_dir, behaviour.FraudFollowups)


def stream_silence_alarm(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Replay retained messages to find the alarms a live monitor would have raised by `now`."""
    monitor = ReplayMonitor(spark, new_temp_location(spark, "monitor"), now)
    monitor.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return monitor.result()


def consumer_backlog_alarms(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the periods when consumer lag exceeded ten minutes, based on committed offsets."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "consumer_commits")
    )
    return backlog_alarms(*tables, now).orderBy("raised_at")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each recoverable dead-lettered payment once and report why the rest remain."""
    topic = FolderTopic(new_temp_location(spark, "topic"))
    dlq = DeadLetterQueue(spark, new_temp_location(spark, "dead-letters"), topic)
    messages = read_table(spark, data_dir, "topic_messages")
    dlq.replay(
        messages, read_transactions(spark, data_dir), read_users(spark, data_dir)
    )
    return dlq.result()


def _publish(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(new_temp_location(spark, "topic"))
    source = FolderSource(spark, data_dir)
    publisher = Publisher(spark, new_temp_location(spark, "publisher"), source, topic)
    publisher.publish(stream_table(spark, data_dir, "raw_transactions"))
    return topic


def _run_consumer_job(
    spark: SparkSession, data_dir: str, kind: type[StreamJob], **settings
) -> DataFrame:
    job = kind(spark, new_temp_location(spark, kind.__name__), **settings)
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.result()
