"""Publishes incoming payments from known users as keyed JSON messages."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.calendar import day_of
from tallylake.functions.text import pack_id
from tallylake.sources.extracts import Source
from tallylake.sources.files import Folder
from tallylake.sources.topics import Topic
from tallylake.streaming.job import StreamJob
from tallylake.streaming.payload import (
    PAYLOAD_FIELDS,
    encode_payload,
    build_payload_rows,
)

log = logging.getLogger(__name__)


class Publisher(StreamJob):
    """Publishes a file stream of payments, tagging each message with the `sender` name.

    The checkpoint tracks processed files rather than a payment timestamp, and advances only after
    the messages are stored. A restart therefore resends nothing and misses no payments that arrive
    late or share a timestamp.

    Users are reloaded from `source` for each micro-batch, so a running publisher picks up new users
    and changes to existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: Source,
        topic: Topic,
        sender: str = "publisher",
    ):
        super().__init__(spark, location)
        self._source = source
        self._topic = topic
        self._sender = sender
        self.sent = 0

    def publish(self, payments: DataFrame) -> int:
        """Send all payments that have arrived since the last run. Returns the messages sent."""
        sent_before = self.sent
        self.catch_up(payments)
        return self.sent - sent_before

    def start_at_newest(self, payments: DataFrame) -> None:
        """Skip the payments received so far, unless a checkpoint already exists."""
        if not self.has_started:
            self.catch_up(payments.where(F.lit(False)))

    def result(self) -> DataFrame:
        """Return the messages in the topic."""
        return self._topic.read(self.spark)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._topic.create(self.spark)
        lineage_columns = {
            # Hash the path to keep join rows small; it can be larger than the payment itself.
            "source_file": F.xxhash64("_metadata.file_path"),
            "source_row": F.col("_metadata.row_index"),
        }
        return stream.withColumns(lineage_columns).writeStream.foreachBatch(self._send)

    def _send(self, payments: DataFrame, batch_id: int) -> None:
        lineage_columns = ("source_file", "source_row")
        messages = build_payload_rows(
            payments, self._source.read("raw_users"), *lineage_columns
        ).select(
            F.col("transaction_id").alias("msg_key"),
            encode_payload().alias("msg_value"),
            F.lit(self._sender).alias("sender"),
            *lineage_columns,
        )
        # The query ID is stable across restarts, so a retried batch gets the same name.
        query_metadata = json.loads(
            Folder(self.spark, self.location).read_text("checkpoint/metadata")
        )
        sent_count = self._topic.send(messages, f"{query_metadata['id']}-{batch_id}")
        log.info("%s sent %d messages", self._sender, sent_count)
        self.sent += sent_count


def parse_published_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each message's key and payload fields, parsed as standard JSON types."""
    json_types = {"amount": "double", "is_fraud": "boolean"}
    schema = ", ".join(
        f"{name} {json_types.get(name, 'string')}" for name in PAYLOAD_FIELDS
    )
    parsed = messages.withColumn("payload", F.from_json("msg_value", schema))
    return parsed.select("msg_key", "payload.*", *extra_columns)


def daily_publish_counts(messages: DataFrame) -> DataFrame:
    """Count published messages and distinct keys per sender and payment date."""
    distinct_key_count = F.count_distinct(pack_id("msg_key"))
    return (
        parse_published_messages(messages, "sender")
        .groupBy("sender", day_of("created_at").alias("created_date"))
        .agg(F.count("*").alias("messages"), distinct_key_count.alias("distinct_keys"))
    )
