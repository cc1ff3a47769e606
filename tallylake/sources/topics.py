"""Message topics backed by Kafka or by a directory of Parquet files.

Both produce rows matching `schemas.MESSAGES`, so every streaming job runs on either.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.schemas import MESSAGES
from tallylake.sources.extracts import stream_parquet
from tallylake.sources.files import Folder
from tallylake.sources.tables import write_and_count

_STORED_MESSAGE_SCHEMA = StructType([*MESSAGES, StructField("sender", StringType())])


class Topic(Protocol):
    """A stream of keyed text messages."""

    def create(self, spark: SparkSession) -> None:
        """Ensure that the topic is readable before its first message is sent."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def send(self, messages_df: DataFrame, batch_id: str) -> int:
        """Publish rows with `msg_key`, `msg_value`, `sender`, `source_file` and `source_row`.

        `batch_id` must stay the same when a batch is retried after a crash. Returns the number of
        messages sent.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Each batch is written atomically, exactly once, to its own directory.

    Subscribers process a backlog `files_per_batch` files at a time, checkpointing after each batch.
    """

    location: str
    files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """See `Topic.create`."""
        Folder(spark, self.location).create()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """See `Topic.subscribe`."""
        return stream_parquet(spark, self.location, MESSAGES, self.files_per_batch)

    def send(self, messages_df: DataFrame, batch_id: str) -> int:
        """See `Topic.send`. Source files map to partitions, and row numbers to offsets."""
        spark = messages_df.sparkSession
        if Folder(spark, self.location).has(batch_id):
            return 0
        records_df = messages_df.select(
            F.shiftrightunsigned(F.xxhash64("source_file"), 1).alias("topic_partition"),
            F.col("source_row").alias("topic_offset"),
            "msg_key",
            "msg_value",
            F.localtimestamp().alias("published_at"),
            "sender",
        )
        # Readers ignore directories whose names start with an underscore.
        staging_dir = Folder(spark, f"{self.location}/_draft-{uuid.uuid4().hex}")
        sent_count = write_and_count(records_df, staging_dir.location)
        staging_dir.move_to(f"{self.location}/{batch_id}")
        return sent_count

    def read(self, spark: SparkSession) -> DataFrame:
        """See `Topic.read`. Also includes the `sender` column."""
        return spark.read.schema(_STORED_MESSAGE_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector."""

    servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> None:
        """See `Topic.create`. No-op: topic creation is left to the brokers."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """See `Topic.subscribe`."""
        options = self._options({"subscribe": self.name, "startingOffsets": "earliest"})
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages_df: DataFrame, batch_id: str) -> int:
        """See `Topic.send`. A batch counts as sent once all in-sync replicas acknowledge it."""
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        observation = Observation()
        records_df = to_kafka_records(messages_df).observe(
            observation, F.count("*").alias("messages")
        )
        records_df.write.format("kafka").mode("append").options(**options).save()
        return observation.get["messages"]

    def read(self, spark: SparkSession) -> DataFrame:
        """See `Topic.read`."""
        options = self._options({"subscribe": self.name})
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def _options(self, defaults: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def empty_message_batch(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the message schema."""
    return spark.read.schema(MESSAGES).parquet()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, with timestamps in the session time zone."""
    return records_df.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink."""
    sender_header = F.struct(
        F.lit("sender").alias("key"), F.col("sender").cast("binary").alias("value")
    )
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(sender_header).alias("headers"),
    )
