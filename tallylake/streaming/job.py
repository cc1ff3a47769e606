"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallylake.session import changed_settings
from tallylake.sources.files import Folder
from tallylake.sources.topics import empty_message_batch

POLL_INTERVAL = timedelta(seconds=5)

# The state partition count is fixed at a query's first start; every batch checkpoints all of them.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one `location`.

    A new instance with the same location resumes from the checkpoint. `settings` overrides the
    session's Spark configuration for this job's query only.
    """

    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @property
    def has_started(self) -> bool:
        """Whether a checkpoint exists at the job's location."""
        return Folder(self.spark, self.location).has("checkpoint")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    def compact(self) -> None:
        """Compact the job's merge-on-read tables, if it has any.

        This makes reads cheaper. Call it periodically, while the job is not running.
        """

    def start(
        self, stream: DataFrame, interval: timedelta = POLL_INTERVAL
    ) -> StreamingQuery:
        """Process a micro-batch every `interval` until the returned query is stopped."""
        processing_time = f"{interval // timedelta(milliseconds=1)} milliseconds"
        return self._start(self._writer(stream).trigger(processingTime=processing_time))

    def catch_up(self, stream: DataFrame) -> list[StreamingQueryProgress]:
        """Process all available data, then stop and return the progress of each micro-batch."""
        query = self._start(self._writer(stream).trigger(availableNow=True))
        progress_by_batch, finished = {}, False
        # Spark retains only the most recent progress updates, so poll them while the query runs.
        while not finished:
            finished = query.awaitTermination(1)
            progress_by_batch.update(
                {progress.batchId: progress for progress in query.recentProgress}
            )
        return list(progress_by_batch.values())

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = dict(self.settings)
        sc = self.spark.sparkContext
        if sc.master.startswith("local") and not self.spark.conf.get(
            STATE_PARTITIONS, None
        ):
            settings.setdefault(STATE_PARTITIONS, str(sc.defaultParallelism))
        with changed_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoint"
            ).start()


class AppendOnlyJob(StreamJob):
    """A job whose rows never change once written. Spark's file sink stores them exactly once."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Transform messages into the rows to append."""

    def result(self) -> DataFrame:
        schema = self.transform(empty_message_batch(self.spark)).schema
        return self.spark.read.schema(schema).parquet(f"{self.location}/rows")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.partitionBy(*self.partition_by)
        return writer.format("parquet").option("path", f"{self.location}/rows")


def advance_state(batch: DataFrame) -> None:
    """Evaluate a retried batch whose output was already committed before a crash.

    The rows are discarded, but Spark commits a batch's state only when they are computed.
    """
    batch.write.format("noop").mode("overwrite").save()
