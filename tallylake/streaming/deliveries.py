"""Deduplication of at-least-once deliveries into exactly one row per payment.

A redelivery may arrive weeks after the original, so no watermark can bound the state. Spark's
RocksDB state store therefore holds the first delivery of every payment. A batch costs one lookup
per payment, regardless of the size of the history.

The first delivery in topic order is kept, whichever batch it arrives in. If it is read after a
later delivery, the later one is retracted and downstream jobs correct their output. This is rare,
since messages with the same key share a partition, and is the only case that reads the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.tables import Table
from tallylake.streaming.job import StreamJob, advance_state
from tallylake.streaming.payload import (
    DELIVERY_ORDER,
    EVENT_COLUMNS,
    PAYLOAD_FIELDS,
    decode,
    is_accepted,
    filter_rejected_messages,
)

# Log entry types: a new payment, a delivery that precedes the logged one, or a rejected message.
_NEW = "new"
_EARLIER = "earlier"
_REJECTED = "rejected"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the first event for each transaction id, dropping events with a null id."""
    return _first_row_per_key(
        events.where(F.col("transaction_id").isNotNull()), ["transaction_id"]
    )


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row in delivery order, with `aggregates` over all of its rows."""
    value_cols = [name for name in df.columns if name not in (*keys, *DELIVERY_ORDER)]
    first_row = F.min(F.struct(*DELIVERY_ORDER, *value_cols))
    return (
        df.groupBy(*keys)
        .agg(
            first_row.alias("first"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "first.*", *aggregates)
    )


@dataclass(frozen=True)
class DeliveryChanges:
    """The first deliveries added or retracted by a batch. `withdrawn` is None without retractions.

    `history` reads all first deliveries as of the end of the batch.
    """

    batch_id: int
    added: DataFrame
    withdrawn: DataFrame | None
    history: Callable[[], DataFrame]

    @property
    def touched(self) -> DataFrame:
        """The union of added and retracted rows."""
        return (
            self.added
            if self.withdrawn is None
            else self.added.unionByName(self.withdrawn)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> DeliveryChanges:
        """Apply a row-wise transformation to the added rows, retracted rows and history."""
        return DeliveryChanges(
            self.batch_id,
            transform(self.added),
            None if self.withdrawn is None else transform(self.withdrawn),
            lambda: transform(self.history()),
        )

    def where(self, condition: Column) -> DeliveryChanges:
        """Filter the changes to rows that match `condition`."""
        return self.map(lambda df: df.where(condition))

    def copy_to(self, table: Table) -> None:
        """Apply the changes to a table with one row per payment."""
        if self.withdrawn is None:
            table.append(self.added, self.batch_id)
        else:
            table.merge(
                self.added, self.withdrawn.select("transaction_id"), self.batch_id
            )


class UniquePayments(StreamJob):
    """Stores each payment once. Subclasses update derived tables in `_apply`.

    Writes are idempotent: each table tracks its last committed batch, so when Spark retries a batch
    after a crash, only the tables that have not committed it are updated.
    """

    # Whether to store rejected messages too. Each one uses a state store entry, like a payment.
    keeps_rejects: ClassVar[bool] = False

    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._log = Table(spark, f"{location}/deliveries", {"entry": F.col("entry")})

    def result(self) -> DataFrame:
        """Return the payload of each payment's first delivery."""
        return self._history().select(*PAYLOAD_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with raw text and reason, if `keeps_rejects` is set."""
        return filter_rejected_messages(self._log.read_partitions({(_REJECTED,)}))

    def _apply(self, changes: DeliveryChanges) -> None:
        """Update derived tables. May be called again with the same changes on a retry."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._entries(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )

    def _entries(self, stream: DataFrame) -> DataFrame:
        """Return each batch's deliveries that are the earliest seen so far for their payment."""
        # In a streaming query this timestamp is constant within a batch and stable across retries.
        batch_time = F.current_timestamp()
        should_keep = F.col("transaction_id").isNotNull() | (
            ~is_accepted() & F.lit(self.keeps_rejects)
        )
        reject_position = F.when(
            ~is_accepted(), F.struct("topic_partition", "topic_offset")
        )
        messages = decode(stream).withColumns(
            {"read_at": batch_time, "reject_at": reject_position}
        )
        is_new = F.min("read_at") == F.max("read_at")
        entry_type = F.when(F.col("reject_at").isNotNull(), _REJECTED).when(
            is_new, _NEW
        )
        first_deliveries = _first_row_per_key(
            messages.where(should_keep),
            [
                "transaction_id",
                "reject_at",
            ],
            entry=entry_type.otherwise(_EARLIER),
        )
        return first_deliveries.where(F.col("read_at") == batch_time).drop(
            "read_at", "reject_at"
        )

    def _take(self, entries: DataFrame, batch_id: int) -> None:
        if self._log.has_reached(batch_id):
            advance_state(entries)
        else:
            self._log.append(entries, batch_id)
        batch, retracted = self._log.last_write(), None
        if (_EARLIER,) in batch.partitions():
            prev_history = self._history(self._log.version - 1)
            retracted = prev_history.join(
                batch.only({(_EARLIER,)}).read(), "transaction_id", "left_semi"
            )
        added = batch.only({(_NEW,), (_EARLIER,)}).read().select(*EVENT_COLUMNS)
        self._apply(DeliveryChanges(batch_id, added, retracted, self._history))

    def _history(self, version: int | None = None) -> DataFrame:
        snapshot = self._log.contents(version)
        first_seen = snapshot.only({(_NEW,)}).read().select(*EVENT_COLUMNS)
        if (_EARLIER,) not in snapshot.partitions():
            return first_seen
        corrections = deduplicate_events(
            snapshot.only({(_EARLIER,)}).read().select(*EVENT_COLUMNS)
        )
        return first_seen.join(corrections, "transaction_id", "left_anti").unionByName(
            corrections
        )
