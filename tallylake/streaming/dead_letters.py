"""Dead-letter queue that replays rejected messages by republishing payments from the source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import join_groups
from tallylake.plans.payments import with_user_columns
from tallylake.schemas import MESSAGES
from tallylake.sources.files import Journal
from tallylake.sources.tables import Table
from tallylake.sources.topics import Topic
from tallylake.sources.workspace import materialize
from tallylake.streaming.payload import (
    DELIVERY_ORDER,
    decode,
    encode_payload,
    is_accepted,
    filter_rejected_messages,
)

SENDER = "dead-letter-replay"

_POSITION_COLUMNS = ["topic_partition", "topic_offset"]


class DeadLetterQueue:
    """Stores every rejected message with its raw text and the first matching `outcome`:

    - `no_key`: the message has no key to identify its payment;
    - `already_delivered`: an earlier or later accepted message contains the payment;
    - `not_in_source`: the payment is missing from the source transactions;
    - `unpublishable`: the payment has no amount or no known user;
    - `repeat`: the payment is replayed for another rejected message with the same key;
    - `replayed`: the payment was republished, and `replay_value` holds the new payload.

    Each run re-evaluates unresolved messages, so a payment is still sent if it or its user arrives
    late. A run is persisted before it is published and is sent with an idempotency key, so neither
    a rerun nor a crash sends a payment twice.
    """

    def __init__(self, spark: SparkSession, location: str, topic: Topic):
        self._topic = topic
        self.table = Table(spark, f"{location}/outcomes")
        self._sent = Journal(spark, f"{location}/sent")

    def replay(
        self, messages: DataFrame, transactions: DataFrame, users: DataFrame
    ) -> int:
        """Judge the rejects among `messages` and those from before. Returns the messages sent."""
        sent_count = self._send_last_run()
        run_id = f"{self.table.version + 1:012}-{uuid.uuid4().hex}"
        decoded = materialize(
            decode(messages).select(*MESSAGES.names, "reject_reason", "transaction_id")
        )
        dead_letters = filter_rejected_messages(decoded)
        existing = (
            self.table.read() if self.table.exists else _empty_outcomes(dead_letters)
        )
        replayed = existing.where(F.col("outcome") == "replayed")
        resolved = existing.where(
            F.col("outcome").isin("already_delivered", "repeat", "replayed")
        )
        pending = dead_letters.unionByName(
            existing.select(dead_letters.columns)
        ).distinct()
        pending = materialize(pending.join(resolved, _POSITION_COLUMNS, "left_anti"))

        delivered_keys = decoded.where(is_accepted()).select(
            F.col("transaction_id").alias("msg_key")
        )
        lookup = _build_replay_lookup(
            pending, delivered_keys, replayed.select("msg_key"), transactions, users
        )
        self.table.replace(
            resolved.unionByName(_assign_outcomes(pending, run_id, lookup)), run_id
        )
        return sent_count + self._send_last_run()

    def result(self) -> DataFrame:
        """Return each rejected message's outcome, with the amount and fraud flag of any replay."""
        outcomes = self.table.read()
        replayed = outcomes.where(F.col("outcome") == "replayed")
        decoded = decode(replayed.withColumn("msg_value", F.col("replay_value")))
        return outcomes.select(
            *_POSITION_COLUMNS, "msg_key", "reject_reason", "outcome"
        ).join(
            decoded.select(*_POSITION_COLUMNS, "amount", "is_fraud"),
            _POSITION_COLUMNS,
            "left",
        )

    def _send_last_run(self) -> int:
        run_id = self.table.position
        if run_id is None or self._sent.last() == {"run": run_id}:
            return 0
        messages = self.table.read(F.col("replayed_in") == run_id).select(
            "msg_key",
            F.col("replay_value").alias("msg_value"),
            F.lit(SENDER).alias("sender"),
            F.concat_ws("/", F.lit(SENDER), "topic_partition").alias("source_file"),
            F.col("topic_offset").alias("source_row"),
        )
        sent_count = self._topic.send(messages, f"{SENDER}-{run_id}")
        self._sent.append({"run": run_id})
        return sent_count


def _build_replay_lookup(
    dead_letters: DataFrame,
    delivered_keys: DataFrame,
    replayed_keys: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Build one row per message key with its first delivery, replay payload and status flags."""
    grouped = dead_letters.where(F.col("msg_key").isNotNull()).groupBy("msg_key")
    first_deliveries = grouped.agg(F.min(F.struct(*DELIVERY_ORDER)).alias("first"))
    keyed_transactions = transactions.withColumn("msg_key", F.col("transaction_id"))
    payments = keyed_transactions.join(
        first_deliveries, "msg_key", "left_semi"
    ).distinct()
    enriched = with_user_columns(
        payments, users, "username", "country", F.lit(True).alias("known_user")
    )
    payload = F.when(
        F.col("known_user") & F.col("amount").isNotNull(), encode_payload()
    )
    source_payloads = enriched.select(
        "msg_key", F.lit(True).alias("in_source"), payload.alias("new_value")
    )

    lookup = first_deliveries.join(source_payloads, "msg_key", "left")
    for flag_col, keys in {
        "is_delivered": delivered_keys,
        "was_replayed": replayed_keys,
    }.items():
        matched_keys = (
            keys.join(first_deliveries, "msg_key", "left_semi")
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        lookup = lookup.join(matched_keys, "msg_key", "left")
    return lookup


def _empty_outcomes(dead_letters: DataFrame) -> DataFrame:
    null_cols = dict.fromkeys(
        ("outcome", "replay_value", "replayed_in"), F.lit(None).cast("string")
    )
    return dead_letters.limit(0).withColumns(null_cols)


def _assign_outcomes(
    dead_letters: DataFrame, run_id: str, lookup: DataFrame
) -> DataFrame:
    outcome = (
        F.when(F.col("msg_key").isNull(), "no_key")
        .when(F.col("is_delivered"), "already_delivered")
        .when(F.col("in_source").isNull(), "not_in_source")
        .when(F.col("new_value").isNull(), "unpublishable")
        .when(
            F.col("was_replayed") | (F.col("first") < F.struct(*DELIVERY_ORDER)),
            "repeat",
        )
        .otherwise("replayed")
    )
    return join_groups(dead_letters, lookup, ["msg_key"], "left").select(
        *dead_letters.columns,
        outcome.alias("outcome"),
        F.when(outcome == "replayed", F.col("new_value")).alias("replay_value"),
        F.when(outcome == "replayed", run_id).alias("replayed_in"),
    )
