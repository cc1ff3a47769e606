"""Polls a query-only source, such as a database, to produce a stream of payments."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of, timestamp
from tallylake.functions.text import pack_id
from tallylake.operators.joins import join_sparse
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.extracts import stream_parquet
from tallylake.sources.files import Folder, Journal
from tallylake.sources.tables import COMPRESSION, Table
from tallylake.sources.workspace import cached


class Outbox:
    """A directory to which each poll appends the payments not yet ingested.

    A payment becomes visible when it is committed, which may be weeks after its `created_at`. Most
    polls are cheap incremental reads that look back `overlap` before the previous poll. Once per
    `sweep_every`, a poll reconciles the full source against the outbox instead. No payment is
    missed; the two settings only control how quickly late arrivals are detected. New rows are
    identified by ID, which also makes a poll idempotent and safe to retry after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        overlap: timedelta = timedelta(hours=2),
        sweep_every: timedelta = timedelta(hours=1),
    ):
        self._spark = spark
        self._overlap = overlap
        self._sweep_every = sweep_every
        self._payments = Folder(spark, f"{location}/payments")
        self._passed_over = Table(spark, f"{location}/passed_over")
        self._polls = Journal(spark, f"{location}/polls")

    def start_at(self, transactions: DataFrame, now: datetime) -> None:
        """Skip the currently visible payments, unless the source has already been polled."""
        if self._polls.last() is None:
            self._passed_over.replace(
                transactions.select("transaction_id", "created_at")
            )
            self._record(now, now)

    def poll(self, transactions: DataFrame, now: datetime) -> int:
        """Append new payments and return their count. Runs a full reconciliation if one is due."""
        last_poll = {
            name: datetime.fromisoformat(value)
            for name, value in (self._polls.last() or {}).items()
        }
        if now - last_poll.get("swept_at", datetime.min) >= self._sweep_every:
            return self.sweep(transactions, now)
        added_count = self._add_new(
            transactions, last_poll["polled_at"] - self._overlap, now
        )
        self._record(now, last_poll["swept_at"])
        return added_count

    def sweep(self, transactions: DataFrame, now: datetime) -> int:
        """Append all missing payments, regardless of age, and return their count."""
        added_count = self._add_new(transactions, datetime.min, now)
        self._record(now, now)
        return added_count

    def stream(self) -> DataFrame:
        """Return all polled payments as a streaming DataFrame for the publisher."""
        return stream_parquet(self._spark, self._payments.location, TRANSACTIONS)

    def _add_new(self, transactions: DataFrame, since: datetime, now: datetime) -> int:
        """Append unseen payments, anti-joining on IDs so only new rows are shuffled in full."""
        in_lookback = F.col("created_at") >= timestamp(since)
        join_key = pack_id("transaction_id")
        candidates = transactions.where(in_lookback).withColumn("_id", join_key)
        known_ids = (
            self._known_from(since.date())
            .where(in_lookback)
            .select(join_key.alias("_id"))
        )
        if known_ids.isEmpty():
            return self._add(candidates.drop("_id"), now)
        with cached(
            candidates.select("_id").join(known_ids, "_id", "left_anti")
        ) as new_ids:
            return self._add(
                join_sparse(candidates, new_ids, "_id", "left_semi").drop("_id"), now
            )

    def _add(self, payments: DataFrame, now: datetime) -> int:
        observation = Observation()
        (
            payments.distinct()
            .observe(observation, F.count("*").alias("rows"))
            # `poll_date` is never before the payment date, so polls can prune older partitions.
            .withColumn(
                "poll_date", F.greatest(day_of("created_at"), F.lit(now.date()))
            )
            .write.mode("append")
            .partitionBy("poll_date")
            .parquet(self._payments.location, compression=COMPRESSION)
        )
        return observation.get["rows"]

    def _known_from(self, start_date: date) -> DataFrame:
        partitions = (
            name
            for name in self._payments.names("poll_date=*")
            if name >= f"poll_date={start_date}"
        )
        paths = (f"{self._payments.location}/{name}" for name in partitions)
        known = self._spark.read.schema(TRANSACTIONS).parquet(*paths)
        known = known.select("transaction_id", "created_at")
        return (
            known.union(self._passed_over.read()) if self._passed_over.exists else known
        )

    def _record(self, polled_at: datetime, swept_at: datetime) -> None:
        self._polls.append(
            {"polled_at": polled_at.isoformat(), "swept_at": swept_at.isoformat()}
        )
