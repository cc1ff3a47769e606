"""Helpers for collecting shuffle metrics and generating payments skewed towards one user."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import timestamp
from tallylake.schemas import SOURCE_SCHEMAS
from tests.samples import MINUTE, NOON, payment, make_user

PAYMENTS = 20_000
BUSY_PAYMENTS = 8_000
USERS = 400


@dataclass
class ShuffleMetrics:
    """Shuffle write totals and the maximum number of shuffle rows read by a single task."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the stages run inside the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def list_jobs() -> list:
        sc.listenerBus().waitUntilEmpty()
        return as_java(sc.statusStore().jobsList(None))

    metrics = ShuffleMetrics()
    last_job_id = next((job.jobId() for job in list_jobs()), -1)
    yield metrics
    stage_ids = set()
    for job in list_jobs():
        if job.jobId() <= last_job_id:
            break
        stage_ids.update(as_java(job.stageIds()))
    for stage_id in stage_ids:
        for task in as_java(sc.statusStore().taskList(stage_id, 0, 10_000)):
            if task.taskMetrics().isDefined():
                task_metrics = task.taskMetrics().get()
                metrics.shuffled_rows += (
                    task_metrics.shuffleWriteMetrics().recordsWritten()
                )
                metrics.shuffled_bytes += (
                    task_metrics.shuffleWriteMetrics().bytesWritten()
                )
                rows_read = task_metrics.shuffleReadMetrics().recordsRead()
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, rows_read
                )


def generate_payments(spark: SparkSession, busy: int = BUSY_PAYMENTS) -> DataFrame:
    """Generate synthetic payments one minute apart. The latest `busy` rows share one user."""
    row_id = F.col("id")
    exprs = {name: F.lit(value) for name, value in payment("").items()} | {
        "transaction_id": _uuid(row_id),
        "user_id": _uuid(F.when(row_id < busy, 0).otherwise(row_id % USERS)),
        "is_fraud": row_id % 7 == 0,
        "created_at": timestamp(NOON) - F.lit(MINUTE) * row_id,
    }
    return _table(spark, "raw_transactions", PAYMENTS, exprs)


def generate_deltas(spark: SparkSession) -> DataFrame:
    """Generate updates that mark about 1 in 256 rows from `generate_payments` as failed."""
    changed_df = generate_payments(spark).where(
        F.col("transaction_id").startswith("00")
    )
    return changed_df.withColumns(
        {"status": F.lit("failed"), "run_date": F.lit(date(2025, 4, 2))}
    )


def generate_users(spark: SparkSession) -> DataFrame:
    """Generate the synthetic users referenced by `generate_payments`."""
    exprs = {name: F.lit(value) for name, value in make_user().items()}
    return _table(spark, "raw_users", USERS, exprs | {"user_id": _uuid(F.col("id"))})


def _uuid(id_col: Column) -> Column:
    digest = F.md5(id_col.cast("string"))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def _table(
    spark: SparkSession, name: str, num_rows: int, exprs: dict[str, Column]
) -> DataFrame:
    columns = (
        exprs[f.name].cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name]
    )
    return spark.range(num_rows, numPartitions=2).select(*columns)
