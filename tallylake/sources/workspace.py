"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session that names none gets one that goes when it ends. A cluster must name its own.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Folder(spark, f"file://{tempfile.gettempdir()}")
    sc.setCheckpointDir(temp_dir.create_for_this_run("tallylake"))
    return sc.getCheckpointDir()


def new_temp_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no configured location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, so executor loss causes a re-read instead of a recomputation. Unlike
    `checkpoint()`, it also gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_checkpoint_dir(spark)).create_for_this_run(
        "scratch"
    )
    rows.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def checkpoint_summary(summary_df: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame so that reusing it does not rescan the input."""
    spark = summary_df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return summary_df.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
