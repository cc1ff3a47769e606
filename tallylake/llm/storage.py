"""Helpers that reduce the disk usage of an operator's intermediate files."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallylake.session import changed_settings
from tallylake.sources.workspace import materialize

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each query."""
    return changed_settings(spark, _LOW_DISK_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and let Spark clean up its shuffle files before the next step."""
    with low_disk_usage(df.sparkSession):
        return materialize(df)
