"""Readers for Parquet extracts, with one `<table>.parquet` file or directory per source table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.schemas import SOURCE_SCHEMAS, check_schema
from tallylake.sources.files import escape_glob

# Maximum files per micro-batch, so that a failure during a backlog reprocesses only one batch.
FILES_PER_BATCH = 2_000


class Source(Protocol):
    """Interface for reading source tables."""

    def read(self, table_name: str) -> DataFrame:
        """Read a table's declared columns. Raises `SchemaMismatchError` on schema drift."""


@dataclass(frozen=True)
class FolderSource:
    """A directory of Parquet extracts whose schemas are validated before reading."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """See `Source.read`."""
        actual_schema = self.spark.read.parquet(
            f"{self.folder}/{table_name}.parquet"
        ).schema
        check_schema(table_name, actual_schema)
        return read_table(self.spark, self.folder, table_name)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
        f"{source_dir}/{table_name}.parquet"
    )


def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the transactions extract."""
    return read_table(spark, source_dir, "raw_transactions")


def read_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the users extract."""
    return read_table(spark, source_dir, "raw_users")


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an extract, reading its existing files first and then new ones as they arrive."""
    # A plain path would have to be a directory; a glob pattern can also match a single file.
    pattern = f"{escape_glob(str(source_dir))}/{{{table_name}.parquet}}"
    return stream_parquet(spark, pattern, SOURCE_SCHEMAS[table_name], files_per_batch)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a path, including all subdirectories."""
    options = {
        "maxFilesPerTrigger": files_per_batch or FILES_PER_BATCH,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)
