"""Bronze layer: dated raw snapshots of the source tables, used to rebuild all downstream data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import timestamp
from tallylake.operators.joins import union_by_name
from tallylake.session import run_concurrently
from tallylake.sources.extracts import Source
from tallylake.sources.files import Journal
from tallylake.sources.open_tables import StagedWrite, OpenTable
from tallylake.sources.tables import WriteDistribution

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = ("raw_transactions", "raw_users")

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class UnstableSourceError(RuntimeError):
    """Source rows up to the cutoff changed during every attempt, so no snapshot was published."""


class Bronze:
    """Snapshot store backed by plain Parquet at `<location>/<table>/run_date=<date>`."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def land_snapshot(self, source: Source, run_date: date) -> dict[str, int]:
        """Ingest both source tables, overwriting only `run_date`. Return rows written per table."""
        extracts = {name: source.read(name) for name in SNAPSHOT_TABLES}
        return self._publish(self._copy(extracts, run_date), run_date)

    def land_cut(
        self, source: Source, cutoff: datetime, attempts: int = 3
    ) -> dict[str, int]:
        """Ingest a consistent snapshot of rows created at or before `cutoff` from a live source.

        Parallel readers start at different times, and rows may be committed or updated in between.
        After staging, both source tables are therefore re-read and compared with the staged data.
        The snapshot is point-in-time consistent only if both checksums match. Otherwise, neither
        table is published and both are retried.
        """

        def read_up_to_cutoff() -> dict[str, DataFrame]:
            is_within_cutoff = F.col("created_at") <= timestamp(cutoff)
            return {
                name: source.read(name).where(is_within_cutoff)
                for name in SNAPSHOT_TABLES
            }

        for _ in range(attempts):
            staged_writes = self._copy(read_up_to_cutoff(), cutoff.date())
            staged_dfs = {
                name: self.table(name).read_draft(staged_write).drop("run_date")
                for name, staged_write in staged_writes.items()
            }
            if _compute_checksums(read_up_to_cutoff()) == _compute_checksums(
                staged_dfs
            ):
                return self._publish(staged_writes, cutoff.date())
            log.warning("the source changed below the cut while it was copied")
        raise UnstableSourceError(
            f"the source did not hold still during any of {attempts} copies"
        )

    def land_history(self, table_name: str, snapshots: DataFrame) -> int:
        """Backfill multiple snapshots of a table in one write, partitioned by `run_date`."""
        return self.table(table_name, WriteDistribution.BALANCED).replace_partitions(
            snapshots
        )

    def read(self, table_name: str, run_date: date) -> DataFrame:
        """Read one partition, including `run_date`. The result is empty if it was not ingested."""
        return self.table(table_name).read_partition(_folder(run_date))

    def snapshot(self, run_date: date) -> dict[str, DataFrame]:
        """Read both source tables for `run_date`, raising unless they were published together.

        The commit marker records both write IDs, so tables from different runs are never mistaken
        for a complete snapshot.
        """
        commit_marker = self._marks(run_date).last() or {}
        write_ids = {
            name: self.table(name).write_of(_folder(run_date))
            for name in SNAPSHOT_TABLES
        }
        if commit_marker.get("writes") != write_ids:
            raise FileNotFoundError(
                f"no complete snapshot of {run_date} in {self._location}"
            )
        return {
            name: self.read(name, run_date).drop("run_date") for name in SNAPSHOT_TABLES
        }

    def describe(self, run_date: date) -> DataFrame:
        """Return each table's row count, distinct ID count and latest `created_at` for a date."""
        return union_by_name(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(run_date).alias("run_date"),
                F.count("*").alias("row_count"),
                F.count_distinct(df.columns[0]).alias("distinct_ids"),
                F.max("created_at").alias("latest_created_at"),
            )
            for name, df in self.snapshot(run_date).items()
        )

    def table(
        self, name: str, distribution: WriteDistribution = WriteDistribution.AS_COMPUTED
    ) -> OpenTable:
        """Return the named table, partitioned by `run_date`."""
        partitioning = {"run_date": F.col("run_date")}
        return OpenTable(
            self._spark, f"{self._location}/{name}", partitioning, distribution
        )

    def _copy(
        self, extracts: Mapping[str, DataFrame], run_date: date
    ) -> dict[str, StagedWrite]:
        def stage_table(name: str) -> StagedWrite:
            snapshot_df = extracts[name].withColumn("run_date", F.lit(run_date))
            return self.table(name).draft(snapshot_df, _folder(run_date))

        return run_concurrently(self._spark, stage_table, extracts)

    def _publish(
        self, staged_writes: Mapping[str, StagedWrite], run_date: date
    ) -> dict[str, int]:
        rows_written = {
            name: self.table(name).publish(staged_write)
            for name, staged_write in staged_writes.items()
        }
        write_ids = {
            name: staged_write.write for name, staged_write in staged_writes.items()
        }
        self._marks(run_date).append({"rows": rows_written, "writes": write_ids})
        log.info("Bronze snapshot of %s is complete: %s", run_date, rows_written)
        return rows_written

    def _marks(self, run_date: date) -> Journal:
        return Journal(self._spark, f"{self._location}/snapshots/{run_date}")


def _folder(run_date: date) -> str:
    return f"run_date={run_date}"


def _compute_checksums(tables: Mapping[str, DataFrame]) -> set[tuple]:
    """Return each table's name, row count and order-independent checksum."""
    # Hash rows as JSON because hashing the columns directly would skip nulls.
    row_hash = F.xxhash64(
        F.to_json(F.struct("*"), {"timestampNTZFormat": _TIMESTAMP_FORMAT})
    )
    agg_exprs = F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20,0)")).alias(
        "checksum"
    )
    checksums_df = union_by_name(
        df.agg(F.lit(name).alias("name"), *agg_exprs) for name, df in tables.items()
    )
    return set(checksums_df.collect())
