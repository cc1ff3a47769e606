"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new. Here every write goes to a new
directory instead, and becomes visible only once a commit marker references it:

    <location>/data/write=<id>/<partition>=<value>/part-*.parquet
    <location>/completed/<version>.json

Readers therefore never see partial output from a failed or retried job, and a job can read the
table that it overwrites. Nothing is ever deleted; `unused_folders` lists what a retention job can
remove. Concurrent writers are not supported.

Use this for streaming appends and incremental merges. For tables that external tools read directly
by path, see `open_tables`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from enum import Enum
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.sources.files import Folder, Journal, escape_glob

log = logging.getLogger(__name__)

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

# A writer's high-water mark: a micro-batch ID, or a run date in ISO format.
Position = int | str

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Streams make frequent small appends. Compact them once MAX_SMALL_WRITES writes each average under
# SMALL_PARTITION_ROWS rows per directory, so that directory count scales with rows, not batches.
MAX_SMALL_WRITES = 32
SMALL_PARTITION_ROWS = 1_000_000

# Payment records are mostly hex IDs, which Snappy, Spark's default codec, cannot compress.
COMPRESSION = "zstd"


class WriteDistribution(Enum):
    """How the rows of a partitioned table are distributed across write tasks."""

    AS_COMPUTED = "few large partitions: every task writes to each, without a shuffle"
    BALANCED = (
        "many partitions of any size: small ones share a task, large ones are split"
    )
    ONE_FILE = "many partitions of bounded size: one file each, written in parallel"

    def apply(self, rows: DataFrame, levels: Mapping[str, Column]) -> DataFrame:
        """Add the partition columns in `levels` and apply this distribution."""
        rows = rows.withColumns(dict(levels))
        if self is WriteDistribution.BALANCED:
            return rows.hint("rebalance", *levels)
        if self is WriteDistribution.ONE_FILE:
            return rows.repartition(
                rows.sparkSession.sparkContext.defaultParallelism, *levels
            )
        return rows


def write_and_count(
    rows: DataFrame, location: str, levels: Collection[str] = ()
) -> int:
    """Write `rows` as Parquet to a new directory and return the observed row count."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.partitionBy(*levels).parquet(location, compression=COMPRESSION)
    return observation.get["rows"]


@dataclass(frozen=True)
class _CommitMarker:
    """The metadata stored in a commit marker."""

    position: Position | None = None
    columns: list[str] = field(default_factory=list)
    levels: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    kept_folders: list[str] = field(default_factory=list)
    new_folders: list[str] = field(default_factory=list)
    small_folders: list[str] = field(default_factory=list)

    @property
    def folders(self) -> list[str]:
        return self.kept_folders + self.new_folders


@dataclass(frozen=True)
class TableSnapshot:
    """A set of a table's committed directories, unaffected by later writes."""

    spark: SparkSession
    root: str
    mark: _CommitMarker
    folders: list[str]

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self.folders}

    def only(self, partitions: Collection[Partition]) -> TableSnapshot:
        """Return a snapshot restricted to the given partitions."""
        return replace(
            self, folders=[f for f in self.folders if _parse_partition(f) in partitions]
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the snapshot. `where` can filter on partition columns to prune partitions."""
        reader = self.spark.read.schema(StructType.fromJson(self.mark.schema))
        paths = [escape_glob(f"{self.root}/{folder}") for folder in self.folders]
        df = reader.option("basePath", self.root).parquet(*paths)
        return (df if where is None else df.where(where)).select(*self.mark.columns)


class Table:
    """A versioned Parquet table. `partition_by` maps partition column names to their expressions.

    Every write method returns the number of rows written and takes an optional `position`. A write
    at or before the last committed position is skipped, which makes retries after a crash
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Mapping[str, Column] | None = None,
        layout: WriteDistribution = WriteDistribution.AS_COMPUTED,
    ):
        self.spark = spark
        self.location = location
        self._partition_by = dict(partition_by or {})
        self._layout = layout
        self._data = Folder(spark, f"{location}/data")
        self._marks = Journal(spark, f"{location}/completed")

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._marks.last_number

    @property
    def position(self) -> Position | None:
        """The last committed position."""
        return self._last_mark().position

    def has_reached(self, position: Position | None) -> bool:
        """Return whether a write at this position would be skipped."""
        committed_position = None if position is None else self.position
        return committed_position is not None and position <= committed_position

    def contents(self, version: int | None = None) -> TableSnapshot:
        """Return a snapshot of the table at `version`, defaulting to the latest."""
        if not self.exists:
            raise FileNotFoundError(f"no completed write in {self.location}")
        commit = (
            self._last_mark()
            if version is None
            else _CommitMarker(**self._marks.read(version))
        )
        return TableSnapshot(self.spark, self._data.location, commit, commit.folders)

    def last_write(self) -> TableSnapshot:
        """Return a snapshot of the data added by the latest write."""
        snapshot = self.contents()
        return replace(snapshot, folders=snapshot.mark.new_folders)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows. `where` can filter on partition columns to prune partitions."""
        return self.contents().read(where)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the current rows of the given partitions without listing the others."""
        return self.contents().only(partitions).read()

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return self.contents().partitions() if self.exists else set()

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions present in `rows`. Collects one row per partition to the driver."""
        partition_cols = [expr.cast("string") for expr in self._partition_by.values()]
        return {tuple(row) for row in rows.select(*partition_cols).distinct().collect()}

    def replace(self, rows: DataFrame, position: Position | None = None) -> int:
        """Overwrite the table with `rows`."""
        return self.replace_partitions(rows, self.partitions(), position)

    def append(self, rows: DataFrame, position: Position | None = None) -> int:
        """Append `rows` to the table."""
        if not self.has_reached(position):
            self._pack_small_writes()
        return self.replace_partitions(rows, (), position)

    def merge(
        self,
        rows: DataFrame,
        delete_keys_df: DataFrame,
        position: Position | None = None,
    ) -> int:
        """Delete the existing rows that match `delete_keys_df` and insert `rows`.

        Only partitions with deleted rows are rewritten.
        """
        if not self.exists or self.has_reached(position):
            return self.append(rows, position)
        join_keys = delete_keys_df.columns
        affected_partitions = self.partitions_of(
            self.read().join(delete_keys_df, join_keys, "left_semi")
        )
        retained_df = self.read_partitions(affected_partitions).join(
            delete_keys_df, join_keys, "left_anti"
        )
        return self.replace_partitions(
            rows.unionByName(retained_df), affected_partitions, position
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        position: Position | None = None,
    ) -> int:
        """Atomically drop the given partitions and append `rows`."""
        if self.has_reached(position):
            return 0
        dropped_dirs = {
            f for f in self._last_mark().folders if _parse_partition(f) in partitions
        }
        return self._write(rows, dropped_dirs, position)

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes. Call only after a job succeeds."""
        commit = self._last_mark()
        active_write_ids = {_parse_write_id(folder) for folder in commit.folders}
        unused_dirs = set(self._data.names("write=*")) - active_write_ids
        for write_id in active_write_ids:
            unused_dirs.update(self._leaf_folders(write_id, commit.levels))
        unused_dirs.difference_update(commit.folders)
        return [f"{self._data.location}/{folder}" for folder in sorted(unused_dirs)]

    def _pack_small_writes(self) -> None:
        small_dirs = self._last_mark().small_folders
        if len({_parse_write_id(folder) for folder in small_dirs}) >= MAX_SMALL_WRITES:
            self._write(
                replace(self.contents(), folders=small_dirs).read(), set(small_dirs)
            )

    def _write(
        self, rows: DataFrame, dropped_dirs: set[str], position: Position | None = None
    ) -> int:
        version = self.version
        prev_commit = self._last_mark()
        write_id = f"write={version + 1}-{uuid.uuid4().hex}"
        output_df = self._layout.apply(rows, self._partition_by)
        row_count = write_and_count(
            output_df, f"{self._data.location}/{write_id}", self._partition_by
        )

        new_dirs = self._leaf_folders(write_id, self._partition_by) if row_count else []
        small_dirs = (
            new_dirs if row_count < SMALL_PARTITION_ROWS * len(new_dirs) else []
        )
        commit = _CommitMarker(
            position=prev_commit.position if position is None else position,
            columns=rows.columns,
            levels=list(self._partition_by),
            schema=output_df.schema.jsonValue(),
            kept_folders=[f for f in prev_commit.folders if f not in dropped_dirs],
            new_folders=new_dirs,
            small_folders=[
                f for f in prev_commit.small_folders if f not in dropped_dirs
            ]
            + small_dirs,
        )
        if commit.kept_folders and commit.levels != prev_commit.levels:
            raise ValueError(
                f"{self.location} is stored by {prev_commit.levels}, not {commit.levels}"
            )
        self._marks.append(asdict(commit), after=version)
        log.info("wrote %d rows to %s", row_count, self.location)
        return row_count

    def _leaf_folders(self, write: str, levels: Collection[str]) -> list[str]:
        return self._data.names("/".join([write, *(f"{name}=*" for name in levels)]))

    def _last_mark(self) -> _CommitMarker:
        return _CommitMarker(**(self._marks.last() or {}))


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )
