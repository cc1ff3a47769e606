"""Parquet tables at fixed paths, where any reader sees exactly the current rows.

Data is first written to a staging directory next to the table. A commit marker then commits the
write, and the staged data is renamed into place, replacing the table or some of its partitions:

    <location>/<column>=<value>/part-*.parquet     published data
    <location>.work/drafts/<write>/                staged, unpublished data
    <location>.work/completed/<number>.json        one commit marker per published write
    <location>.work/replaced/<write>/              data replaced by a write

If a job fails while writing, readers still see the old data. A directory may be briefly missing
during the swap, but it never contains a mix of old and new files. Requires atomic directory
renames, as on HDFS and hierarchical object stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.sources.files import Folder, Journal, escape_glob
from tallylake.sources.tables import WriteDistribution, write_and_count

log = logging.getLogger(__name__)

# Marker file in every published directory, recording its write ID and application ID.
COMPLETION_MARKER = "_COMPLETED"

_FULL_TABLE = "all"


@dataclass(frozen=True)
class StagedWrite:
    """A write that is staged but not yet published. `parts` lists the directories it replaces."""

    write: str
    parts: list[str]
    rows: int
    columns: list[str]
    schema: dict


class OpenTable:
    """A table overwritten in full or by partition. `partition_by` takes at most one column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Mapping[str, Column] | None = None,
        layout: WriteDistribution = WriteDistribution.AS_COMPUTED,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._partition_by = dict(partition_by or {})
        self._layout = layout
        self._application = spark.sparkContext.applicationId
        self._work = Folder(spark, f"{self.location}.work")
        self._marks = Journal(spark, f"{self._work.location}/completed")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._marks.last_number

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows. `where` can filter on the partition column to prune partitions."""
        published = self._published()
        path_exists = published.parts or Folder(self.spark, self.location).exists
        return self._read(
            published, self.location, [self.location] if path_exists else [], where
        )

    def read_partition(self, partition_dir: str) -> DataFrame:
        """Read one partition, such as `day=2025-01-31`, without listing the others."""
        paths = [self._target(partition_dir)] if self.write_of(partition_dir) else []
        return self._read(self._published(), self.location, paths)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write so that it can be validated before publishing."""
        base_path = self._drafted(
            staged.write, _FULL_TABLE if staged.parts == [_FULL_TABLE] else ""
        )
        return self._read(staged, base_path, [base_path])

    def write_of(self, partition_dir: str) -> str | None:
        """Return a partition's write ID, or None if the partition does not exist."""
        return self._stamp_in(self._target(partition_dir)).get("write")

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df`. Returns the number of rows written."""
        return self.publish(self.draft(df))

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, one at a time."""
        write_id = self._new_write()
        output_df = self._layout.apply(df, self._partition_by)
        row_count = write_and_count(
            output_df, self._drafted(write_id, ""), self._partition_by
        )
        partition_dirs = Folder(self.spark, self._drafted(write_id, "")).names("*=*")
        return self.publish(
            StagedWrite(
                write_id,
                partition_dirs,
                row_count,
                df.columns,
                output_df.schema.jsonValue(),
            )
        )

    def draft(self, df: DataFrame, partition_dir: str | None = None) -> StagedWrite:
        """Stage `df` to replace the whole table, or only `partition_dir` if given."""
        write_id = self._new_write()
        output_df = self._layout.apply(df, self._partition_by)
        staging_path = self._drafted(write_id, partition_dir or _FULL_TABLE)
        if partition_dir:
            row_count = write_and_count(
                output_df.drop(*self._partition_by), staging_path
            )
        else:
            row_count = write_and_count(output_df, staging_path, self._partition_by)
            if self._partition_by and not row_count:
                # Readers need at least one file to infer the schema of an empty table.
                output_df.limit(0).write.mode("append").parquet(staging_path)
        return StagedWrite(
            write_id,
            [partition_dir or _FULL_TABLE],
            row_count,
            df.columns,
            output_df.schema.jsonValue(),
        )

    def publish(self, staged: StagedWrite) -> int:
        """Commit a staged write and move it into place. Returns its row count."""
        self.recover()
        marker_json = json.dumps(
            {"write": staged.write, "application": self._application}
        )
        for part in staged.parts:
            Folder(self.spark, self._drafted(staged.write, part)).create_text(
                COMPLETION_MARKER, marker_json
            )
        self._marks.append(asdict(staged))
        self.recover()
        log.info("wrote %d rows to %s", staged.rows, self.location)
        return staged.rows

    def recover(self) -> None:
        """Complete any pending renames from the last commit, e.g. after an interrupted job."""
        if not (commit := self._marks.last()):
            return
        staged = StagedWrite(**commit)
        for part in self._unplaced(staged):
            target_dir = Folder(self.spark, self._target(part))
            if target_dir.exists:
                target_dir.move_to(
                    f"{self._work.location}/replaced/{staged.write}/{part}"
                )
            Folder(self.spark, self._drafted(staged.write, part)).move_to(
                target_dir.location
            )

    def unused_folders(self) -> list[str]:
        """List replaced and unpublished directories. Call only when no job is writing."""
        self.recover()
        names = [*self._work.names("replaced/*/*"), *self._work.names("drafts/*/*")]
        return [
            f"{self._work.location}/{name}"
            for name in names
            if not name.endswith("/_SUCCESS")
        ]

    def drop_replaced(self) -> list[str]:
        """Delete the unused directories written by this application and return the rest.

        Data from earlier runs is never deleted here; that cleanup is left to the storage owner.
        """
        app_staging_prefix = f"{self._work.location}/drafts/{self._application}-"
        remaining_paths = []
        for path in self.unused_folders():
            if (
                path.startswith(app_staging_prefix)
                or self._stamp_in(path).get("application") == self._application
            ):
                Folder(self.spark, path).delete()
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _published(self) -> StagedWrite:
        commit = self._marks.last()
        if commit is None:
            raise FileNotFoundError(f"no completed write in {self.location}")
        if self._unplaced(StagedWrite(**commit)):
            raise FileNotFoundError(
                f"{self.location} is being swapped, or needs `recover`"
            )
        return StagedWrite(**commit)

    def _read(
        self,
        staged: StagedWrite,
        base_path: str,
        paths: list[str],
        where: Column | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(staged.schema))
        df = (reader.option("basePath", base_path) if paths else reader).parquet(
            *map(escape_glob, paths)
        )
        return (df if where is None else df.where(where)).select(*staged.columns)

    def _unplaced(self, staged: StagedWrite) -> list[str]:
        pending = Folder(self.spark, self._drafted(staged.write, "")).names("*")
        return sorted(set(staged.parts).intersection(pending))

    def _stamp_in(self, path: str) -> dict:
        folder = Folder(self.spark, path)
        return (
            json.loads(folder.read_text(COMPLETION_MARKER))
            if folder.has(COMPLETION_MARKER)
            else {}
        )

    def _new_write(self) -> str:
        return f"{self._application}-{uuid.uuid4().hex}"

    def _drafted(self, write_id: str, part: str) -> str:
        return f"{self._work.location}/drafts/{write_id}/{part}"

    def _target(self, part: str) -> str:
        return self.location if part == _FULL_TABLE else f"{self.location}/{part}"
