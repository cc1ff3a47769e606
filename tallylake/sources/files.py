"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem for its location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def exists(self) -> bool:
        """Whether the directory exists."""
        return self._fs.exists(self._hadoop_path(self.location))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name} was written by another job")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.location))

    def create_for_this_run(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    def move_to(self, destination: str) -> None:
        """Rename the directory. The destination must not already exist."""
        target_path = self._hadoop_path(destination)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._hadoop_path(self.location), target_path
        ):
            raise FileExistsError(
                f"{self.location} could not be moved to {destination}"
            )

    def delete(self) -> None:
        """Delete the directory recursively. Use only for data written by the current run."""
        if not self._fs.delete(self._hadoop_path(self.location), True):
            raise OSError(f"{self.location} could not be deleted")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def _glob(self, pattern: str):
        glob_path = self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
        return self._fs.globStatus(glob_path) or []


class Journal:
    """An append-only, single-writer log of small JSON records, one per file, numbered from 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._number, self._record = 0, None

    @property
    def last_number(self) -> int:
        """The sequence number of the latest record, or 0 if the log is empty."""
        self._catch_up()
        return self._number

    def last(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        self._catch_up()
        return self._record

    def read(self, seq_num: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads(self._folder.read_text(self._name(seq_num)))

    def path(self, seq_num: int) -> str:
        """Return a record's file path so that Spark can read it."""
        return f"{self._folder.location}/{self._name(seq_num)}"

    def append(self, record: dict, after: int | None = None) -> None:
        """Append a record. Raises `FileExistsError` if another was appended since `after`."""
        seq_num = (self.last_number if after is None else after) + 1
        self._folder.create_text(self._name(seq_num), json.dumps(record))
        self._number, self._record = seq_num, record

    def _catch_up(self) -> None:
        # Sequence numbers are contiguous, so exponential search finds the latest without a listing.
        latest, step = self._number, 1
        while self._folder.has(self._name(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self._folder.has(self._name(latest + step)):
                latest += step
        if latest > self._number:
            self._number, self._record = latest, self.read(latest)

    @staticmethod
    def _name(seq_num: int) -> str:
        return f"{seq_num:012}.json"
