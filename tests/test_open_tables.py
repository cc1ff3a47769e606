"""Tests that tables at fixed paths read correctly with a plain Parquet reader."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.sources.files import Folder
from tallylake.sources.open_tables import OpenTable
from tests.samples import create_df


@pytest.fixture
def table(spark, location) -> OpenTable:
    return OpenTable(spark, location, {"kind": F.col("kind")})


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, "id int, kind string", rows)


def read_with_duckdb(location: str) -> list[tuple]:
    with duckdb.connect() as connection:
        return connection.sql(
            f"SELECT id, kind FROM '{location}/**/*.parquet' ORDER BY id"
        ).fetchall()


def test_replace_overwrites_all_existing_rows(table, items):
    table.replace(items((1, "a"), (2, "gone")))
    assert table.replace(table.read().where("kind = 'a'")) == 1
    assert read_with_duckdb(table.location) == table.read().collect() == [(1, "a")]
    table.replace(items())
    assert read_with_duckdb(table.location) == table.read().collect() == []


def test_failed_replace_preserves_existing_rows(table, items):
    table.replace(items((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            items((2, "a"), (3, "b")).where(F.assert_true(F.col("id") < 3).isNull())
        )
    assert read_with_duckdb(table.location) == [(1, "a")]


def test_replace_partitions_preserves_other_partitions(table, items):
    table.replace_partitions(items((1, "a"), (2, "b")))
    table.replace_partitions(items((3, "b"), (4, "c")))
    assert read_with_duckdb(table.location) == [(1, "a"), (3, "b"), (4, "c")]
    assert table.read_partition("kind=b").collect() == [(3, "b")]


def test_recover_completes_interrupted_swap(table, items, monkeypatch):
    def move_and_crash(folder: Folder, location: str) -> None:
        original_move_to(folder, location)
        raise OSError("crash for the test")

    table.replace(items((1, "a")))
    original_move_to = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move_to", move_and_crash)
        table.replace(items((2, "b")))
    with pytest.raises(FileNotFoundError, match="recover"):
        table.read()
    table.recover()
    assert read_with_duckdb(table.location) == [(2, "b")]


def test_drop_replaced_deletes_only_data_written_by_current_run(
    table, items, as_earlier_run
):
    with as_earlier_run():
        OpenTable(table.spark, table.location).replace(items((1, "a")))
    table.replace(items((2, "a")))
    table.draft(items((3, "a")))
    table.replace(items((4, "a")))
    (retained_path,) = table.drop_replaced()
    assert (
        read_with_duckdb(f"{table.location}.work")
        == read_with_duckdb(retained_path)
        == [(1, "a")]
    )
    assert read_with_duckdb(table.location) == [(4, "a")]
    assert Path(table.location, "_COMPLETED").exists()
