"""Test that table writes are atomic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.sources import tables
from tallylake.sources.files import Journal
from tallylake.sources.tables import WriteDistribution, Table
from tests.comparison import assert_same_rows
from tests.samples import create_df


@pytest.fixture
def table(spark, location) -> Table:
    return Table(spark, location, {"kind": F.col("kind")})


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, "id int, kind string", rows)


def test_read_fails_before_first_commit(table):
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_write_preserves_schema(table, items):
    assert table.replace(items()) == 0
    assert table.read().dtypes == items().dtypes
    assert table.read().isEmpty()


def test_failed_write_is_not_visible_to_readers(spark, table, items):
    table.replace(items((1, "a")))
    failing_df = items((2, "a"), (3, "b")).where(
        F.assert_true(F.col("id") < 3).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert Table(spark, table.location).read().collect() == [(1, "a")]


def test_reader_snapshot_is_isolated_from_overwrite(table, items):
    table.replace(items((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(table.read().where(F.col("kind") == "a"))
    assert table.read().collect() == [(1, "a")]
    assert snapshot_df.count() == 2


def test_append_is_idempotent_per_position(table, items):
    rows_written = [
        table.append(items((position, "a")), position) for position in (0, 1, 1, 0)
    ]
    assert rows_written == [1, 1, 0, 0]
    assert_same_rows(table.read().collect(), [(0, "a"), (1, "a")])


def test_merge_rewrites_only_partitions_with_matched_rows(table, items):
    table.replace(items((1, "a"), (2, "a"), (3, "b")))
    unaffected_files = table.read_partitions({("b",)}).inputFiles()
    table.merge(items((1, "c")), items((1, "c")).select("id"))
    assert_same_rows(table.read().collect(), [(1, "c"), (2, "a"), (3, "b")])
    assert table.read_partitions({("b",)}).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.unused_folders()] == ["kind=a"]


@pytest.mark.parametrize("layout", WriteDistribution, ids=lambda layout: layout.name)
def test_special_partition_values_round_trip(spark, tmp_path, items, layout):
    partition_values = [
        "home/garden",
        "a b",
        "x=y",
        "50%",
        "%2F",
        "*?[{",
        "007",
        "tab\t",
        None,
    ]
    table = Table(spark, str(tmp_path / "odd [name]"), {"kind": F.col("kind")}, layout)
    table.replace(items(*enumerate(partition_values)))
    assert table.partitions() == {(value,) for value in partition_values}
    assert_same_rows(table.read().collect(), enumerate(partition_values))


def test_small_appends_are_compacted(table, items, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_WRITES", 3)
    for position in range(7):
        table.append(items((position, "a")), position)
        assert len(table.contents().folders) <= 3
    assert table.last_write().read().collect() == [(6, "a")]
    assert_same_rows(table.read().collect(), [(position, "a") for position in range(7)])


def test_append_rejects_mismatched_partition_columns(spark, table, items):
    table.replace(items((1, "a")))
    id_partitioned_table = Table(spark, table.location, {"id": F.col("id")})
    with pytest.raises(ValueError, match="stored by"):
        id_partitioned_table.append(items((2, "a")))
    assert table.read().collect() == [(1, "a")]


def test_journal_rejects_conflicting_commit(spark, location):
    first_writer = Journal(spark, location)
    second_writer = Journal(spark, location)
    first_writer.append({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"}, after=0)
    assert second_writer.last() == {"by": "first"}
