"""Tests for the lake jobs' shuffle volume, written output and skew handling."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.catalog import named_queries
from tallylake.functions.text import pack_id
from tallylake.operators import joins
from tallylake.plans.incremental import IncrementalSilver, get_current_records
from tallylake.plans.silver import silver_rows, silver_table
from tests.comparison import assert_same_rows
from tests.costs import (
    BUSY_PAYMENTS,
    PAYMENTS,
    generate_deltas,
    generate_payments,
    generate_users,
    measured,
)
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def most_rows_in_a_task(spark, query_name: str, data_dir: str) -> int:
    with measured(spark) as metrics:
        named_queries()[query_name](spark, data_dir).collect()
    return metrics.most_rows_in_a_task


def test_silver_shuffles_payments_once_and_compresses_with_zstd(spark, location):
    table = silver_table(spark, location)
    payments_df = generate_payments(spark)
    with measured(spark) as metrics:
        assert (
            table.replace(
                silver_rows(payments_df.union(payments_df), generate_users(spark))
            )
            == PAYMENTS
        )
    assert table.read().where(F.col("username").isNull()).isEmpty()
    assert metrics.most_rows_in_a_task < BUSY_PAYMENTS
    with measured(spark) as metrics:
        table.replace(silver_rows(payments_df, generate_users(spark)))
    assert PAYMENTS <= metrics.shuffled_rows < 1.2 * PAYMENTS
    metadata = pq.read_metadata(table.read().inputFiles()[0].removeprefix("file://"))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_get_current_records_does_not_shuffle_unchanged_payments(spark):
    with measured(spark) as metrics:
        assert (
            len(
                get_current_records(
                    generate_payments(spark), generate_deltas(spark)
                ).collect()
            )
            == PAYMENTS
        )
    assert metrics.shuffled_rows < PAYMENTS / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [None, "", *map(str, range(200))] * 2
    left_df = create_df(spark, "id int, key string", enumerate(keys))
    right_df = create_df(
        spark, "size int, key string", enumerate([*keys[:200:3], None, "1"])
    )
    result_df = joins.join_sparse(left_df, right_df, "key", how)
    assert_same_rows(
        result_df.collect(),
        joins.join_groups(left_df, right_df, ["key"], how).collect(),
    )


def test_pack_id_avoids_collisions(spark):
    # Synthetic IDs: a UUID whose raw bytes equal another ID, plus near matches of that UUID.
    uuid = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    ids = [
        uuid,
        uuid.upper(),
        uuid + "\n",
        uuid.replace("-", ""),
        "j" * 16,
        "",
        "\0",
        None,
    ]
    df = create_df(spark, "id string", zip(ids))
    packed = [value for (value,) in df.select(pack_id("id")).collect()]
    assert len(packed[0]) == 16 and packed[-1] is None
    assert len(set(map(bytes, packed[:-1]))) == len(ids) - 1


def test_bronze_silver_run_splits_hot_key_across_tasks(spark, busy_dir):
    assert most_rows_in_a_task(spark, "bronze_silver_run", busy_dir) < BUSY_PAYMENTS


def test_daily_run_splits_hot_key_across_tasks(spark, busy_dir):
    assert most_rows_in_a_task(spark, "daily_run", busy_dir) < BUSY_PAYMENTS


def test_lineage_reconciliation_splits_hot_key_across_tasks(spark, busy_dir):
    assert (
        most_rows_in_a_task(spark, "lineage_reconciliation", busy_dir) < BUSY_PAYMENTS
    )


def test_silver_partition_scan_splits_hot_key_across_tasks(spark, busy_dir):
    assert most_rows_in_a_task(spark, "silver_partition_scan", busy_dir) < BUSY_PAYMENTS


def test_silver_build_splits_hot_key_across_tasks(spark, busy_dir):
    assert most_rows_in_a_task(spark, "silver_transactions", busy_dir) < BUSY_PAYMENTS


def test_purge_shuffles_retained_rows_only_to_partition_output(spark, location):
    silver = IncrementalSilver(spark, location)
    silver.start(generate_payments(spark), generate_users(spark))
    with measured(spark) as metrics:
        silver.apply(generate_deltas(spark), generate_users(spark))
    assert metrics.shuffled_rows < 1.2 * PAYMENTS
    assert silver.table.read().count() == PAYMENTS
    assert (
        silver.table.read().where("status = 'failed'").count()
        == generate_deltas(spark).count()
    )
