"""Tests that incrementally updated tables match a full rebuild."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallylake.plans import incremental, marts
from tallylake.plans.staging import stage_payments
from tallylake.plans.user_history import UserHistory
from tallylake.sources.extracts import read_table, read_transactions
from tallylake.sql_specs import sql_spec
from tests.comparison import assert_matches_sql
from tests.samples import (
    NOON,
    create_source_df,
    payment,
    make_transactions_df,
    make_user,
    make_users_df,
)

FIRST_RUN = date(2025, 4, 2)
SECOND_RUN = date(2025, 4, 3)
OLD_TIMESTAMP = NOON - timedelta(days=100)


def test_voided_payment_is_reinserted_into_new_category_partition(spark, location):
    silver = incremental.IncrementalSilver(spark, location)
    users_df = make_users_df(spark, make_user())
    silver.start(
        make_transactions_df(
            spark, payment("t1"), payment("old", created_at=OLD_TIMESTAMP)
        ),
        users_df,
    )
    old_partitions = {("fuel", "2024-12-01")}
    original_files = silver.table.read_partitions(old_partitions).inputFiles()
    versions = [
        payment("t1", "0.00", run_date=FIRST_RUN),
        payment("t1", "8.00", category="Media", run_date=SECOND_RUN),
    ]
    assert silver.apply(
        create_source_df(spark, "transaction_deltas", versions[:1]), users_df
    ) == [FIRST_RUN]
    assert silver.table.partitions() == old_partitions
    assert silver.apply(
        create_source_df(spark, "transaction_deltas", versions), users_df
    ) == [SECOND_RUN]
    assert silver.table.partitions() == old_partitions | {("media", "2025-03-01")}
    assert silver.table.read_partitions(old_partitions).inputFiles() == original_files


def test_merge_is_atomic_regardless_of_purge_timing(spark, location):
    def read_amounts() -> list:
        reader = incremental.IncrementalSilver(spark, location)
        return [row.amount for row in reader.read().collect()]

    silver = incremental.IncrementalSilver(spark, location)
    users_df = make_users_df(spark, make_user())
    silver.start(make_transactions_df(spark, payment("t1", "1.00")), users_df)
    first_delta_df = create_source_df(
        spark, "transaction_deltas", [payment("t1", "2.00", run_date=FIRST_RUN)]
    )
    second_delta_df = create_source_df(
        spark, "transaction_deltas", [payment("t1", "3.00", run_date=SECOND_RUN)]
    )
    silver.merge(first_delta_df, users_df, FIRST_RUN)
    with pytest.raises(PySparkException):
        silver.merge(
            second_delta_df, users_df.where("assert_true(age < 0) IS NULL"), SECOND_RUN
        )
    assert read_amounts() == [2]
    silver.purge()
    assert read_amounts() == [2]
    silver.merge(second_delta_df, users_df, SECOND_RUN)
    assert read_amounts() == [3]


def test_redated_payment_refreshes_only_old_and_new_date_partitions(spark, location):
    extract_df = make_transactions_df(
        spark, payment("t1"), payment("old", created_at=OLD_TIMESTAMP)
    )
    mart = incremental.IncrementalDailySummary(spark, location)
    mart.start(extract_df)
    unaffected_partitions = {(str(OLD_TIMESTAMP.date()),)}
    day_before = NOON - timedelta(days=1)
    original_files = mart.table.read_partitions(unaffected_partitions).inputFiles()
    redated_payment = payment("t1", created_at=day_before, run_date=FIRST_RUN)

    refreshed_dates = mart.refresh(
        extract_df, create_source_df(spark, "transaction_deltas", [redated_payment])
    )
    assert refreshed_dates == [day_before.date(), NOON.date()]
    assert mart.table.partitions() == unaffected_partitions | {
        (str(day_before.date()),)
    }
    assert (
        mart.table.read_partitions(unaffected_partitions).inputFiles() == original_files
    )


def test_small_delta_reaggregates_one_month_and_writes_one_user(spark, location):
    old_payments = [
        payment(f"t{n}", user_id=f"u{n}", created_at=OLD_TIMESTAMP) for n in range(50)
    ]
    extract_df = make_transactions_df(spark, *old_payments, payment("new"))
    users_df = make_users_df(spark, make_user())
    mart = incremental.IncrementalUserMetrics(spark, location)
    mart.start(extract_df, users_df)
    # Null out the old amounts so that re-aggregating an old month would change the totals.
    masked_amount = F.when(F.col("transaction_id") == "new", F.col("amount"))
    deltas_df = create_source_df(
        spark, "transaction_deltas", [payment("new", "5.00", run_date=FIRST_RUN)]
    )
    refreshed_months = mart.refresh(
        extract_df.withColumn("amount", masked_amount), deltas_df, users_df
    )

    assert refreshed_months == [date(2025, 3, 1)]
    assert {row.user_id for row in mart.table.last_write().read().collect()} == {"u1"}
    for _ in range(2):
        spend_by_user = dict(mart.read().select("user_id", "total_spent").collect())
        assert spend_by_user == {f"u{n}": 10 for n in range(50)} | {"u1": 15}
        mart.compact()


def test_small_delta_reads_fewer_bytes_than_full_rebuild(spark, settings, location):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Vectored reads bypass the file system's counters.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    row_id = F.col("id")
    template_df = make_transactions_df(spark, payment("t"))
    three_years_df = spark.range(0, 150_000, 1, 36).withColumns(
        {name: F.lit(value) for name, value in template_df.first().asDict().items()}
        | {
            "transaction_id": F.md5(row_id.cast("string")),
            "user_id": F.md5((row_id % 2_000).cast("string")),
            "amount": 1 + row_id % 9_973 / 100,
            "created_at": F.timestamp_add("MINUTE", -10 * row_id, F.lit(NOON)),
        }
    )
    three_years_df.select(
        *(F.col(field.name).cast(field.dataType) for field in template_df.schema)
    ).write.parquet(f"{location}/raw_transactions.parquet")
    extract_df = read_transactions(spark, location)
    users_df = make_users_df(spark, make_user())
    redated_payment = payment(
        extract_df.orderBy("created_at").first().transaction_id, run_date=FIRST_RUN
    )
    deltas_df = create_source_df(spark, "transaction_deltas", [redated_payment])
    mart = incremental.IncrementalUserMetrics(spark, location)
    mart.start(extract_df, users_df)

    bytes_before_refresh = get_bytes_read()
    refreshed_months = mart.refresh(extract_df, deltas_df, users_df)
    bytes_after_refresh = get_bytes_read()
    staged_df = stage_payments(incremental.get_current_records(extract_df, deltas_df))
    rebuilt_rows = marts.user_metrics(staged_df, users_df).collect()
    assert (
        0
        < bytes_after_refresh - bytes_before_refresh
        < (get_bytes_read() - bytes_after_refresh) / 3
    )
    assert len(refreshed_months) == 2 and sorted(mart.read().collect()) == sorted(
        rebuilt_rows
    )


def test_snapshot_merges_are_idempotent_and_match_full_history(
    spark, awkward_dir, location
):
    snapshots_df = read_table(spark, awkward_dir, "user_snapshots")
    first_date, *later_dates = sorted(
        day for (day,) in snapshots_df.select("run_date").distinct().collect()
    )
    UserHistory(spark, location).start(
        snapshots_df.where(F.col("run_date") == first_date)
    )
    for run_date in [*later_dates, later_dates[-1]]:
        UserHistory(spark, location).merge(
            snapshots_df.where(F.col("run_date") == run_date), run_date
        )
    stored_df = UserHistory(spark, location).table.read()
    assert_matches_sql(stored_df, sql_spec("user_history"), awkward_dir)
