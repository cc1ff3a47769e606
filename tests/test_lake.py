"""Tests for Bronze, Silver and Gold storage: reruns, failures and partition pruning."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallylake.plans import gold, marts, silver
from tallylake.plans.bronze import Bronze, UnstableSourceError
from tallylake.plans.staging import stage_payments, stg_transactions
from tests.comparison import assert_same_rows, get_physical_plan
from tests.samples import NOON, payment, make_transactions_df, make_user, make_users_df

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


@pytest.fixture
def bronze(spark, location) -> Bronze:
    return Bronze(spark, f"{location}/bronze")


@pytest.fixture
def source(spark):
    def make_source(*payments: dict):
        tables = {
            "raw_transactions": make_transactions_df(spark, *payments),
            "raw_users": make_users_df(spark, make_user()),
        }
        return SimpleNamespace(read=tables.get, tables=tables)

    return make_source


def ids(df) -> list[str]:
    return sorted(row.transaction_id for row in df.collect())


def test_rerun_overwrites_only_its_own_snapshot(bronze, source):
    dirty_source = source(*[payment("t1", None, category=" Fuel\t")] * 2)
    assert bronze.land_snapshot(dirty_source, MONDAY) == {
        "raw_transactions": 2,
        "raw_users": 1,
    }
    bronze.land_snapshot(source(payment("t2")), TUESDAY)
    bronze.land_snapshot(source(payment("t3")), TUESDAY)
    for name, stored_df in bronze.snapshot(MONDAY).items():
        assert_same_rows(stored_df.collect(), dirty_source.read(name).collect())
    assert ids(bronze.read("raw_transactions", TUESDAY)) == ["t3"]
    assert all(
        str(MONDAY) in path for path in bronze.read("raw_users", MONDAY).inputFiles()
    )
    assert bronze.read("raw_users", date(2020, 1, 1)).isEmpty()


def test_snapshot_failing_between_tables_is_not_published(bronze, source):
    bronze.land_snapshot(source(payment("t1")), MONDAY)
    failing_source = source(payment("t2"))
    failing_source.tables["raw_users"] = failing_source.read("raw_users").where(
        "assert_true(age < 0) IS NULL"
    )
    for run_date in (MONDAY, TUESDAY):
        with pytest.raises(PySparkException):
            bronze.land_snapshot(failing_source, run_date)
    assert ids(bronze.snapshot(MONDAY)["raw_transactions"]) == ["t1"]
    with pytest.raises(FileNotFoundError):
        bronze.snapshot(TUESDAY)


def make_growing_source(spark, *payments: dict):
    """Return a fake source that commits one more payment before each transactions read."""
    pending, committed = list(payments), []

    def read(table_name: str):
        if table_name == "raw_users":
            return make_users_df(spark, make_user())
        committed.extend(pending[len(committed) :][:1])
        return make_transactions_df(spark, *committed)

    return SimpleNamespace(read=read)


def test_extract_retries_when_late_payment_predates_cutoff(spark, bronze):
    after_cutoff = payment("after the cut", created_at=NOON + timedelta(seconds=1))
    bronze.land_cut(
        make_growing_source(spark, payment("t1"), payment("slow commit"), after_cutoff),
        NOON,
    )
    assert ids(bronze.snapshot(NOON.date())["raw_transactions"]) == [
        "slow commit",
        "t1",
    ]


@pytest.mark.parametrize(
    "committed",
    [[payment("t1"), payment("t2", user_id="u2")], [payment("t1", status="refunded")]],
    ids=["a new user pays", "a status changes"],
)
def test_extract_retries_both_tables_when_source_changes_between_reads(
    spark, bronze, committed
):
    read_calls = []

    def read(table_name: str):
        """Return the pre-commit payments only on the first read."""
        read_calls.append(table_name)
        if table_name == "raw_users":
            return make_users_df(spark, make_user(), make_user("u2"))
        return make_transactions_df(
            spark, *([payment("t1")] if len(read_calls) == 1 else committed)
        )

    bronze.land_cut(SimpleNamespace(read=read), NOON)
    stored_df = bronze.snapshot(NOON.date())["raw_transactions"]
    assert_same_rows(
        stored_df.collect(), make_transactions_df(spark, *committed).collect()
    )
    assert read_calls.count("raw_users") == read_calls.count("raw_transactions") == 4


def test_extract_from_unstable_source_is_not_published(spark, bronze):
    with pytest.raises(UnstableSourceError):
        bronze.land_cut(
            make_growing_source(spark, *map(payment, "abcd")), NOON, attempts=2
        )
    with pytest.raises(FileNotFoundError):
        bronze.snapshot(NOON.date())


def test_silver_is_fully_overwritten_and_pruned_by_category(
    spark, location, bronze, source
):
    table = silver.silver_table(spark, f"{location}/silver")
    silver.extract_and_transform(
        source(payment("t1", category="gone")), bronze, table, MONDAY
    )
    garden_payment = payment("t2", category=" Home/Garden ")
    second_source = source(
        garden_payment,
        garden_payment,
        payment("t3", category="home/garden\t"),
        payment("t4", "0.00"),
    )
    row_counts = silver.extract_and_transform(second_source, bronze, table, TUESDAY)

    assert row_counts == {
        "raw_transactions": 4,
        "raw_users": 1,
        "silver_transactions": 2,
    }
    parquet_df = spark.read.parquet(table.location).select(
        "transaction_id", "category_folder"
    )
    assert_same_rows(
        parquet_df.collect(), [("t2", "home/garden"), ("t3", "home/garden\t")]
    )
    assert table.read().select("processed_at").dropna().distinct().count() == 1
    category_df = silver.read_category(table, "home/garden")
    assert ids(category_df) == ["t2"]
    assert "PartitionFilters: [isnotnull(category_folder" in get_physical_plan(
        category_df
    )
    assert silver.read_category(table, "gone").isEmpty()


def test_staging_and_silver_differ_in_dedup_normalization_and_weekday_numbering(spark):
    sunday_payment = payment(
        "t1", currency=" eur", user_id="gone", created_at=NOON - timedelta(days=1)
    )
    sources = make_transactions_df(
        spark, sunday_payment, sunday_payment
    ), make_users_df(spark, make_user())
    columns = ("currency", "day_of_week", "is_weekend", "username")
    assert (
        stg_transactions(*sources).select(*columns).collect()
        == [(" eur", 0, True, None)] * 2
    )
    assert silver.silver_rows(*sources).select(*columns).collect() == [
        ("EUR", 1, True, None)
    ]


def test_user_metrics_flags_high_value_users_and_breaks_ties_by_name(spark):
    categories = ["b", "a", None, None] * 5
    small_payments = [
        payment(f"t{n}", category=category) for n, category in enumerate(categories)
    ]
    payments_df = make_transactions_df(
        spark, *small_payments, payment("big", "900.00", user_id="u2", category=None)
    )
    mart_df = marts.user_metrics(
        stage_payments(payments_df), make_users_df(spark, make_user())
    )
    assert_same_rows(
        mart_df.select(
            "user_id", "top_category", "stddev_amount", "is_high_value_user"
        ).collect(),
        [("u1", "a", 0, False), ("u2", None, None, True)],
    )


def test_gold_rerun_replaces_models_and_views(spark, location, source):
    store = gold.GoldStore(spark, location)
    store.build(source(payment("t1"), payment("t2", user_id="u2")).tables)
    row_counts = store.build(source(payment("t3", "7.00")).tables)
    assert row_counts == {"stg_transactions": 1, "daily_summary": 1, "user_metrics": 1}
    assert spark.sql("SELECT total_spent FROM user_metrics").collect() == [(7,)]
    reopened = gold.GoldStore(spark, location).open()
    assert {row[1:] for row in gold.control_totals(reopened).collect()} == {
        (1, 1, 7, 0)
    }
