"""Tests for the physical plan properties that queries need to run at scale."""

import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallylake.catalog import named_queries
from tallylake.functions.calendar import timestamp
from tallylake.operators.joins import join_groups
from tallylake.reports.overview import recent_transactions
from tallylake.streaming.paging import Cursor, next_page
from tests.comparison import get_physical_plan
from tests.samples import NOON, payment, make_user, make_users_df

QUERIES = named_queries()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("tx_total", r"ReadSchema: struct<>"),
        (
            "category_stats",
            r"ReadSchema: struct<amount:decimal\(12,2\),category:string>",
        ),
        ("daily_summary", r"PushedFilters: .*GreaterThan\(amount,0.00\)"),
        ("freshness_check", r"PushedFilters: .*GreaterThanOrEqual\(created_at"),
        ("hourly_activity_24h", r"PushedFilters: .*GreaterThan\(created_at"),
        ("top_spenders", "TakeOrderedAndProject"),
        ("top_spenders_by_country", r"row_number\(\), 5, Partial"),
        ("review_sample", r"row_number\(\), 100, Partial"),
    ],
)
def test_projections_filters_and_limits_are_pushed_down(
    spark, small_dir, name, expected
):
    assert re.search(expected, get_physical_plan(QUERIES[name](spark, small_dir)))


@pytest.mark.parametrize(
    "name", ["stg_transactions", "user_metrics", "dq_gate", "dq_report"]
)
def test_users_are_not_broadcast_when_auto_broadcast_is_disabled(
    spark, small_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize("name", ["velocity_alerts", "user_amount_anomalies"])
def test_user_windows_are_partitioned_by_time_block(spark, small_dir, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specified",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )
    timestamp_windows = [window for window in windows if "_micros" in window]
    assert timestamp_windows and all(
        window.startswith("block") for window in timestamp_windows
    )


@pytest.mark.parametrize(
    ("name", "joins"), [("dq_report", 1), ("lineage_reconciliation", 0)]
)
def test_checks_on_materialized_layers_scan_source_once(
    spark, small_dir, settings, name, joins
):
    settings({"spark.sql.maxMetadataStringLength": "999"})
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("raw_transactions.parquet") == 1
    assert plan.count("Join type") == joins


@pytest.fixture
def small_skew_limits(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.mark.parametrize(
    "report", [recent_transactions, partial(next_page, cursor=Cursor(datetime.min, ""))]
)
def test_top_k_report_uses_skew_join_for_hot_user(spark, small_skew_limits, report):
    user_id = F.when(F.col("id") % 10 > 0, "u0").otherwise(F.format_string("u%d", "id"))
    columns = {name: F.lit(value) for name, value in payment("").items()}
    columns |= {
        "transaction_id": F.hex("id"),
        "user_id": user_id,
        "created_at": timestamp(NOON),
    }
    payments_df = spark.range(50_000, numPartitions=8).withColumns(columns).drop("id")
    result = report(
        payments_df, make_users_df(spark, make_user("u0"), make_user("u10"))
    )
    result.collect()
    assert "skew=true" in get_physical_plan(result)
    assert "TakeOrderedAndProject" in get_physical_plan(result)


def test_join_groups_uses_skew_join_for_hot_key(spark, small_skew_limits):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(50_000, numPartitions=8).withColumn("key", key)
    joined_df = join_groups(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)
