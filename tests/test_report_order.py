"""Tests that ordered reports return rows in the expected sort order."""

import pytest

from tallylake.catalog import named_queries
from tests.parallel import submit_test_cases

# Maps each report name to (sort columns, descending).
EXPECTED_SORT_ORDERS = {
    "daily_summary": (("transaction_date", "total_amount"), True),
    "user_metrics": (("total_spent",), True),
    "hourly_category_summary": (("hour", "tx_count"), True),
    "category_stats": (("tx_count",), True),
    "recent_transactions": (("created_at",), True),
    "top_spenders": (("total_spent",), True),
    "hourly_activity_24h": (("hour",), True),
    "running_category_stats": (("tx_count",), True),
    "bronze_silver_run": (("category", "amount_bucket"), False),
    "incremental_poll": (("created_at", "transaction_id"), False),
}


@pytest.fixture(scope="module")
def reports(spark, request, medium_dir):
    def run_query(name: str):
        return named_queries()[name](spark.newSession(), medium_dir).collect()

    yield from submit_test_cases(request, run_query)


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_report_rows_are_sorted(reports, request, name):
    columns, descending = EXPECTED_SORT_ORDERS[name]
    rows = reports[request.node.nodeid].result()
    keys = [
        tuple((row[column] is not None, row[column]) for column in columns)
        for row in rows
    ]
    assert len(set(keys)) > 3
    assert keys == sorted(keys, reverse=descending)
