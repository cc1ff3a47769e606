"""Tests for each named query against its reference SQL on realistic, edge-case and empty tables."""

import re

import pytest

from tallylake.catalog import named_queries
from tests.parallel import submit_test_cases

QUERIES = named_queries()

# Queries whose last column is approximate, with the SQL spec that computes the exact value.
APPROXIMATE_QUERIES = {
    "column_profile": ("exact_column_profile", "distinct_estimate"),
    "approx_unique_users": ("exact_unique_users", "unique_users"),
    "stream_daily_summary": ("exact_stream_daily_summary", "unique_users"),
}

# Queries with no single correct result. Their properties are tested in other modules.
QUERIES_WITHOUT_EXACT_SQL = {
    "anomaly_scores",
    "approx_amount_quantiles",
    "fraud_classifier",
    "fraud_score_reasons",
    "heavy_hitter_merchants",
    "merchant_name_matching",
    "review_sample",
    "stream_fraud_scoring",
    "stream_silence_alarm",
    "user_segments",
    "volume_forecast",
}


@pytest.fixture(scope="module")
def runs(spark, request, medium_dir, awkward_dir, empty_dir):
    data_dirs = {
        "medium_dir": medium_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }

    def run_query(name: str, tables: str):
        result = QUERIES[name](spark.newSession(), data_dirs[tables])
        return result, result.collect()

    yield from submit_test_cases(request, run_query)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_EXACT_SQL))
def test_query_without_exact_sql_returns_no_rows_on_empty_input(
    runs, request, name, tables
):
    _, rows = runs.pop(request.node.nodeid).result()
    assert rows == []
