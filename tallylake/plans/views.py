"""Temporary views for SQL queries and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.plans.gold import MODELS, register_temp_view, with_models
from tallylake.reports.overview import hourly_category_summary


def register_views(transactions: DataFrame, users: DataFrame) -> list[str]:
    """Register the sources, models and hourly summary as temp views and return their names.

    The views are not materialized: each query computes what it needs from the sources.
    """
    relations = with_models({"raw_transactions": transactions, "raw_users": users})
    views = {
        "transactions": transactions,
        "users": users,
        **{name: relations[name] for name in MODELS},
        "v_transaction_summary": hourly_category_summary(transactions),
    }
    for name, df in views.items():
        register_temp_view(df, name)
    return list(views)
