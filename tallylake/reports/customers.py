"""Customer reports on cleaned payments, pre-aggregated per user before joining to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import month_of
from tallylake.functions.money import percentage, total, total_or_zero
from tallylake.operators.joins import join_groups
from tallylake.plans.payments import clean_payments
from tallylake.schemas import AGE_RANGE


def cohort_retention(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention and spending per monthly sign-up cohort and months since sign-up."""
    cohorts = users.select("user_id", month_of("created_at").alias("cohort_month"))
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    activity = (
        _monthly_spending(transactions)
        .join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_users"),
            total("total_spent").alias("total_spent"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        percentage(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"),
        "total_spent",
    )


def top_spenders_by_country(
    transactions: DataFrame, users: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` spenders per month and country, with their share of its spending."""
    group_cols = ["month", "country"]
    spending = _monthly_spending(transactions).join(
        users.select("user_id", "username", "country"), "user_id"
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_spent"), "user_id"
    )
    rank = F.row_number().over(rank_window)
    # Spark also applies this limit before the shuffle, so even a large country shuffles few rows.
    top_spenders = spending.withColumn("place", rank).where(F.col("place") <= count)
    totals = spending.groupBy(*group_cols).agg(
        total("total_spent").cast("double").alias("all_spent")
    )
    return join_groups(top_spenders, totals, group_cols).select(
        *group_cols,
        "place",
        "user_id",
        "username",
        "tx_count",
        "total_spent",
        (F.col("total_spent") / F.col("all_spent")).alias("spend_share"),
    )


def country_age_summary(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate users, spending and fraud by country and age decade, including non-paying users."""
    user_totals = (
        clean_payments(transactions, "user_id", "amount", "is_fraud")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"),
            total().alias("spent"),
            F.max("is_fraud").alias("has_fraud"),
        )
    )
    age = F.col("age")
    age_decade = F.when(age.between(*AGE_RANGE), age - age % 10)
    return (
        users.join(user_totals, "user_id", "left")
        .groupBy("country", age_decade.alias("age_decade"))
        .agg(
            F.count("*").alias("user_count"),
            F.count("payments").alias("paying_users"),
            F.count_if("has_fraud").alias("fraud_users"),
            F.zeroifnull(F.sum("payments")).alias("tx_count"),
            total_or_zero("spent").alias("total_spent"),
        )
    )


def _monthly_spending(transactions: DataFrame) -> DataFrame:
    return (
        clean_payments(transactions, "user_id", "amount", "created_at")
        .groupBy("user_id", month_of("created_at").alias("month"))
        .agg(F.count("*").alias("tx_count"), total().alias("total_spent"))
    )
