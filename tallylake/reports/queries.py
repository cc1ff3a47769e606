"""Reports exposed as named queries over a directory of extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.defaults import RUN_TIME
from tallylake.plans.gold import register_temp_view
from tallylake.reports import (
    customers,
    merchant_names,
    merchants,
    overview,
    sketches,
    trends,
)
from tallylake.sources.extracts import read_table, read_transactions, read_users
from tallylake.sources.tables import Table
from tallylake.sources.workspace import new_temp_location


def tx_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments in the source."""
    return overview.transaction_count(read_transactions(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, total and mean amount per category in the source."""
    return overview.category_stats(read_transactions(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest payments by known users, with their usernames."""
    users = read_users(spark, data_dir)
    return overview.recent_transactions(read_transactions(spark, data_dir), users)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by total spending."""
    return overview.top_spenders(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and amounts of fraud-flagged and unflagged payments."""
    return overview.fraud_stats(read_transactions(spark, data_dir))


def hourly_activity_24h(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Compute count and volume per hour over the last 24 hours."""
    return overview.hourly_activity(read_transactions(spark, data_dir), now)


def hourly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly category totals, latest and busiest first, and register them as a temp view."""
    summary = overview.hourly_category_summary(read_transactions(spark, data_dir))
    return register_temp_view(
        summary.orderBy(F.desc("hour"), F.desc("tx_count")), "hourly_category_summary"
    )


def silver_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per category, with subtotals per month and currency."""
    return trends.monthly_rollup(read_transactions(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per category with 7-day totals and week-over-week ratios."""
    return trends.daily_trend(read_transactions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active payers, and first-time payers, per day."""
    return trends.rolling_active_users(read_transactions(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment volume, peak and fraud rate per weekday and hour."""
    return trends.weekday_hour_profile(read_transactions(spark, data_dir))


def usd_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per currency, converted to USD at each day's exchange rate."""
    rates = read_table(spark, data_dir, "fx_rates")
    return trends.usd_daily_volume(read_transactions(spark, data_dir), rates)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spending for each sign-up cohort."""
    users = read_users(spark, data_dir)
    return customers.cohort_retention(read_transactions(spark, data_dir), users)


def top_spenders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spenders per country and month."""
    users = read_users(spark, data_dir)
    return customers.top_spenders_by_country(read_transactions(spark, data_dir), users)


def country_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, spending and fraud by country and age group."""
    users = read_users(spark, data_dir)
    return customers.country_age_summary(read_transactions(spark, data_dir), users)


def merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant mart: volume, user counts, median amount, fraud and failure rates."""
    return merchants.merchant_metrics(read_transactions(spark, data_dir))


def merchant_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant spelling to its canonical name."""
    return merchant_names.match_merchant_names(read_transactions(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers per category and day, week or month from stored daily sketches."""
    sketch_table = Table(spark, new_temp_location(spark, "user-sketches"))
    sketch_table.replace(
        sketches.daily_user_sketches(read_transactions(spark, data_dir))
    )
    return sketches.unique_users_by_period(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per category and currency."""
    return sketches.amount_quantiles(read_transactions(spark, data_dir))


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 1% of a month's payments."""
    return sketches.heavy_hitter_merchants(read_transactions(spark, data_dir))
