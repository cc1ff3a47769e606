"""Silver layer: valid payments, deduplicated, cleaned, enriched and partitioned by category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.calendar import is_weekend
from tallylake.functions.money import amount_bucket, rounded_mean, total
from tallylake.functions.text import safe_folder_name
from tallylake.operators.skew import SALT_COLUMN, KeyDistribution
from tallylake.plans.bronze import Bronze
from tallylake.plans.payments import USER_DETAILS, with_cleaned_codes, with_user_details
from tallylake.schemas import TRANSACTIONS
from tallylake.sources.extracts import Source
from tallylake.sources.open_tables import OpenTable
from tallylake.sources.tables import Table


def category_partitioning() -> dict[str, Column]:
    """Return the partition spec for Silver.

    Every task writes to every category, so no single category becomes a bottleneck.
    """
    return {"category_folder": safe_folder_name(F.col("category"))}


def silver_table(spark: SparkSession, location: str) -> OpenTable:
    """Return the full-refresh Silver table, stored as plain Parquet partitioned by category."""
    return OpenTable(spark, location, category_partitioning())


def enrich_payments(
    payments: DataFrame,
    users: DataFrame,
    *extra_columns: str,
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Transform already deduplicated payments into Silver rows, dropping non-positive amounts.

    If `payments` is salted, pass the key distribution that was used to salt it as `load`.
    """
    input_columns = [
        *TRANSACTIONS.names,
        *extra_columns,
        *([SALT_COLUMN] if load else []),
    ]
    valid_payments = payments.where(F.col("amount") > 0).select(*input_columns)
    return with_user_details(with_cleaned_codes(valid_payments), users, load).select(
        *TRANSACTIONS.names,
        *USER_DETAILS,
        F.hour("created_at").alias("hour_of_day"),
        F.dayofweek("created_at").alias("day_of_week"),
        is_weekend("created_at").alias("is_weekend"),
        amount_bucket().alias("amount_bucket"),
        *extra_columns,
        F.current_timestamp().alias("processed_at"),
    )


def silver_rows(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build Silver rows from an extract that may contain duplicate payments.

    Duplicates share `user_id` and `transaction_id`, so deduplication and the user join can use the
    same shuffle.
    """
    distribution = KeyDistribution.of(transactions, "user_id")
    partitioned = distribution.partition(
        distribution.deal(transactions, "transaction_id"), SALT_COLUMN
    )
    return enrich_payments(partitioned.distinct(), users, load=distribution)


def build_silver(bronze: Bronze, silver: OpenTable, run_date: date) -> int:
    """Overwrite Silver from one Bronze snapshot and return the number of rows written."""
    snapshot = bronze.snapshot(run_date)
    return silver.replace(
        silver_rows(snapshot["raw_transactions"], snapshot["raw_users"])
    )


def extract_and_transform(
    source: Source, bronze: Bronze, silver: OpenTable, run_date: date
) -> dict[str, int]:
    """Ingest the source into Bronze, build Silver, and return the row count written per table."""
    row_counts = bronze.land_snapshot(source, run_date)
    return row_counts | {"silver_transactions": build_silver(bronze, silver, run_date)}


def read_category(silver: OpenTable | Table, category: str) -> DataFrame:
    """Read the rows for one normalized category, scanning only its partition."""
    partition_filter = F.col("category_folder") == safe_folder_name(F.lit(category))
    return silver.read(partition_filter & (F.col("category") == category))


def bucket_report(silver: DataFrame) -> DataFrame:
    """Compute payment count, average amount and fraud count per category and amount bucket."""
    return (
        silver.groupBy("category", "amount_bucket")
        .agg(
            F.count("*").alias("count"),
            rounded_mean(total(), F.count("*")).alias("avg_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .orderBy("category", "amount_bucket")
    )


def control_totals(silver: DataFrame) -> DataFrame:
    """Compute row count and total amount per category, for reconciling two versions of Silver."""
    return silver.groupBy("category").agg(
        F.count("*").alias("row_count"), total().alias("total_amount")
    )
