"""Reconciliation of the source against downstream datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import day_of
from tallylake.functions.money import total_or_zero
from tallylake.operators.joins import union_by_name
from tallylake.plans.payments import with_known_user_flag

_COMPARED_COLUMNS = ("amount", "status", "is_fraud")


def reconcile_layers(
    transactions: DataFrame, staging: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return daily row counts and amounts per layer, plus the filtered and duplicate rows.

    Each metric is computed independently, so a missing or extra row in any layer violates either
    source = filtered + staging, or staging = duplicates + Silver.
    """
    one = F.lit(1)
    is_positive = F.coalesce(F.col("amount") > 0, F.lit(False))
    source_counts = transactions.groupBy(
        "transaction_id", "created_at", "amount"
    ).count()
    duplicate_count = F.when(is_positive, F.col("count") - 1)
    layer_metrics = union_by_name(
        [
            source_counts.select(
                "created_at",
                F.col("count").alias("source_rows"),
                F.when(~is_positive, F.col("count")).alias("filtered_rows"),
                duplicate_count.alias("repeated_rows"),
                (duplicate_count * F.col("amount")).alias("repeated_amount"),
            ),
            staging.select(
                "created_at",
                one.alias("staging_rows"),
                F.col("amount").alias("staging_amount"),
            ),
            silver.select(
                "created_at",
                one.alias("silver_rows"),
                F.col("amount").alias("silver_amount"),
            ),
        ]
    )
    count_cols = (
        "source_rows",
        "filtered_rows",
        "staging_rows",
        "repeated_rows",
        "silver_rows",
    )
    amount_cols = ("staging_amount", "repeated_amount", "silver_amount")
    return layer_metrics.groupBy(day_of("created_at").alias("created_date")).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
        *(total_or_zero(name).alias(name) for name in amount_cols),
    )


def filter_unreconciled_days(daily_report: DataFrame) -> DataFrame:
    """Filter `reconcile_layers` output to the days whose row counts or amounts do not reconcile."""
    return daily_report.where(
        (F.col("source_rows") != F.col("filtered_rows") + F.col("staging_rows"))
        | (F.col("staging_rows") != F.col("repeated_rows") + F.col("silver_rows"))
        | (F.col("staging_amount") != F.col("repeated_amount") + F.col("silver_amount"))
    )


def reconcile_topic(
    transactions: DataFrame, users: DataFrame, events: DataFrame, retained_since: date
) -> DataFrame:
    """Find payments that are missing from the topic or the source, or differ between the two.

    `events` holds one decoded message per payment. A message is expected only if the payment's user
    is known and its date is within the topic's retention period.
    """
    # Deduplication leaves this partitioned by ID, like `events`, so the join needs no new shuffle.
    source = transactions.dropDuplicates(["transaction_id"])
    joined = source.select(
        "transaction_id",
        "user_id",
        "created_at",
        F.struct(*_COMPARED_COLUMNS).alias("source"),
    ).join(
        events.select("transaction_id", F.struct(*_COMPARED_COLUMNS).alias("message")),
        "transaction_id",
        "full",
    )
    is_retained = day_of("created_at") >= retained_since
    finding = (
        F.when(F.col("source").isNull(), "not_in_source")
        .when(F.col("message").isNull() & is_retained, "not_published")
        .when(F.col("source") != F.col("message"), "differs")
    )
    findings = joined.withColumn("finding", finding).where(F.col("finding").isNotNull())
    value_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _COMPARED_COLUMNS
        for side in ("source", "message")
    ]
    return (
        with_known_user_flag(findings, users)
        .where(F.col("known_user") | (F.col("finding") != "not_published"))
        .select("transaction_id", "finding", *value_cols)
    )
