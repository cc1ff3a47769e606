"""Batch computation of the consumer's running totals at fixed message intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import total
from tallylake.operators.joins import union_by_name
from tallylake.operators.ordering import number_rows, running_totals
from tallylake.schemas import MONEY_TOTAL
from tallylake.sources.workspace import materialize
from tallylake.streaming.payload import DELIVERY_ORDER


def periodic_summaries(
    events: DataFrame, interval: int = 50, block_size: int = 4096
) -> DataFrame:
    """Return running totals per category after every `interval` messages, ranked by count.

    Totals are accumulated in blocks of `block_size` summaries. Each category gets a placeholder row
    at the start of every block after its first, so blocks can forward-fill gaps independently.
    """
    # Materialize first, since sorting samples its input and would decode each message twice.
    projected = materialize(
        events.select(*DELIVERY_ORDER, "category", "amount", "is_fraud")
    )
    numbered, message_count = number_rows(projected, DELIVERY_ORDER, "message_no")
    last_summary_no = message_count // interval

    summary_no = F.call_function("div", F.col("message_no") - 1, F.lit(interval)) + 1
    messages = numbered.withColumn("summary_no", summary_no).where(
        summary_no <= last_summary_no
    )
    next_block_start = (
        F.call_function("div", F.col("summary_no"), F.lit(block_size)) + 1
    ) * block_size
    block_starts = (
        messages.groupBy("category")
        .agg(F.min("summary_no").alias("summary_no"))
        .where(next_block_start <= last_summary_no)
        .withColumn(
            "summary_no",
            F.explode(
                F.sequence(next_block_start, F.lit(last_summary_no), F.lit(block_size))
            ),
        )
    )
    partial_aggregates = (
        union_by_name([messages, block_starts])
        .groupBy("category", "summary_no")
        .agg(
            F.count("message_no").alias("count"),
            total().alias("amount"),
            F.count_if("is_fraud").alias("fraud"),
            (-F.min("message_no")).alias("seniority"),
        )
    )
    cumulative = running_totals(
        partial_aggregates,
        ["category"],
        "summary_no",
        block_size,
        ["count", "amount", "fraud"],
        ["seniority"],
    )

    next_summary_no = F.lead("summary_no").over(
        Window.partitionBy("block").orderBy("summary_no")
    )
    fill_end = (
        F.least(next_summary_no, next_block_start, F.lit(last_summary_no + 1)) - 1
    )
    summary_window = Window.partitionBy("summary_no")
    rank_window = summary_window.orderBy(
        F.desc("running_count"), F.desc("running_seniority")
    )
    return (
        cumulative.withColumn("holds_until", fill_end)
        .withColumn("summary_no", F.explode(F.sequence("summary_no", "holds_until")))
        .select(
            (F.col("summary_no") * interval).alias("message_no"),
            "category",
            F.row_number().over(rank_window).alias("place"),
            F.col("running_count").alias("tx_count"),
            F.col("running_amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.col("running_fraud").alias("fraud_count"),
            F.sum("running_fraud").over(summary_window).alias("all_fraud"),
        )
    )
