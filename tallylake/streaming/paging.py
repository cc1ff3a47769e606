"""Keyset pagination over the source, for publishers that poll or backfill.

Many payments can share a timestamp, so a cursor holds both a timestamp and an ID. A timestamp-only
cursor would skip the remaining tied rows whenever a page boundary fell between them.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.calendar import timestamp
from tallylake.operators.ordering import number_rows
from tallylake.operators.skew import KeyDistribution
from tallylake.streaming.payload import build_payload_rows

PAGE_SIZE = 500


class Cursor(NamedTuple):
    """The sort key of the last payment read."""

    created_at: datetime
    transaction_id: str


def high_watermark(transactions: DataFrame) -> DataFrame:
    """Return one row with the latest payment timestamp, or `datetime.min` if there is none."""
    max_created_at = F.coalesce(F.max("created_at"), timestamp(datetime.min))
    return transactions.agg(max_created_at.alias("last_ts"))


def next_page(
    transactions: DataFrame,
    users: DataFrame,
    cursor: Cursor,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page of numbered payload rows after `cursor`. The last row is the next cursor."""
    cursor_ts = timestamp(cursor.created_at)
    remaining = transactions.where(F.col("created_at") >= cursor_ts).where(
        (F.col("created_at") > cursor_ts)
        | (F.col("transaction_id") > cursor.transaction_id)
    )
    payments = build_payload_rows(
        remaining.distinct(), users, load=KeyDistribution.of(remaining, "user_id")
    )
    page = payments.orderBy(*Cursor._fields).limit(page_size)
    return page.select(
        F.row_number().over(Window.orderBy(*Cursor._fields)).alias("row_no"), "*"
    )


def backfill_pages(
    transactions: DataFrame, users: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all publishable payments, returning one row per page with the next page's cursor."""
    cursor_keys = (
        transactions.join(users, "user_id", "left_semi")
        .select(*Cursor._fields)
        .distinct()
    )
    numbered, _ = number_rows(cursor_keys, Cursor._fields, "row_no")
    page_no = F.call_function("div", F.col("row_no") - 1, F.lit(page_size)) + 1
    end_cursor = F.max(F.struct(*Cursor._fields))
    return numbered.groupBy(page_no.alias("page_no")).agg(
        F.count("*").cast("int").alias("row_count"),
        F.min("created_at").alias("first_created_at"),
        end_cursor["created_at"].alias("last_created_at"),
        end_cursor["transaction_id"].alias("last_transaction_id"),
    )
