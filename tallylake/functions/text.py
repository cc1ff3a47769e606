"""Normalization of code columns, which arrive from the source in mixed case and with padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses the payment service is expected to write.
VALID_STATUSES = ("completed", "failed", "pending")

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def normalize_codes() -> dict[str, Column]:
    """Return expressions that trim category, currency and status and normalize their case.

    An empty category is treated as missing and becomes null.
    """
    category = F.trim("category")
    return {
        "category": F.when(category != "", F.lower(category)),
        "currency": F.upper(F.trim("currency")),
        "status": F.lower(F.trim("status")),
    }


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a safe folder name on any file system, otherwise its SHA-1 hash."""
    return F.when(text.rlike(r"\A[\p{Print}\t]{1,64}\z"), text).otherwise(F.sha1(text))


def pack_id(column: str) -> Column:
    """Encode a string id as a collision-free binary key for comparing ids across a shuffle.

    A lowercase UUID takes 16 bytes instead of 36. Any other id is padded to more than 16 bytes.
    """
    raw_id = F.col(column)
    uuid_bytes = F.unhex(F.replace(raw_id, F.lit("-")))
    padded_bytes = F.concat(raw_id.cast("binary"), F.lit(bytes(17)))
    return F.when(raw_id.rlike(_UUID_PATTERN), uuid_bytes).otherwise(padded_bytes)
