"""Explicit schemas for the source tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# Minimum and maximum user age allowed by the source.
AGE_RANGE = (18, 90)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = build_schema(
    transaction_id=StringType(),
    user_id=StringType(),
    amount=MONEY,
    currency=StringType(),
    category=StringType(),
    merchant=StringType(),
    status=StringType(),
    is_fraud=BooleanType(),
    created_at=TimestampNTZType(),
)

USERS = build_schema(
    user_id=StringType(),
    username=StringType(),
    email=StringType(),
    country=StringType(),
    age=IntegerType(),
    created_at=TimestampNTZType(),
)

MESSAGES = build_schema(
    topic_partition=LongType(),
    topic_offset=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    published_at=TimestampNTZType(),
)

FX_RATES = build_schema(
    rate_date=DateType(), currency=StringType(), usd_rate=DecimalType(12, 6)
)

_RUN_DATE = StructField("run_date", DateType())

SOURCE_SCHEMAS = {
    "raw_transactions": TRANSACTIONS,
    "raw_users": USERS,
    "topic_messages": MESSAGES,
    "transaction_deltas": StructType([*TRANSACTIONS, _RUN_DATE]),
    "user_snapshots": StructType([*USERS, _RUN_DATE]),
    "fx_rates": FX_RATES,
    "delayed_commits": build_schema(
        transaction_id=StringType(), committed_at=TimestampNTZType()
    ),
    "consumer_commits": build_schema(
        topic_partition=LongType(),
        topic_offset=LongType(),
        committed_at=TimestampNTZType(),
    ),
}


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Validate a source schema; raise `SchemaMismatchError` listing missing or mistyped columns."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SOURCE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
