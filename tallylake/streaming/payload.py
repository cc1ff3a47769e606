"""JSON serialization and deserialization of payment message payloads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.json import with_json_object
from tallylake.functions.values import evaluate_once
from tallylake.operators.skew import KeyDistribution
from tallylake.schemas import MESSAGES, MONEY

# Fields included in the payload. A user's email and age are never published.
PAYLOAD_FIELDS = (
    "transaction_id",
    "user_id",
    "username",
    "country",
    "amount",
    "currency",
    "category",
    "merchant",
    "status",
    "is_fraud",
    "created_at",
)

# Sort key that defines delivery order across all topic partitions.
DELIVERY_ORDER = ("published_at", "topic_partition", "topic_offset")

# An event is a valid message: its topic metadata plus its payload.
EVENT_COLUMNS = (*DELIVERY_ORDER, *PAYLOAD_FIELDS)

# A message is late if it is published more than this long after its payment timestamp.
MAX_DELAY = timedelta(hours=2)

# Parsed as variants to distinguish a missing field from a null one, and true from "true".
_TYPED_FIELDS = ("amount", "category", "is_fraud")

_QUOTED_NUMBER_PATTERN = r'\A"([+-]?(?:\d+(?:\.\d*)?|\.\d+))"\z'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


def build_payload_rows(
    transactions: DataFrame,
    users: DataFrame,
    *extra_columns: str,
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Join payments to known users and return the typed payload fields.

    Hot user keys are salted across join tasks to mitigate skew. The key distribution is computed
    from `transactions` unless it is provided as `load`.
    """
    user_details = users.select("user_id", "username", "country")
    load = load or KeyDistribution.of(transactions, "user_id")
    enriched = load.join(load.deal(transactions, "transaction_id"), user_details)
    return enriched.select(*PAYLOAD_FIELDS, *extra_columns)


def encode_payload() -> Column:
    """Serialize a row from `build_payload_rows` to JSON, preserving amount precision and nulls."""
    fields = {name: F.col(name) for name in PAYLOAD_FIELDS}
    fields["created_at"] = F.col("created_at").cast("string").alias("created_at")
    return F.to_json(F.struct(*fields.values()), {"ignoreNullFields": "false"})


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message into typed payload fields and a `reject_reason`; never raises.

    A message is rejected as 'malformed' unless it is a single JSON object, and as 'bad_amount' if
    its amount is present but not a valid number. Rejected messages have null payload fields. In
    accepted messages, a missing amount defaults to 0, a missing category defaults to 'unknown', and
    only JSON true counts as fraud. The raw key and value are kept only for rejected messages.
    """
    schema = ",".join(
        f"{name}:{'variant' if name in _TYPED_FIELDS else 'string'}"
        for name in PAYLOAD_FIELDS
    )
    parsed = with_json_object(
        messages, "msg_value", f"struct<{schema}>", "payload", PAYLOAD_FIELDS[0]
    )
    payload = F.col("payload")
    reject_reason = F.when(payload.isNull(), "malformed").when(
        F.isnull("amount"), "bad_amount"
    )

    category = payload["category"]
    created_at = payload["created_at"]
    fields = {name: payload[name] for name in PAYLOAD_FIELDS} | {
        "amount": F.col("amount"),
        "category": F.when(category.isNull(), "unknown").otherwise(
            category.cast("string")
        ),
        "is_fraud": F.to_json(payload["is_fraud"]).eqNullSafe("true"),
        "created_at": F.when(
            created_at.rlike(_TIMESTAMP_PATTERN), created_at.try_cast("timestamp_ntz")
        ),
    }
    is_valid = is_accepted()
    return (
        parsed.withColumn("amount", evaluate_once(_parse_amount(payload["amount"])))
        .withColumn("reject_reason", reject_reason)
        .select(
            *DELIVERY_ORDER,
            *(
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("msg_key", "msg_value")
            ),
            "reject_reason",
            *(F.when(is_valid, value).alias(name) for name, value in fields.items()),
        )
    )


def is_accepted() -> Column:
    """Return whether a decoded message passed validation."""
    return F.col("reject_reason").isNull()


def is_on_time() -> Column:
    """Return whether an event has a `created_at` and was published at most `MAX_DELAY` after it."""
    return F.coalesce(
        F.col("published_at") <= F.col("created_at") + F.lit(MAX_DELAY), F.lit(False)
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages as events."""
    return decoded.where(is_accepted()).select(*EVENT_COLUMNS)


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw content and reject reason."""
    return decoded.where(~is_accepted()).select(*MESSAGES.names, "reject_reason")


def accepted_events(messages: DataFrame) -> DataFrame:
    """Decode raw messages and return the valid ones as events."""
    return accepted(decode(messages))


def _parse_amount(value: Column) -> Column:
    """Parse an amount, rounded to cents: 0 if missing, null if non-numeric or out of range."""
    unquoted = F.regexp_replace(F.to_json(value), _QUOTED_NUMBER_PATTERN, "$1")
    # An object with duplicate keys is not a valid variant, but must not count as a missing amount.
    raw_amount = F.get_json_object("msg_value", "$.amount")
    return F.coalesce(unquoted, raw_amount, F.lit("0")).try_cast(MONEY)
