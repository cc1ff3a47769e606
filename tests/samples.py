"""Test data factories. All names, addresses and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.schemas import SOURCE_SCHEMAS

NOON = datetime(2025, 3, 31, 12)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def payment(transaction_id: str, amount: str | None = "10.00", **changes) -> dict:
    return {
        "transaction_id": transaction_id,
        "user_id": "u1",
        "amount": None if amount is None else Decimal(amount),
        "currency": "USD",
        "category": "fuel",
        "merchant": "Corner Shop",
        "status": "completed",
        "is_fraud": False,
        "created_at": NOON,
    } | changes


def make_user(user_id: str = "u1", **changes) -> dict:
    return {
        "user_id": user_id,
        "username": f"name-{user_id}",
        "email": f"{user_id}@example.test",
        "country": "Veldany",
        "age": 30,
        "created_at": datetime(2024, 1, 15),
    } | changes


def make_message(offset: int, value: dict | str | None, **changes) -> dict:
    """Build a topic message from raw text or a payload, published one second after the payment."""
    created_at = value.get("created_at") if isinstance(value, dict) else None
    published_at = (
        created_at if isinstance(created_at, datetime) else NOON
    ) + timedelta(seconds=1)
    return {
        "topic_partition": 0,
        "topic_offset": offset,
        "msg_key": None,
        "msg_value": (
            json.dumps(value, default=_to_json_value)
            if isinstance(value, dict)
            else value
        ),
        "published_at": published_at,
    } | changes


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_source_df(spark, "raw_transactions", rows)


def make_users_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_source_df(spark, "raw_users", rows)


def make_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_source_df(spark, "topic_messages", rows)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet part file to a table in the extracts directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in SOURCE_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many ties, boundary values, nulls, duplicates and dirty text."""
    rng = random.Random(seed)
    payments = [_make_edge_case_payment(rng, f"t{i:03}") for i in range(700)]
    users = [_make_edge_case_user(rng, f"u{i}") for i in range(1, 13)]
    deltas = [
        _make_edge_case_payment(rng, f"t{i:03}") | {"run_date": date(2025, 4, day)}
        for day in (2, 3, 5)
        for i in rng.sample(range(660, 720), 30)
    ]
    snapshots = [
        rng.choice([user, user, _make_edge_case_user(rng, user["user_id"])])
        | {"run_date": day}
        for day in (
            date(2025, 2, 14),
            date(2025, 2, 17),
            date(2025, 3, 1),
            date(2025, 3, 31),
        )
        for user in users
        if rng.random() < 0.8
    ]
    rates = [
        {"rate_date": day, "currency": currency, "usd_rate": rate and Decimal(rate)}
        for day, currency, rate in [
            (date(2025, 2, 28), "EUR", "1.005000"),
            (date(2025, 3, 9), "EUR", None),
            (date(2025, 3, 18), "EUR", "0.500000"),
            (date(2025, 3, 1), "USD", "2.000000"),
            (date(2025, 3, 1), "gbp", "3.000000"),
        ]
    ]
    tables = {
        "raw_transactions": payments + rng.choices(payments, k=80),
        "raw_users": users[:10],
        "transaction_deltas": deltas + rng.choices(deltas, k=10),
        "user_snapshots": snapshots + rng.choices(snapshots, k=5),
        "topic_messages": _make_edge_case_messages(rng, payments),
        "fx_rates": rates,
    }
    commit_delays = [timedelta(minutes=m) for m in (0, 1, 6, 10, 11, 180, 21 * 24 * 60)]
    for message in tables["topic_messages"]:
        message["msg_key"] = _biased_choice(
            rng, rng.choice(payments[:40])["transaction_id"], [None, "t?"], 0.9
        )
    tables["delayed_commits"] = [
        row | {"committed_at": row["created_at"] + rng.choice(commit_delays)}
        for row in payments[::3]
    ]
    tables["consumer_commits"] = [
        message | {"committed_at": message["published_at"] + rng.choice(commit_delays)}
        for message in rng.choices(tables["topic_messages"], k=60)
    ]
    return tables


# Job cutoffs, a month boundary, and a time in New York's daylight saving gap.
_BASE_TIMESTAMPS = [
    datetime(2025, 2, 14, 3),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 18),
    datetime(2025, 3, 31, 6),
]
_TIME_OFFSETS = [
    timedelta(minutes=m) for m in (0, 0, 0, 1, 10, -10, 30, -60, 60, 24 * 60, -25 * 60)
]
_AMOUNTS = [
    "0.01",
    "0.02",
    "9.99",
    "49.99",
    "50.00",
    "200.00",
    "1000.00",
    "0.00",
    "-0.05",
    None,
]
_CATEGORIES = [
    "Fuel ",
    "fuel\t",
    " Home/Garden",
    "",
    "  ",
    None,
    "ö=%?*",
    "007",
    "long " * 80,
]
_STATUSES = ["failed", "failed", " FAILED", "Completed ", "refunded"]
_MERCHANTS = [
    'Say "Hi", \\ Ltd.',
    "Лавка 商店 🛒",
    "Corner Shop ",
    "x" * 2000,
    "",
    None,
]


def _biased_choice(
    rng: random.Random, default: object, others: list, p_default: float = 0.6
) -> object:
    return default if rng.random() < p_default else rng.choice(others)


def _make_edge_case_payment(rng: random.Random, transaction_id: str) -> dict:
    jitter = _biased_choice(rng, 0, [-1, 1, 250_000]) * MICROSECOND
    return payment(
        transaction_id,
        _biased_choice(rng, "10.00", _AMOUNTS),
        user_id=_biased_choice(
            rng, "u1", [f"u{i}" for i in (2, 3, 4, 5, 6, 11, 12, 13)], 0.5
        ),
        currency=_biased_choice(rng, "USD", [" usd", "EUR", "Gbp", ""]),
        category=_biased_choice(rng, "fuel", _CATEGORIES),
        merchant=_biased_choice(rng, "Corner Shop", _MERCHANTS),
        status=_biased_choice(rng, "completed", _STATUSES),
        is_fraud=rng.random() < 0.1,
        created_at=rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS) + jitter,
    )


def _make_edge_case_user(rng: random.Random, user_id: str) -> dict:
    return make_user(
        user_id,
        username=_biased_choice(rng, f"name-{user_id}", ["twin", "twin", "ж" * 51, ""]),
        email=_biased_choice(
            rng, f"{user_id}@example.test", [None, " shared@example.test"]
        ),
        country=_biased_choice(rng, "Veldany", [None, "Ærøland"]),
        age=rng.choice([None, 0, 17, 18, 30, 39, 90, 91]),
        created_at=rng.choice([datetime(2024, 12, 31, 23, 59), datetime(2025, 3, 1)]),
    )


def _make_edge_case_messages(rng: random.Random, payments: list[dict]) -> list[dict]:
    delays = [2 * HOUR, 2 * HOUR + MICROSECOND, timedelta(days=9), -HOUR]
    mutations = [
        {"amount": "12.505"},
        {"amount": "12,50"},
        {"amount": 10**10},
        {"amount": True},
        {"is_fraud": "true"},
        {"is_fraud": None},
        {"user_id": None},
        {"user_id": "u2", "category": "media"},
        {"created_at": "2025-02-30 10:00:00"},
        {"created_at": "2025-03-09T10:00:00"},
        {"device": {"category": "phone", "amount": 1}, "tags": []},
    ]
    messages = []
    for offset, row in enumerate(rng.choices(payments, k=600) + [payment("unknown")]):
        payload = (
            row
            | {"username": "sender", "country": None}
            | _biased_choice(rng, {}, mutations, 0.8)
        )
        payload.pop(_biased_choice(rng, None, list(payload), 0.9), None)
        text = json.dumps(payload, default=_to_json_value)
        value = _biased_choice(
            rng, text, [None, "", "ping", text[:-1], f"[{text}]", f"{text} x"], 0.95
        )
        published_at = row["created_at"] + _biased_choice(
            rng, timedelta(seconds=1), delays, 0.7
        )
        messages.append(
            make_message(
                offset,
                value,
                topic_partition=rng.randrange(3),
                published_at=published_at,
            )
        )
    return messages


def _to_json_value(value: Decimal | datetime) -> float | str:
    return float(value) if isinstance(value, Decimal) else str(value)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name]))
