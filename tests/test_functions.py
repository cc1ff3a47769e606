"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import statistics
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.functions import calendar, money, text
from tallylake.functions.moments import Moments
from tests.samples import payment, create_df, make_transactions_df


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_amount_bucket_lower_bounds_are_inclusive(spark):
    expected = {
        "9.99": "micro",
        "10.00": "small",
        "49.99": "small",
        "50.00": "medium",
        "199.99": "medium",
        "200.00": "large",
        "999.99": "large",
        "1000.00": "whale",
    }
    df = make_transactions_df(spark, *(payment(amount, amount) for amount in expected))
    assert (
        dict(df.select("transaction_id", money.amount_bucket()).collect()) == expected
    )


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    pairs = [
        (1, 3),
        (2, 3),
        (1, 800),
        (1, 20_001),
        (0, 5),
        (7, 7),
        (10**13, 3 * 10**13),
        (0, 0),
    ]
    df = create_df(spark, "part long, whole long", pairs)
    result_df = df.select("*", money.percentage(F.col("part"), F.col("whole")))
    for part, whole, percent in result_df.collect():
        assert percent == (
            round_to_cents(Decimal(100 * part) / whole) if whole else None
        )


def test_rounded_mean_avoids_double_rounding(spark):
    just_under_half_a_cent = (Decimal("49999.99"), 10_000_000)
    cases = [just_under_half_a_cent, (Decimal("0.03"), 2), (Decimal("-0.03"), 2)]
    df = create_df(spark, "total decimal(22,2), count long", cases)
    result_df = df.select("*", money.rounded_mean(F.col("total"), F.col("count")))
    for total, count, mean in result_df.collect():
        assert mean == round_to_cents(total / count)


def test_moments_are_exact_for_large_and_equal_amounts(spark):
    groups = {
        "ordinary": ["1.10", "2.25", "70.00"],
        "huge and close": ["9999999999.97", "9999999999.98", "9999999999.99"],
        "equal": ["0.10"] * 7,
        "single": ["5.00"],
    }
    rows = [
        payment("t", amount, user_id=name) for name in groups for amount in groups[name]
    ]
    moments = Moments.of("amount")
    result_df = (
        make_transactions_df(spark, *rows)
        .groupBy("user_id")
        .agg(moments.rounded_mean, moments.stddev, moments.rounded_stddev)
    )
    for name, mean, stddev, rounded_stddev in result_df.collect():
        amounts = [Decimal(amount) for amount in groups[name]]
        assert mean == round_to_cents(statistics.mean(amounts))
        if len(amounts) == 1:
            assert stddev is None and rounded_stddev is None
        else:
            assert stddev == pytest.approx(
                float(statistics.stdev(amounts)), rel=1e-12, abs=0
            )
            assert rounded_stddev == round_to_cents(statistics.stdev(amounts))


def test_calendar_fields_ignore_session_time_zone(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    result_df = create_df(
        spark, "at timestamp_ntz", [(ts,) for ts in timestamps]
    ).select(
        "at",
        calendar.truncate_to_hour("at"),
        calendar.epoch_micros("at"),
        calendar.is_weekend("at"),
    )
    for ts, hour, micros, is_weekend in result_df.collect():
        assert ts in timestamps
        assert hour == ts.replace(minute=0, second=0, microsecond=0)
        assert micros == (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert is_weekend == (ts.weekday() >= 5)


def test_normalize_codes_trims_spaces_but_not_tabs(spark):
    expected = {
        " Home/Garden ": "home/garden",
        "Fuel\t": "fuel\t",
        "  ": None,
        "": None,
    }
    df = make_transactions_df(
        spark, *(payment("t", category=category) for category in expected)
    )
    assert (
        dict(df.select("category", text.normalize_codes()["category"]).collect())
        == expected
    )


def test_only_unsafe_folder_names_are_hashed(spark):
    names = ["gift cards", "home/garden", "x" * 300, "ö", "two\nlines"]
    df = create_df(spark, "name string", [(name,) for name in names])
    folders = dict(df.select("name", text.safe_folder_name(F.col("name"))).collect())
    assert [folders[name] == name for name in names] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert len(set(folders.values())) == len(names)
