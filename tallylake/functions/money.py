"""Exact arithmetic on monetary amounts. Rounds to two decimal places, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.schemas import MONEY, MONEY_TOTAL

# Payment size buckets, and the exclusive upper bound of each bucket except the last.
AMOUNT_BUCKETS = ("micro", "small", "medium", "large", "whale")
_BUCKET_LIMITS = (10, 50, 200, 1000)

# Block size for running totals ordered by amount: twelve digits give at most a million blocks of a
# million values each.
CENTS_PER_BLOCK = 1_000_000


def amount_bucket(amount: str = "amount") -> Column:
    """Return the size bucket for an amount."""
    cases = [
        F.when(F.col(amount) < limit, name)
        for name, limit in zip(AMOUNT_BUCKETS, _BUCKET_LIMITS)
    ]
    return F.coalesce(*cases, F.lit(AMOUNT_BUCKETS[-1]))


def cents(amount: str = "amount") -> Column:
    """Convert an amount to integer cents."""
    return (F.col(amount) * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal."""
    return hundredths.cast("decimal(15,0)") * F.lit(Decimal("0.01"))


def total(amount: Column | str = "amount") -> Column:
    """Aggregate amounts or subtotals into an exact sum; null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total_or_zero(amount: Column | str = "amount") -> Column:
    """Aggregate like `total`, but return 0 if there are no amounts."""
    return F.coalesce(total(amount), F.lit(0).cast(MONEY_TOTAL))


def rounded_mean(amount_total: Column, count: Column) -> Column:
    """Return the mean rounded to cents.

    Uses the exact sum because Spark's `avg` would round to six decimal places first.
    """
    return F.try_divide(amount_total, count).cast(MONEY)


def percentage(count: Column, total_count: Column) -> Column:
    """Return 100 * count / total_count, rounded in integer arithmetic; null if total_count is 0."""
    basis_points = F.call_function("div", count * 20_000 + total_count, total_count * 2)
    return F.when(total_count > 0, from_hundredths(basis_points)).cast("decimal(5,2)")
