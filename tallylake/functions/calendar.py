"""Calendar arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Spark's `date_trunc` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions are independent of that time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(time_col: str) -> Column:
    """Return the date of a timestamp."""
    return F.col(time_col).cast("date")


def week_of(time_col: str) -> Column:
    """Return the Monday of a timestamp's week."""
    return F.trunc(day_of(time_col), "week")


def month_of(time_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(time_col), "month")


def truncate_to_day(time_col: str) -> Column:
    """Truncate a timestamp to the day."""
    return day_of(time_col).cast("timestamp_ntz")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(time_col) + F.lit(timedelta(hours=1)) * F.hour(time_col)


def is_weekend(time_col: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(time_col) >= 5


def epoch_micros(time_col: str) -> Column:
    """Return the number of whole microseconds since 1970-01-01."""
    epoch_days = F.unix_date(day_of(time_col)).cast("long")
    # Casting an interval to long truncates to whole seconds, so scale it up first.
    micros_of_day = (
        (F.col(time_col) - truncate_to_day(time_col)) * _MICROS_PER_SECOND
    ).cast("long")
    return epoch_days * (timedelta(days=1) // MICROSECOND) + micros_of_day


def time_bucket_start(time_col: str, width: timedelta) -> Column:
    """Return the start of the fixed-width bucket containing a timestamp, in epoch microseconds."""
    micros = epoch_micros(time_col)
    return micros - F.pmod(micros, F.lit(width // MICROSECOND))
