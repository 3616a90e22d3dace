"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, trunc, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (col(timestamp_col) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * micros


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(timestamp))


def floor_to_multiple(micros: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``."""
    return micros - pmod(micros, lit(step))


def day_of(timestamp_col: str = "create_time") -> Column:
    """Return the date of a timestamp."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str = "create_time") -> Column:
    """Truncate a timestamp or date to the first day of its month, aliased as ``month_start``."""
    return trunc(day_of(timestamp_col), "month").alias("month_start")
