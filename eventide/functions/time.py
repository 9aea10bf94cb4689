"""Event-time conversions. The session time zone is UTC, so days and hours are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_from_seconds(col: str | Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def ts_from_millis(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def floor_to(col: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above the integer column (exact, also for negatives)."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(step))


def hour_start_from_seconds(col: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value."""
    return ts_from_seconds(floor_to(col, 3600))


def hour_start_from_millis(col: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-milliseconds value."""
    return ts_from_millis(floor_to(col, 3_600_000))


def utc_day_from_seconds(col: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.to_date(ts_from_seconds(col))


def format_second(col: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd HH:mm:ss")
