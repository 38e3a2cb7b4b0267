"""Expressions for date and ``timestamp_ntz`` columns. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2025-03-10`` or ``2025-03-10 06:30``."""
    return lit(text).cast("timestamp_ntz")


def to_calendar_date(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def week_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the start of its week (Monday)."""
    return trunc(to_calendar_date(time_col), "week")


def epoch_seconds(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to exact seconds since 1970-01-01 00:00."""
    return (col(time_col) - timestamp_literal("1970-01-01")).cast("decimal(18,6)")
