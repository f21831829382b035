"""Durations, calendar fields and route keys. All times are wall-clock ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, hour, lit, when

from ridespan.functions.categories import to_category_string

MICROS_PER_MINUTE = 60_000_000
SATURDAY = 5


def _duration_seconds(start: str, end: str) -> Column:
    # timestamp_diff would convert via the session time zone and shift timestamps in a DST gap.
    return (col(end) - col(start)).cast("decimal(18, 6)")


def micros_between(start: str, end: str) -> Column:
    """Return signed whole microseconds from ``start`` to ``end``."""
    return (_duration_seconds(start, end) * 1_000_000).cast("bigint")


def seconds_between(start: str, end: str) -> Column:
    """Return signed fractional seconds from ``start`` to ``end``, or null if either is null."""
    return _duration_seconds(start, end).cast("double")


def minutes_between(start: str, end: str) -> Column:
    """Return signed fractional minutes from ``start`` to ``end``, or null if either is null."""
    return seconds_between(start, end) / 60


def calendar_fields(timestamp_col: str) -> dict[str, Column]:
    """Return ``hour``, ``dayofweek`` (Monday is 0) and ``is_weekend`` (0 for a null timestamp)."""
    weekday = F.weekday(timestamp_col)
    return {
        "hour": hour(timestamp_col),
        "dayofweek": weekday,
        "is_weekend": when(weekday >= SATURDAY, 1).otherwise(0),
    }


def route_key(origin: str, destination: str) -> Column:
    """Build the key for a directed route between two zones, such as ``12_3`` or ``nan_2``."""
    return concat(
        to_category_string(col(origin)), lit("_"), to_category_string(col(destination))
    )
