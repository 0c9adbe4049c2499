"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from reelindex.schemas import TIMESTAMP_NTZ


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def shift_time_bound(bound: datetime, offset: timedelta) -> datetime | None:
    """Shift a time range bound by ``offset``. Return ``None`` (unbounded) on overflow."""
    try:
        return bound + offset
    except OverflowError:
        return None


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (end - start).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("long")
