"""Event-time columns.

Topics carry times as epoch milliseconds.  These helpers turn them into
timestamps, UTC calendar dates and text without going through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: The most milliseconds that a timestamp, 64 bits of microseconds, can hold.
MOST_MS = ((1 << 63) - 1) // 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: Column | str, null_as: int | None = None) -> Column:
    """Timestamp from epoch milliseconds, null beyond what it can hold; ``null_as`` replaces a null value."""
    m = _col(ms)
    if null_as is not None:
        m = F.coalesce(m, F.lit(null_as).cast("bigint"))
    return F.when(m.between(-MOST_MS, MOST_MS), F.timestamp_millis(F.greatest(F.lit(-MOST_MS), F.least(F.lit(MOST_MS), m))))


def epoch_micros(ms: Column | str) -> Column:
    """Microseconds of epoch milliseconds; those that 64 bits cannot hold become the farthest ones that they can."""
    return F.greatest(F.lit(-MOST_MS), F.least(F.lit(MOST_MS), _col(ms))) * 1000


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone; null beyond what a date can hold."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).try_cast("int"))


def format_epoch(ms: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Epoch milliseconds as text with integral division to seconds.

    Mirrors ``FROM_UNIXTIME(ms/1000, pattern)`` where the division is
    integral; Spark's ``/`` would give a fraction.
    """
    if pattern == "yyyy-MM-dd":
        return utc_date(ms).cast("string")
    return F.from_unixtime(F.floor(_col(ms) / 1000), pattern)


def shift_time(ts: Column | str, interval: str) -> Column:
    """Timestamp plus an interval literal such as ``'-10 seconds'``."""
    return _col(ts) + F.expr(f"INTERVAL {interval}")


def processing_time() -> Column:
    """Wall-clock time of the job; constant within a batch or micro-batch."""
    return F.current_timestamp()


