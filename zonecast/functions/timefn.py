"""Time bucketing, calendar fields and timestamp text, on naive (``timestamp_ntz``) times.

Batch event times stay ``timestamp_ntz`` so that no session time zone can shift a bucket.
Arithmetic that needs a number goes through microseconds since the epoch of the naive
clock, computed with ``timestampdiff`` (time-zone free) rather than a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_literal(text: str) -> Column:
    """A constant naive timestamp, folded at planning time so filters reach the scan."""
    return F.lit(text).cast("timestamp_ntz")


def floor_to_bucket(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned ``minutes``-wide bucket holding ``ts`` (half-open buckets)."""
    return F.window(ts, f"{minutes} minutes").start


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the naive clock."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH_NTZ), ts)


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`; ``micros`` must be a whole number."""
    return F.timestamp_add("MICROSECOND", micros, ntz_literal(_EPOCH_NTZ))


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_weekend(dow: Column) -> Column:
    """1 on Saturday and Sunday (day_of_week >= 5), else 0."""
    return (dow >= 5).cast("int")


def minute_label(ts: Column) -> Column:
    """Window label to the minute, e.g. ``2024-01-14 23:45``."""
    return F.substring(ts.cast("string"), 1, 16)


def wire_text(ts: Column) -> Column:
    """Timestamp as event text: ``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` only when the
    fraction is non-zero. Null stays null."""
    text = ts.cast("string")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def utc_event_time(text: Column) -> Column:
    """Event text (``yyyy-MM-dd HH:mm:ss[.f]``) read as a UTC instant; unreadable text
    such as ``NaT`` gives null instead of failing the job."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")

