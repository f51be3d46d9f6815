"""Time bucketing that does not depend on the session time zone.

Event times are ``timestamp_ntz`` wall-clock values. ``date_trunc`` would
route them through the session zone, so buckets are rebuilt from their
calendar fields instead. NULL times stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, minutes: int) -> Column:
    """Start of the clock-aligned bucket of ``minutes`` (a divisor of 60, or 60) holding ``ts``."""
    if minutes <= 0 or (60 % minutes != 0):
        raise ValueError("bucket minutes must divide an hour")
    ts = _col(ts)
    minute = F.lit(0) if minutes == 60 else F.floor(F.minute(ts) / minutes).cast("int") * minutes
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0)
    )


def hour_start(ts: Column | str) -> Column:
    """Wall-clock hour holding ``ts``."""
    return bucket_start(ts, 60)


def as_event_time(ts: Column | str) -> Column:
    """The wall-clock value read as UTC, as the ``timestamp`` type watermarks need."""
    ts = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return F.make_timestamp_ltz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC")
    )
