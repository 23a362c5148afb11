"""Audit timestamps.  A run evaluates its clock once and passes it on as a literal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(now) -> dt.datetime:
    """Accept a datetime or ``yyyy-MM-dd HH:mm:ss`` text for a run's clock."""
    if isinstance(now, dt.datetime):
        return now
    return dt.datetime.fromisoformat(str(now))


def now_literal(now) -> Column:
    """The run's clock as a TIMESTAMP_NTZ literal, built from text so no time zone is applied."""
    return F.lit(as_timestamp(now).isoformat(sep=" ")).cast("timestamp_ntz")


def shift_seconds(ts, seconds: int) -> Column:
    """``ts`` plus a signed number of seconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("SECOND", F.lit(seconds), col)
