"""Helpers for the timezone-naive timestamps used in logs and file listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, unaffected by the system or session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour, avoiding the session time zone conversion done by ``date_trunc``."""
    parts = (
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
    )
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
