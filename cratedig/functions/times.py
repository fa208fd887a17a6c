"""Time arithmetic that does not depend on the session time zone.

Hours and dates are UTC whatever ``spark.sql.session.timeZone`` says, because
they are computed from epoch seconds rather than from local wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def days(ts: Column) -> Column:
    """Epoch time in days, as a double."""
    return F.unix_micros(ts) / F.lit(86_400_000_000.0)
