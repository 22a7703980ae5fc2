"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; days and weeks are taken in UTC from the epoch
microseconds, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def week_start(day) -> Column:
    """Monday on or before a date."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 UTC, with the fraction."""
    return F.unix_micros(_c(ts)) / 1e6


def seconds_between(start, end) -> Column:
    """Exact difference of two timestamps in seconds."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / 1e6
