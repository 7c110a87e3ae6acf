"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, datediff, expr, hour, make_dt_interval

HOUR = timedelta(hours=1)
DAYS_PER_YEAR = 365.242


def period_index(time_col: str, width: timedelta) -> Column:
    """Return the index of the ``width``-long period containing ``time_col``, in whole seconds."""
    return expr(f"floor(unix_timestamp({time_col}) / {width.total_seconds()}D)")


def hour_index(time_col: str) -> Column:
    """Return the index of a whole hour, on the same scale as ``ceil_hour_index``."""
    return period_index(time_col, HOUR).cast("int")


def ceil_hour_index(time_col: str) -> Column:
    """Return the hour index of ``time_col``, rounded up: 10:00:01 and 11:00:00 share an index.

    Subtracting the ``hour_index`` of an hour-aligned origin gives ``hours_since``, so events can be
    aggregated by hour before they are joined to stays. A time window avoids calendar arithmetic,
    but Spark allows only one per projection and drops rows with a null timestamp.
    """
    return hour_index(f"window({time_col}, '1 hour', '1 hour', '1 microsecond').end")


def ceil_hour(time: Column) -> Column:
    """Round up to the hour, ignoring seconds: 10:00:30 gives 10:00 and 10:01:00 gives 11:00."""
    shifted = time + timedelta(minutes=59)
    return shifted.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(shifted)
    )


def hours_since(time: Column, origin: Column) -> Column:
    """Return signed hours from ``origin``, rounded up: -60, -59 and 1 minutes give -1, 0 and 1."""
    return ceil(_seconds_between(origin, time) / 3600).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of days from ``start`` to ``end``."""
    return _seconds_between(start, end).cast("double") / 86400


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(19, 6)")


def age_years(as_of: Column, birth_date: Column) -> Column:
    """Return the years between two calendar dates, rounded to four decimals."""
    return F.round(datediff(as_of, birth_date) / DAYS_PER_YEAR, 4)


def is_within_duration(time: Column, origin: Column, duration: timedelta) -> Column:
    """Check whether ``time`` is at most ``duration`` after ``origin``. Earlier times also match."""
    return time <= origin + duration
