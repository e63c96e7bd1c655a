"""Calendar expressions on ``DateType`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import _col


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as a long (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_bucket(col: Column | str) -> Column:
    """First day of the month of a date, as a date; NULL stays NULL."""
    return F.trunc(_col(col), "month")


def months_between_buckets(start: Column | str, end: Column | str) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end`` (0 for the same month)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(col)) / 86400).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """A timestamp cut to its full UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(col)) / 3600) * 3600)
