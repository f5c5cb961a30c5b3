"""Expressions over file paths: folder and production day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.text import _col

# A path segment of exactly the form dt=YYYY-MM-DD; the first one counts.
DAY_SEGMENT = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|\z)"


def folder_of(c: Column | str) -> Column:
    """The path without its last '/' segment ('' for a bare name)."""
    return F.regexp_extract(_col(c), r"(?s)^(.*)/[^/]*\z", 1)


def production_day(c: Column | str) -> Column:
    """Date named by the first ``dt=YYYY-MM-DD`` folder of a path, NULL without one."""
    text = F.regexp_extract(_col(c), DAY_SEGMENT, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


MICROS_PER_DAY = 86_400_000_000


def utc_midnight_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at midnight UTC of a DATE, whatever the session's
    time zone (a plain cast to TIMESTAMP would use the session zone)."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP instant."""
    return F.timestamp_micros(utc_midnight_micros(day))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))
