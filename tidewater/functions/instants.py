"""Report time text to an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report time forms: date, 'T' or one space, time, an optional
# fraction of 1-6 digits and an optional 'Z' or +hh:mm / -hh:mm offset.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def event_time(text: Column) -> Column:
    """Instant named by a report time text; text without a zone is UTC.

    Any other form, impossible dates and the empty text give null.
    """
    zoned = F.when(text.rlike(ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(zoned))


def utc_date(instant: Column) -> Column:
    """UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)
