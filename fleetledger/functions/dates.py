"""ISO 8601 date and timestamp parsing, and UTC date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE = "(no date)"
"""Placeholder month for records without a date. Sorts before every real month."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix as a date, ignoring any time zone. Return null if it is missing or invalid."""
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def month_of(text: Column) -> Column:
    """Return the yyyy-MM of :func:`leading_date`, or ``(no date)`` if it is null."""
    return F.coalesce(
        F.substring(leading_date(text).cast("string"), 1, 7), F.lit(NO_DATE)
    )


def instant(text: Column) -> Column:
    """Parse a full timestamp ending in ``Z`` or a UTC offset. Return null for any other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def week_start(time: Column) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return F.trunc(utc_date(time), "week")


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
