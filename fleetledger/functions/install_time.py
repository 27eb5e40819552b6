"""Parse package install times, which servers report as local time strings: ``03/09/24 01:05:30 PM CET``.

Spark's datetime patterns cannot parse them: ``yy`` always means 20xx, repeated spaces are rejected, and
zone abbreviations would follow daylight saving time. Instead, the common zero-padded format is parsed by
position, other input is reformatted for a plain cast, and century, AM/PM and zone are applied arithmetically.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed UTC offset in hours for each zone abbreviation that servers report, regardless of the date.
ZONE_OFFSETS = {"UTC": 0, "GMT": 0, "CET": 1, "BST": 1, "CEST": 2, "EST": -5, "EDT": -4}

# Reject reasons that indicate a faulty agent. The other two, empty and no_zone, produce no warning.
WARNING_REASONS = ("unknown_zone", "bad_datetime")

# Two-digit years map to 1969-2068. The start of that range is given in epoch seconds.
_CENTURY_START_SECONDS = -365 * 86400
_CENTURY_LENGTH_SECONDS = 36525 * 86400

# Captures month, day, year, hour and ":minute:second", followed by AM or PM and the zone.
_DATETIME_PATTERN = r"([0-9][0-9]?)/([0-9][0-9]?)/([0-9][0-9]) +(1[0-2]|0?[1-9])(:[0-9][0-9]?:[0-9][0-9]?) +[AaPp][Mm] [^ ]*"

# Nearly all values are zero-padded and not on a leap day, so they can be validated without parsing.
_FAST_PATH_PATTERN = (
    r"\A(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8]|(?<!02/)(?:29|30)|(?<=0[13578]/|1[02]/)31)/\d\d "
    r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M [^ ]*+\z"
)


def zone_offset(text: Column, zones: Mapping[str, int] = ZONE_OFFSETS) -> Column:
    """Return the UTC offset in hours of the zone after the last space, or null if the zone is unknown."""
    offsets = F.create_map(
        *(
            F.lit(item)
            for zone, hours in zones.items()
            for item in (zone.lower(), hours)
        )
    )
    return F.try_element_at(offsets, F.lower(F.substring_index(text, " ", -1)))


def utc_time(text: Column, zones: Mapping[str, int] = ZONE_OFFSETS) -> Column:
    """Parse an install time into a UTC timestamp. Return null if it is rejected for any reason."""
    return F.timestamp_seconds(
        _parse_local_seconds(text) - zone_offset(text, zones) * 3600
    )


def local_time(text: Column, strict: bool = False) -> Column:
    """Parse the wall-clock time as if it were UTC, ignoring the zone.

    Empty input returns null. Invalid input also returns null, or fails the job if ``strict`` is set.
    """
    parsed = F.timestamp_seconds(_parse_local_seconds(text))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("invalid install time: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def local_time_status(text: Column) -> Column:
    """Return the parse status of :func:`local_time`: ``empty``, ``ok`` or ``invalid``."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(_is_parseable(text), "ok")
        .otherwise("invalid")
    )


def reject_reason(text: Column, zones: Mapping[str, int] = ZONE_OFFSETS) -> Column:
    """Return the reason :func:`utc_time` rejects the text, or null if it is valid."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(~text.contains(" "), "no_zone")
        .when(zone_offset(text, zones).isNull(), "unknown_zone")
        .when(~_is_parseable(text), "bad_datetime")
    )


def _is_parseable(text: Column) -> Column:
    return (
        text.rlike(_FAST_PATH_PATTERN) | _parse_variable_width_seconds(text).isNotNull()
    )


def _parse_local_seconds(text: Column) -> Column:
    """Return epoch seconds in the server's local time, or null if the format or date is invalid."""
    return F.when(
        text.rlike(_FAST_PATH_PATTERN), _parse_fixed_width_seconds(text)
    ).otherwise(_parse_variable_width_seconds(text))


def _parse_fixed_width_seconds(text: Column) -> Column:
    month, day, year, hour, minute, second = (
        F.substring(text, pos, 2).try_cast("int") for pos in range(1, 17, 3)
    )
    days = F.unix_date(
        F.make_date(1969 + F.pmod(year - 69, F.lit(100)), month, day)
    ).cast("long")
    hours = days * 24 + hour % 12 + (F.substring(text, 19, 1) == "P").cast("int") * 12
    return (hours * 60 + minute) * 60 + second


def _parse_variable_width_seconds(text: Column) -> Column:
    # Any other format matches the catch-all alternative and leaves the groups empty, so the cast returns null.
    iso_text = F.regexp_replace(
        text, rf"(?s)\A(?:{_DATETIME_PATTERN}|.*)\z", "20$3-$1-$2 $4$5"
    )
    seconds = F.pmod(
        F.unix_timestamp(iso_text.try_cast("timestamp_ntz")) - _CENTURY_START_SECONDS,
        _CENTURY_LENGTH_SECONDS,
    )
    half_days = text.rlike(" [Pp][Mm] ").cast("int") - text.rlike(r"\A[^:]*12:").cast(
        "int"
    )
    return seconds + _CENTURY_START_SECONDS + half_days * 43200
