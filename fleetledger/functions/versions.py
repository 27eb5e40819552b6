"""Natural sort keys for package versions, so that 3.0.10 sorts after 3.0.9."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_sort_key(text: Column) -> Column:
    """Return a sort key for a version or release string.

    The string is split into segments of ASCII digits or letters, compared left to right. Numeric
    segments of any length compare by value and sort after alphabetic ones, which compare bytewise.
    An extra segment sorts after a missing one. Ties are broken bytewise, so only equal strings have equal keys.
    """
    segments = F.regexp_extract_all(text, F.lit("[0-9]+|[A-Za-z]+"), 0)
    return F.struct(
        F.transform(segments, _segment_sort_key).alias("stretches"), text.alias("text")
    )


def build_sort_key(version: Column, release: Column) -> Column:
    """Return a sort key that orders a package's builds by version, then release."""
    return F.struct(
        version_sort_key(version).alias("version"),
        version_sort_key(release).alias("release"),
    )


def _segment_sort_key(stretch: Column) -> Column:
    unpadded = F.ltrim(stretch, F.lit("0"))
    digit_count = F.when(stretch < "A", F.length(unpadded)).otherwise(-1)
    return F.struct(digit_count.alias("digits"), unpadded.alias("text"))
