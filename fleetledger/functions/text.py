"""String and number formatting helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(
        text, r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def null_if(value: Column, placeholder: str) -> Column:
    """Replace values equal to ``placeholder`` with null."""
    return F.when(value != placeholder, value)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` rounded to two decimals, or 0 if the total is 0 or null.

    Only exact ties round half to even. ``bround`` rounds the shortest decimal representation, so it would
    treat 1 out of 4,000 as a tie even though that double is slightly above 0.025; ``format_number`` does not.
    """
    formatted = F.call_function("format_number", part / total * 100, F.lit("0.00"))
    return F.when(total != 0, formatted.cast("double")).otherwise(0.0)
