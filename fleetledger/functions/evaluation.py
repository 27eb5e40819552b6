"""Helpers for controlling how often Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not re-evaluate it.

    Predicate pushdown inlines a column's expression into the filter, so it is computed two or more
    times. The optimizer cannot inline the output of a generator such as ``explode``.
    """
    return F.explode(F.array(expr))
