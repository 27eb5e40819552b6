"""Column expressions over a merge request's list of approvers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report placeholders for an empty approver list and for approvals that could not be read.
NO_APPROVERS = "-"
APPROVERS_UNAVAILABLE = "n/a"


def approver_names(approved_by: Column) -> Column:
    """Return the non-null usernames in list order, including duplicates. A null list yields an empty array."""
    return F.coalesce(F.array_compact(approved_by["user"]["username"]), F.array())


def distinct_approvers(approved_by: Column) -> Column:
    return F.array_distinct(approver_names(approved_by))


def format_approvers(approved_by: Column) -> Column:
    """Return the usernames as a comma-separated string, or ``-`` if there are none."""
    names = approver_names(approved_by)
    return F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(NO_APPROVERS)
