"""Build the rows and aggregate counts of the monthly merge request report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.approvals import (
    NO_APPROVERS,
    APPROVERS_UNAVAILABLE,
    format_approvers,
)
from fleetledger.functions.dates import NO_DATE, leading_date, month_of
from fleetledger.functions.text import null_if
from fleetledger.operators.joins import build_key_filter, lookup, with_group_aggregates
from fleetledger.operators.keyed import latest_per_key

MERGE_REQUEST_KEY = ("project_id", "iid")
STATES = ("opened", "closed", "merged", "locked")
GROUPINGS = ("created", "merged", "updated")

# Report columns after project and month, in the order downstream consumers expect.
REPORT_FIELDS = (
    "iid",
    "title",
    "state",
    "author",
    "created_at",
    "merged_at",
    "merged_by",
    "approved_by",
    "web_url",
)
ROW_ORDER = ("month", "created_text", "iid")


@dataclass(frozen=True)
class ReportOptions:
    """Filtering and monthly grouping options for a report.

    Attributes:
        state: The state to filter on, or ``all``.
        group_by: The date that determines the month: ``created``, ``merged`` or ``updated``.
        since: Inclusive lower bound on the grouping date.
        until: Inclusive upper bound on the grouping date.
        approvals: Whether to look up approvers.
    """

    state: str = "all"
    group_by: str = "created"
    since: date | None = None
    until: date | None = None
    approvals: bool = False

    def __post_init__(self) -> None:
        if self.state not in ("all", *STATES):
            raise ValueError(
                f"state must be all or one of {STATES}, not {self.state!r}"
            )
        if self.group_by not in GROUPINGS:
            raise ValueError(
                f"group_by must be one of {GROUPINGS}, not {self.group_by!r}"
            )
        for bound in (self.since, self.until):
            if bound is not None and type(bound) is not date:
                raise ValueError(f"since and until must be dates, not {bound!r}")
        if self.since and self.until and self.since > self.until:
            raise ValueError(f"since ({self.since}) lies after until ({self.until})")

    def month(self) -> Column:
        return month_of(F.col(f"{self.group_by}_at"))

    def keeps(self) -> Column:
        """Return the filter predicate. Undated rows are excluded if a bound is set or when grouping by merge date."""
        grouping_date = leading_date(F.col(f"{self.group_by}_at"))
        predicate = (
            grouping_date.isNotNull() if self.group_by == "merged" else F.lit(True)
        )
        if self.state != "all":
            predicate &= F.col("state") == self.state
        if self.since:
            predicate &= grouping_date >= self.since
        if self.until:
            predicate &= grouping_date <= self.until
        return predicate


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched row per merge request, from either merge request or approval fetches."""
    return latest_per_key(fetches, MERGE_REQUEST_KEY, ["fetched_at"])


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate overlapping result pages, keeping each merge request's last listing and counting its ``copies``."""
    value_cols = [
        column
        for column in listings.columns
        if column not in ("file_id", "file_path", "position", *MERGE_REQUEST_KEY)
    ]
    last_listing = F.max_by(
        F.struct(*value_cols), F.struct("file_id", "file_path", "position")
    )
    deduplicated = listings.groupBy(*MERGE_REQUEST_KEY).agg(
        last_listing.alias("last"), F.count("*").alias("copies")
    )
    return deduplicated.select(*MERGE_REQUEST_KEY, "last.*", "copies")


def pages_to_fetches(listings: DataFrame) -> DataFrame:
    """Convert scanned result pages to the fetch schema, setting ``fetched_at`` to the current time."""
    user_structs = {
        role: F.struct(F.col(role).alias("username"))
        for role in ("author", "merged_by")
    }
    return (
        deduplicate_listings(listings)
        .drop("copies")
        .withColumns({**user_structs, "fetched_at": F.current_timestamp()})
    )


def build_report_rows(
    fetches: DataFrame,
    approvals: DataFrame | None,
    options: ReportOptions,
    selected_projects: DataFrame | None = None,
) -> DataFrame:
    """Build a report row for every merge request whose latest fetch matches ``options``.

    If ``selected_projects`` (project_id) is given, the project filter is pushed down to the fetch and approval scans.
    """
    filter_projects = (
        (lambda df: df)
        if selected_projects is None
        else build_key_filter(selected_projects.select("project_id"))
    )
    latest_approvals = (
        get_latest_fetches(filter_projects(approvals)) if options.approvals else None
    )
    return format_report_rows(
        get_latest_fetches(filter_projects(fetches)).where(options.keeps()),
        latest_approvals,
        options.month(),
    )


def format_report_rows(
    merge_requests: DataFrame, approvals: DataFrame | None, month: Column
) -> DataFrame:
    """Flatten merge requests to ``REPORT_FIELDS``, with timestamps truncated to dates and placeholders for nulls.

    Both inputs must have one row per merge request. ``approvals`` is None if they were not requested.
    """
    approved_by = F.lit(NO_APPROVERS)
    if approvals is not None:
        approvers = approvals.select(
            *MERGE_REQUEST_KEY,
            format_approvers(F.col("approved_by")).alias("approvers"),
        )
        merge_requests = merge_requests.join(approvers, list(MERGE_REQUEST_KEY), "left")
        approved_by = F.coalesce("approvers", F.lit(APPROVERS_UNAVAILABLE))
    return merge_requests.select(
        "project_id",
        month.alias("month"),
        "iid",
        "title",
        "state",
        F.coalesce("author.username", F.lit(NO_APPROVERS)).alias("author"),
        F.coalesce(F.substring("created_at", 1, 10), F.lit("")).alias("created_at"),
        F.coalesce(
            null_if(F.substring("merged_at", 1, 10), ""), F.lit(NO_APPROVERS)
        ).alias("merged_at"),
        F.coalesce("merged_by.username", F.lit(NO_APPROVERS)).alias("merged_by"),
        approved_by.alias("approved_by"),
        "web_url",
        F.col("created_at").alias("created_text"),
        "fetched_at",
    )


def with_project_path(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add a ``project`` column with the project path, falling back to the id as a string if it is unknown."""
    joined = lookup(
        rows,
        projects.selectExpr("project_id", "path_with_namespace AS project"),
        ["project_id"],
        "left",
    )
    return joined.withColumn(
        "project", F.coalesce("project", F.col("project_id").cast("string"))
    )


def build_status_listing(rows: DataFrame) -> DataFrame:
    """Add the row count per project and month, and null out merge details for requests that are not merged."""
    merge_details = [
        F.when(F.col("state") == "merged", F.col(field)).alias(field)
        for field in ("merged_at", "merged_by", "approved_by")
    ]
    return with_group_aggregates(
        rows, ["project_id", "month"], F.count("*").alias("month_total")
    ).select(
        *MERGE_REQUEST_KEY,
        "month",
        "month_total",
        "state",
        "title",
        "author",
        *merge_details,
    )


def compute_project_totals(rows: DataFrame) -> DataFrame:
    """Count the report rows, merged requests and distinct months per project."""
    return rows.groupBy("project_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_distinct("month").alias("months"),
    )


def month_counts(merge_requests: DataFrame) -> DataFrame:
    """Count merge requests per project and month, for every grouping date and state filter."""
    month_structs = [
        F.struct(
            F.lit(grouping).alias("group_by"),
            ReportOptions(group_by=grouping).month().alias("month"),
        )
        for grouping in GROUPINGS
    ]
    state_filters = F.when(
        F.col("state").isin(*STATES), F.array(F.lit("all"), "state")
    ).otherwise(F.lit(["all"]))
    return (
        merge_requests.select("project_id", "state", F.inline(F.array(*month_structs)))
        .where((F.col("group_by") != "merged") | (F.col("month") != NO_DATE))
        .withColumn("state_filter", F.explode(state_filters))
        .groupBy("project_id", "group_by", "state_filter", "month")
        .agg(F.count("*").alias("mr_count"))
    )
