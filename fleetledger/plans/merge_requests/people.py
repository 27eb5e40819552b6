"""Author, approver and merger metrics. Inputs must be deduplicated to the latest fetch per merge request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.approvals import distinct_approvers
from fleetledger.functions.dates import month_of
from fleetledger.operators.graph import pagerank
from fleetledger.plans.merge_requests.report import MERGE_REQUEST_KEY
from fleetledger.scratch import materialize


def with_usernames(merge_requests: DataFrame, approvals: DataFrame) -> DataFrame:
    """Flatten ``author`` and ``merged_by`` to usernames and add the distinct ``approvers`` (null if unknown)."""
    approvers = approvals.select(
        *MERGE_REQUEST_KEY, distinct_approvers(F.col("approved_by")).alias("approvers")
    )
    flattened = merge_requests.withColumns(
        {"author": F.col("author.username"), "merged_by": F.col("merged_by.username")}
    )
    return flattened.join(approvers, list(MERGE_REQUEST_KEY), "left")


def audit_approvals(merge_requests: DataFrame, approvals: DataFrame) -> DataFrame:
    """Return a ``verdict`` per merged request on whether someone other than its author approved it."""
    merged_requests = with_usernames(
        merge_requests.where("state = 'merged'"), approvals
    )
    other_approver_count = F.array_size(F.array_except("approvers", F.array("author")))
    verdict = (
        F.when(F.col("approvers").isNull(), "unknown")
        .when(F.array_size("approvers") == 0, "unapproved")
        .when(other_approver_count == 0, "self_approved")
        .otherwise("approved")
    )
    return merged_requests.select(
        *MERGE_REQUEST_KEY,
        "author",
        "merged_by",
        other_approver_count.alias("other_approvers"),
        verdict.alias("verdict"),
        F.expr("coalesce(author = merged_by, false)").alias("self_merged"),
    )


def compute_contributor_activity(
    merge_requests: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Count the merge requests authored, merged and approved per user and creation month."""
    participants = F.concat(
        F.array("author", "merged_by"), F.coalesce("approvers", F.array())
    )
    roles = with_usernames(merge_requests, approvals).select(
        "project_id",
        month_of(F.col("created_at")).alias("month"),
        F.posexplode(participants).alias("place", "username"),
    )
    role_index = F.col("place")
    return (
        roles.where("username IS NOT NULL")
        .groupBy("username", "month")
        .agg(
            F.count_if(role_index == 0).alias("authored"),
            F.count_if(role_index == 1).alias("merged"),
            F.count_if(role_index > 1).alias("approved"),
            F.count_distinct("project_id").alias("projects"),
        )
    )


def compute_approval_concentration(approvals: DataFrame) -> DataFrame:
    """Find each project's top approver and the minimum number of approvers covering 80% of its approvals.

    Approvers with equal counts are grouped into one tier. A project with n approvals has fewer than
    sqrt(2n) tiers, so the window partition for the running total stays small even for large projects.
    """
    exploded = approvals.select(
        "project_id",
        F.explode(distinct_approvers(F.col("approved_by"))).alias("username"),
    )
    user_counts = exploded.groupBy("project_id", "username").agg(
        F.count("*").alias("each")
    )
    tiers = user_counts.groupBy("project_id", "each").agg(
        F.count("*").alias("people"), F.min("username").alias("first")
    )

    running_window = Window.partitionBy("project_id").orderBy(F.desc("each"))
    tier_approvals = F.col("each") * F.col("people")
    ranked_tiers = tiers.withColumns(
        {
            "above": F.sum(tier_approvals).over(running_window) - tier_approvals,
            "approvals": F.sum(tier_approvals).over(Window.partitionBy("project_id")),
        }
    )
    approvers_needed = F.expr("ceil((approvals * 4 - above * 5) / (each * 5))")
    return ranked_tiers.groupBy("project_id", "approvals").agg(
        F.sum("people").alias("approvers"),
        F.max_by("first", "each").alias("top_approver"),
        (F.max("each") / F.col("approvals")).alias("top_share"),
        F.sum(F.least("people", F.greatest(approvers_needed, F.lit(0)))).alias(
            "approvers_for_80"
        ),
    )


def compute_approver_pagerank(
    merge_requests: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Compute each user's PageRank in the directed author-to-approver graph."""
    pairs = with_usernames(merge_requests, approvals).select(
        F.col("author").alias("source"), F.explode("approvers").alias("target")
    )
    edges = materialize(
        pairs.where("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    approval_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("given")
    )
    return (
        pagerank(edges)
        .join(approval_counts, "node", "left")
        .selectExpr(
            "node AS username", "score", "coalesce(given, 0) AS approvals_given"
        )
    )
