"""Resolve the project identifiers requested for a report to readable projects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.text import null_if, strip
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.operators.names import assign_unique_names
from fleetledger.operators.ordered import numbered

# Workbook constraints on sheet names (maximum length, forbidden characters), and the fallback for blank names.
MAX_SHEET_NAME_LENGTH = 31
SHEET_NAME_FORBIDDEN_CHARS = "[]:*?/\\"
SHEET_NAME_FALLBACK = "project"


def parse_project_requests(spark: SparkSession, values: Sequence[str]) -> DataFrame:
    """Build a project requests DataFrame from user-supplied values, each of which may list several projects."""
    return spark.createDataFrame(
        list(enumerate(values, start=1)), schemas.PROJECT_REQUESTS
    )


def resolve_projects(project_requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Resolve each distinct identifier to ok, forbidden or not_found, with a ``position`` by first occurrence.

    A numeric identifier is a project id; any other is a path. A project requested by both id and
    path appears twice, once per identifier.
    """
    order_cols = ["request_id", "place"]
    items = project_requests.select(
        "request_id", F.posexplode(F.split("identifiers", ",")).alias("place", "item")
    )
    identifiers = items.select(
        *order_cols, strip(F.col("item")).alias("identifier")
    ).where("identifier != ''")
    requested = numbered(
        top_n_per_key(identifiers, ["identifier"], order_cols, 1),
        [],
        order_cols,
        "position",
    )

    path = F.col("path_with_namespace")
    lookup_keys = F.array(
        F.col("project_id").cast("string"), F.when(~path.rlike(r"\A[0-9]+\z"), path)
    )
    project_lookup = top_n_per_key(
        projects.withColumn("identifier", F.explode(lookup_keys)),
        ["identifier"],
        ["project_id"],
        1,
    )
    status = (
        F.when(F.col("readable"), "ok")
        .when(~F.col("readable"), "forbidden")
        .otherwise("not_found")
    )
    return requested.join(project_lookup, "identifier", "left").select(
        "position",
        "identifier",
        status.alias("status"),
        "project_id",
        F.coalesce(path, "identifier").alias("project"),
    )


def filter_readable_projects(resolved_projects: DataFrame) -> DataFrame:
    return resolved_projects.where("status = 'ok'").select(
        "position", "project_id", "project"
    )


def with_sheet_names(selected_projects: DataFrame) -> DataFrame:
    """Add a valid, unique workbook ``sheet`` name to each readable project."""
    sanitized = F.translate(
        "project", SHEET_NAME_FORBIDDEN_CHARS, "_" * len(SHEET_NAME_FORBIDDEN_CHARS)
    )
    base_name = F.substring(
        F.coalesce(null_if(strip(sanitized), ""), F.lit(SHEET_NAME_FALLBACK)),
        1,
        MAX_SHEET_NAME_LENGTH,
    )
    names = assign_unique_names(
        selected_projects.select(
            F.col("position").alias("turn"), base_name.alias("name")
        ),
        MAX_SHEET_NAME_LENGTH,
    )
    return selected_projects.join(
        names.selectExpr("turn AS position", "name AS sheet"), "position"
    )
