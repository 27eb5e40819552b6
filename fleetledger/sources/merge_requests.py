"""Readers for merge request and approval JSON fetched from the code host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.json_text import json_integer
from fleetledger.sources.json_files import Scan, parse_arrays, scan_lines, split_rejects

FETCH_KEY = ("project_id", "iid", "fetched_at")
PAGE_FIELDS = (
    "title",
    "state",
    "author",
    "created_at",
    "merged_at",
    "updated_at",
    "merged_by",
    "web_url",
)
_USER_FIELDS = ("author", "merged_by")


def scan_fetches(spark: SparkSession, path: str) -> Scan:
    """Read JSON Lines with one fetched merge request state per line."""
    return scan_lines(spark, path, schemas.MERGE_REQUESTS, required=FETCH_KEY)


def scan_approvals(spark: SparkSession, path: str) -> Scan:
    """Read JSON Lines with one merge request approvals response per line."""
    return scan_lines(spark, path, schemas.MR_APPROVALS, required=FETCH_KEY)


def scan_pages(files_df: DataFrame) -> Scan:
    """Parse result pages (file_id, file_path, body) into one row per listed merge request.

    Pages may overlap, so the output can contain duplicates. A page that is not a single JSON array of objects
    is rejected entirely. An individual object is rejected if its ``project_id`` or ``iid`` is not an integer.
    """
    fields = ", ".join(
        [
            "project_id: variant",
            "iid: variant",
            *(f"{key}: string" for key in PAGE_FIELDS),
        ]
    )
    merge_request = F.col("object")
    column_exprs = {
        key: json_integer(merge_request[key]) for key in ("project_id", "iid")
    }
    for key in PAGE_FIELDS:
        column_exprs[key] = (
            F.from_json(merge_request[key], schemas.USER)["username"]
            if key in _USER_FIELDS
            else merge_request[key]
        )
    columns = [expr.alias(key) for key, expr in column_exprs.items()]
    return split_rejects(
        parse_arrays(files_df, fields, columns, required=["project_id", "iid"])
    )
