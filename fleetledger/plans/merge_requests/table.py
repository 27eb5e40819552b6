"""The typed merge request table, keyed by project path and ``iid`` and maintained with upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.approvals import NO_APPROVERS
from fleetledger.functions.dates import leading_date, utc_date
from fleetledger.functions.text import null_if
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import latest_per_key
from fleetledger.plans.merge_requests.report import (
    REPORT_FIELDS,
    MERGE_REQUEST_KEY,
    ReportOptions,
    get_latest_fetches,
    format_report_rows,
)
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store

log = logging.getLogger(__name__)

DEFAULT_TABLE = "merge_requests"


def get_merge_request_table(store: Store, name: str = DEFAULT_TABLE) -> KeyedTable:
    """Return the table, versioned by ``fetched_at`` so that replaying an old sync cannot overwrite newer rows."""
    return KeyedTable(store, name, key=["project", "iid"], version=["fetched_at"])


def upsert_rows(table: KeyedTable, rows: DataFrame) -> int:
    """Upsert report rows by ``project`` and ``iid``, with parsed dates, null placeholders and one ``synced_at``."""
    typed_rows = latest_per_key(
        rows, table.key, ["fetched_at", "project_id"]
    ).withColumns(
        {
            **{
                field: leading_date(F.col(field))
                for field in ("created_at", "merged_at")
            },
            **{
                field: null_if(F.col(field), NO_APPROVERS)
                for field in ("author", "merged_by", "approved_by")
            },
            "synced_at": F.current_timestamp(),
        }
    )
    row_count = table.upsert(
        typed_rows.select(
            "project", "iid", "month", *REPORT_FIELDS[1:], "synced_at", "fetched_at"
        )
    )
    log.info("upserted %d row(s) into %s", row_count, table.name)
    return row_count


def sync_merge_requests(
    table: KeyedTable, fetches: DataFrame, approvals: DataFrame, projects: DataFrame
) -> int:
    """Upsert one or more syncs, each covering one UTC day of fetches, and return the upserted row count.

    Each merge request is joined to its approvals as of its fetch date, so a multi-day backfill gives
    the same result as daily incremental loads. Unknown projects are skipped.
    """
    merge_requests = get_latest_fetches(fetches)
    sync_days = fetches.groupBy(*MERGE_REQUEST_KEY).agg(
        utc_date(F.max("fetched_at")).alias("sync_day")
    )
    approvals_as_of = lookup(approvals, sync_days, MERGE_REQUEST_KEY).where(
        utc_date(F.col("fetched_at")) <= F.col("sync_day")
    )
    rows = format_report_rows(
        merge_requests, get_latest_fetches(approvals_as_of), ReportOptions().month()
    )
    project_paths = projects.selectExpr("project_id", "path_with_namespace AS project")
    return upsert_rows(table, lookup(rows, project_paths, ["project_id"]))
