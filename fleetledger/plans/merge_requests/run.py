"""End-to-end report pipeline: resolve the projects, build the report rows once, and write every output."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.filesystem import HadoopFolder
from fleetledger.operators.joins import lookup
from fleetledger.plans.merge_requests import outputs
from fleetledger.plans.merge_requests.projects import (
    filter_readable_projects,
    resolve_projects,
    with_sheet_names,
)
from fleetledger.plans.merge_requests.report import (
    ReportOptions,
    compute_project_totals,
    build_report_rows,
)
from fleetledger.plans.merge_requests.table import upsert_rows
from fleetledger.scratch import materialize, materialize_with_metrics
from fleetledger.session import run_concurrently
from fleetledger.sinks.keyed_table import KeyedTable

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE.json"


class CodeHostData(NamedTuple):
    """Data fetched from the code host. ``approvals`` is required only if the report includes approvers."""

    projects: DataFrame
    fetches: DataFrame
    approvals: DataFrame | None = None


class OutputOptions(NamedTuple):
    """The outputs to write. Each run writes its files to a new subdirectory of ``folder``."""

    folder: str | None = None
    csv: bool = False
    sheets: bool = False
    table: KeyedTable | None = None


class ReportResult(NamedTuple):
    """The ``totals`` per identifier, the report ``rows``, and the row count ``written`` to each output.

    If no project is readable, ``succeeded`` is false and nothing is written.
    """

    succeeded: bool
    totals: DataFrame
    rows: DataFrame
    folder: str | None
    written: dict[str, int]


def run_report(
    host_data: CodeHostData,
    project_requests: DataFrame,
    options: ReportOptions,
    output_options: OutputOptions,
) -> ReportResult:
    """Run the report for the requested projects, skipping those that are unknown or forbidden.

    An interrupted run is safe to retry. The table is upserted in a single commit, and each run has its
    own directory, where the ``_COMPLETE.json`` marker is written only after all outputs succeed.
    """
    if (output_options.csv or output_options.sheets) and not output_options.folder:
        raise ValueError("file outputs need a folder")
    if options.approvals and host_data.approvals is None:
        raise ValueError("the report asks for approvals, but none were given")

    resolved_projects, metrics = materialize_with_metrics(
        resolve_projects(project_requests, host_data.projects),
        ok=F.count_if(F.col("status") == "ok"),
    )
    selected_projects = filter_readable_projects(resolved_projects)
    rows = materialize(
        build_report_rows(
            host_data.fetches, host_data.approvals, options, selected_projects
        )
    )
    totals = _compute_identifier_totals(resolved_projects, rows)
    combined_rows = outputs.build_combined_rows(rows, selected_projects)
    if not metrics["ok"]:
        log.error("none of the requested projects can be read; nothing was written")
        return ReportResult(False, totals, combined_rows, None, {})

    spark = project_requests.sparkSession
    run_dir = (
        output_options.folder
        and f"{output_options.folder}/report-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    )
    writers: dict[str, Callable[[], int]] = {}
    if run_dir:
        writers["skipped"] = lambda: outputs.write_skipped_projects(
            resolved_projects, f"{run_dir}/skipped"
        )
    if output_options.csv:
        writers["csv"] = lambda: outputs.write_combined(combined_rows, f"{run_dir}/csv")
    if output_options.sheets:
        writers["sheets"] = lambda: _write_sheets(rows, selected_projects, run_dir)
    if output_options.table:
        writers["table"] = lambda: upsert_rows(output_options.table, combined_rows)
    row_counts = dict(
        zip(writers, run_concurrently(spark, *writers.values()), strict=True)
    )
    if run_dir:
        HadoopFolder(spark, run_dir).publish_text(
            COMPLETE_MARKER, json.dumps(row_counts)
        )
    return ReportResult(True, totals, combined_rows, run_dir, row_counts)


def _write_sheets(rows: DataFrame, selected_projects: DataFrame, run_dir: str) -> int:
    sheets = with_sheet_names(selected_projects)
    row_count, _ = run_concurrently(
        rows.sparkSession,
        lambda: outputs.write_sheets(
            outputs.build_sheet_rows(rows, sheets), f"{run_dir}/sheets"
        ),
        lambda: outputs.write_sheet_layout(rows, sheets, f"{run_dir}/sheet_layout"),
    )
    return row_count


def _compute_identifier_totals(
    resolved_projects: DataFrame, rows: DataFrame
) -> DataFrame:
    totals = compute_project_totals(rows)
    return lookup(resolved_projects, totals, ["project_id"], "left").select(
        "position",
        "identifier",
        "status",
        "project",
        *(
            F.when(F.col("status") == "ok", F.coalesce(column, F.lit(0))).alias(column)
            for column in totals.columns[1:]
        ),
    )
