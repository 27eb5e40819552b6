"""Merge request jobs that run on a directory of input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.dates import utc_date
from fleetledger.plans.merge_requests import (
    flow,
    outputs,
    people,
    prediction,
    projects,
    report,
)
from fleetledger.plans.merge_requests.report import ReportOptions, get_latest_fetches
from fleetledger.plans.merge_requests.run import CodeHostData, OutputOptions, run_report
from fleetledger.plans.merge_requests.table import (
    get_merge_request_table,
    sync_merge_requests,
)
from fleetledger.scratch import new_job_path, materialize
from fleetledger.session import run_concurrently
from fleetledger.sinks.files import write_json_lines
from fleetledger.sinks.store import Store
from fleetledger.sources import json_files
from fleetledger.sources.merge_requests import scan_approvals, scan_fetches, scan_pages
from fleetledger.sources.tables import Tables

log = logging.getLogger(__name__)


def mr_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed result pages into one row per merge request and quarantine malformed input."""
    work_dir = new_job_path(spark, "page-scan")
    json_files.write_body_files(
        Tables(spark, data_dir).landed_files.where("feed = 'mr_page'"),
        f"{work_dir}/landing",
    )
    scan = scan_pages(
        json_files.read_bodies(spark, f"{work_dir}/landing", may_be_empty=False)
    )
    write_json_lines(scan.rejects, f"{work_dir}/quarantine")
    return report.deduplicate_listings(scan.rows)


def project_list_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the requested projects by id or path, recording their order and flagging those to skip."""
    tables = Tables(spark, data_dir)
    return projects.resolve_projects(tables.project_requests, tables.projects)


def project_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a valid, unique sheet name for every readable requested project."""
    selected_projects = materialize(
        projects.filter_readable_projects(project_list_resolve(spark, data_dir))
    )
    return projects.with_sheet_names(selected_projects).select(
        "position", "project", "sheet"
    )


def mr_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every project's merge requests by month, including who merged and approved them."""
    return _report_on_all_projects(
        Tables(spark, data_dir), ReportOptions(approvals=True)
    )


def mr_merged_year_report(
    spark: SparkSession,
    data_dir: str,
    state: str = "all",
    group_by: str = "merged",
    since: str | None = "2025-01-01",
    until: str | None = "2025-12-31",
) -> DataFrame:
    """Write and return the requests merged in a date range, by merge month and with their approvers."""
    date_bounds = [date.fromisoformat(day) if day else None for day in (since, until)]
    return _report_on_all_projects(
        Tables(spark, data_dir),
        ReportOptions(state, group_by, *date_bounds, approvals=True),
    )


def mr_status_listing(
    spark: SparkSession, data_dir: str, since: str = "2026-01-01"
) -> DataFrame:
    """List recently updated merge requests by month, with merge details for the merged ones."""
    options = ReportOptions(
        group_by="updated", since=date.fromisoformat(since), approvals=True
    )
    return report.build_status_listing(_rows(Tables(spark, data_dir), options))


def mr_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merge requests per project and month, for every grouping date and state filter."""
    return report.month_counts(
        get_latest_fetches(Tables(spark, data_dir).merge_requests)
    )


def sheet_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the display width of each report column, per project."""
    return outputs.compute_column_widths(
        _rows(Tables(spark, data_dir), ReportOptions(approvals=True))
    )


def mr_combined_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sorted CSV for all requested projects and return its rows with their ``line`` number."""
    work_dir = new_job_path(spark, "combined-csv")
    resolved_projects = materialize(project_list_resolve(spark, data_dir))
    selected_projects = projects.filter_readable_projects(resolved_projects)
    combined_rows = outputs.build_combined_rows(
        _rows(Tables(spark, data_dir), ReportOptions(), selected_projects),
        selected_projects,
    )
    numbered_rows, _ = run_concurrently(
        spark,
        lambda: outputs.write_combined_with_line_numbers(
            combined_rows, f"{work_dir}/csv"
        ),
        lambda: outputs.write_skipped_projects(
            resolved_projects, f"{work_dir}/skipped"
        ),
    )
    return numbered_rows


def mr_project_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sheet of merged requests for each requested project and return the sheet rows."""
    work_dir = new_job_path(spark, "project-sheets")
    resolved_projects = materialize(project_list_resolve(spark, data_dir))
    selected_projects = projects.filter_readable_projects(resolved_projects)
    options = ReportOptions(state="merged", group_by="merged", approvals=True)
    rows, sheets, _ = run_concurrently(
        spark,
        lambda: materialize(_rows(Tables(spark, data_dir), options, selected_projects)),
        lambda: projects.with_sheet_names(selected_projects),
        lambda: outputs.write_skipped_projects(
            resolved_projects, f"{work_dir}/skipped"
        ),
    )
    return outputs.write_sheets_with_row_numbers(
        outputs.build_sheet_rows(rows, sheets), f"{work_dir}/sheets"
    )


def mr_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earlier syncs, upsert the latest one, and return the typed merge request table."""
    tables = Tables(spark, data_dir)
    table = get_merge_request_table(Store(spark, new_job_path(spark, "table-sync")))
    fetch_date = utc_date(F.col("fetched_at"))
    is_latest = fetch_date == F.lit(
        tables.merge_requests.agg(F.max(fetch_date)).first()[0]
    )
    for batch_filter in (~is_latest, is_latest):
        sync_merge_requests(
            table,
            tables.merge_requests.where(batch_filter),
            tables.approvals,
            tables.projects,
        )
    return table.read().drop("fetched_at")


def mr_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report from landed JSON to CSV, sheet and table outputs, and return per-project totals."""
    tables = Tables(spark, data_dir)
    work_dir = new_job_path(spark, "report-run")

    def land_and_scan(
        df: DataFrame,
        feed: str,
        scan_fn: Callable[[SparkSession, str], json_files.Scan],
    ) -> DataFrame:
        write_json_lines(df, f"{work_dir}/landing/{feed}")
        scan = scan_fn(spark, f"{work_dir}/landing/{feed}")
        write_json_lines(scan.rejects, f"{work_dir}/quarantine/{feed}")
        return scan.rows

    fetches, approvals = run_concurrently(
        spark,
        lambda: land_and_scan(tables.merge_requests, "merge_requests", scan_fetches),
        lambda: land_and_scan(tables.approvals, "approvals", scan_approvals),
    )
    output_options = OutputOptions(
        work_dir,
        csv=True,
        sheets=True,
        table=get_merge_request_table(Store(spark, f"{work_dir}/store")),
    )
    host_data = CodeHostData(tables.projects, fetches, approvals)
    return run_report(
        host_data,
        tables.project_requests,
        ReportOptions(approvals=True),
        output_options,
    ).totals


def mr_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from creation to merge, per project and month."""
    return flow.compute_lead_times(
        get_latest_fetches(Tables(spark, data_dir).merge_requests)
    )


def mr_open_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and age of each project's open merge request backlog at every month end."""
    return flow.compute_open_backlog(Tables(spark, data_dir).merge_requests)


def mr_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state transitions, including reopenings, that upserts to the table would overwrite."""
    return flow.detect_state_changes(Tables(spark, data_dir).merge_requests)


def mr_namespace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up merge request totals to every level of the namespace hierarchy."""
    tables = Tables(spark, data_dir)
    return flow.compute_namespace_totals(
        get_latest_fetches(tables.merge_requests), tables.projects
    )


def mr_approval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each merged request was approved by someone other than its author."""
    return people.audit_approvals(*_load_requests_and_approvals(spark, data_dir))


def mr_contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merge requests each user authored, merged and approved per month, across projects."""
    return people.compute_contributor_activity(
        *_load_requests_and_approvals(spark, data_dir)
    )


def mr_review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's approvals are among its top approvers."""
    return people.compute_approval_concentration(
        get_latest_fetches(Tables(spark, data_dir).approvals)
    )


def reviewer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank in the author-to-approver graph."""
    return people.compute_approver_pagerank(
        *_load_requests_and_approvals(spark, data_dir)
    )


def mr_merge_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01"
) -> DataFrame:
    """Predict the merge probability of each request created since ``cutoff`` and log the evaluation metrics."""
    merge_requests = get_latest_fetches(Tables(spark, data_dir).merge_requests)
    predictions = materialize(
        prediction.predict_merges(merge_requests, date.fromisoformat(cutoff))
    )
    log.info(
        "merge prediction quality: %s", prediction.evaluate_predictions(predictions)
    )
    return predictions


def _rows(
    tables: Tables, options: ReportOptions, selected_projects: DataFrame | None = None
) -> DataFrame:
    return report.build_report_rows(
        tables.merge_requests, tables.approvals, options, selected_projects
    )


def _report_on_all_projects(tables: Tables, options: ReportOptions) -> DataFrame:
    rows = materialize(
        report.with_project_path(_rows(tables, options), tables.projects)
    )
    outputs.write_all_projects(rows, new_job_path(tables.spark, "monthly-report"))
    return rows.select("project_id", *outputs.CSV_COLUMNS)


def _load_requests_and_approvals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return get_latest_fetches(tables.merge_requests), get_latest_fetches(
        tables.approvals
    )
