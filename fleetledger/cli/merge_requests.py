"""CLI command for the merge-request report."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetledger import schemas
from fleetledger.cli.common import AddParser, add_command, print_json
from fleetledger.plans.merge_requests.outputs import COMBINED_ORDER, CSV_COLUMNS
from fleetledger.plans.merge_requests.projects import parse_project_requests
from fleetledger.plans.merge_requests.report import (
    GROUPINGS,
    STATES,
    ReportOptions,
    pages_to_fetches,
)
from fleetledger.plans.merge_requests.run import CodeHostData, OutputOptions, run_report
from fleetledger.plans.merge_requests.table import (
    DEFAULT_TABLE,
    get_merge_request_table,
)
from fleetledger.scratch import new_job_path
from fleetledger.sinks.files import write_json_lines
from fleetledger.sinks.store import Store
from fleetledger.sources.json_files import Scan, read_bodies
from fleetledger.sources.merge_requests import scan_approvals, scan_fetches, scan_pages

log = logging.getLogger(__name__)


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "mr-report", report)
    parser.add_argument(
        "project", nargs="+", help="ids or paths; a value may list several with commas"
    )

    inputs = parser.add_argument_group("what was fetched from the code host")
    inputs.add_argument(
        "--projects", required=True, metavar="PARQUET", help="the table of projects"
    )
    mr_source = inputs.add_mutually_exclusive_group(required=True)
    mr_source.add_argument(
        "--fetches", metavar="FOLDER", help="merge requests as JSON Lines"
    )
    mr_source.add_argument(
        "--pages", metavar="FOLDER", help="merge requests as raw result pages"
    )
    inputs.add_argument(
        "--approvals",
        metavar="FOLDER",
        help="approvals as JSON Lines; fills approved_by",
    )

    selection = parser.add_argument_group("selection")
    selection.add_argument("--state", choices=("all", *STATES), default="all")
    selection.add_argument(
        "--group-by",
        choices=GROUPINGS,
        default="created",
        help="the date that decides the month",
    )
    selection.add_argument(
        "--since", type=date.fromisoformat, help="the first such date to keep"
    )
    selection.add_argument(
        "--until", type=date.fromisoformat, help="the last such date to keep"
    )

    outputs = parser.add_argument_group("outputs")
    outputs.add_argument(
        "--out", metavar="FOLDER", help="where each run makes a folder for its files"
    )
    outputs.add_argument(
        "--csv", action="store_true", help="write one CSV for all projects"
    )
    outputs.add_argument(
        "--sheets", action="store_true", help="write a sheet per project"
    )
    outputs.add_argument("--store", help="upsert the rows into a table in this folder")
    outputs.add_argument(
        "--table", default=DEFAULT_TABLE, help="the name of that table"
    )
    outputs.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows and totals to print",
    )


def report(spark: SparkSession, args: Namespace) -> int:
    """Report merge requests by month for the given projects, as CSV, sheets or a table."""
    options = ReportOptions(
        args.state,
        args.group_by,
        args.since,
        args.until,
        approvals=bool(args.approvals),
    )
    if args.pages:
        fetches = pages_to_fetches(
            _get_valid_rows(scan_pages(read_bodies(spark, args.pages)))
        )
    else:
        fetches = _get_valid_rows(scan_fetches(spark, args.fetches))
    approvals = (
        _get_valid_rows(scan_approvals(spark, args.approvals))
        if args.approvals
        else None
    )
    host_data = CodeHostData(
        spark.read.schema(schemas.PROJECTS).parquet(args.projects), fetches, approvals
    )
    table = (
        get_merge_request_table(Store(spark, args.store), args.table)
        if args.store
        else None
    )
    output_options = OutputOptions(args.out, args.csv, args.sheets, table)

    result = run_report(
        host_data, parse_project_requests(spark, args.project), options, output_options
    )
    if args.show:
        result.rows.orderBy(*COMBINED_ORDER).select(*CSV_COLUMNS).show(
            args.show, truncate=60
        )
        result.totals.orderBy("position").show(args.show, truncate=False)
    print_json(
        {
            "succeeded": result.succeeded,
            "folder": result.folder,
            "written": result.written,
        }
    )
    return 0 if result.succeeded else 1


def _get_valid_rows(scan: Scan) -> DataFrame:
    if not scan.rejects.isEmpty():
        quarantine_path = new_job_path(scan.rows.sparkSession, "quarantine")
        write_json_lines(scan.rejects, quarantine_path)
        log.warning("some input is unreadable and was set aside in %s", quarantine_path)
    return scan.rows
