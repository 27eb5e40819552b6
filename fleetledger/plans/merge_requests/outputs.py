"""Report file outputs: one combined CSV, and one sheet per project as a directory of CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import (
    positions_to_row_numbers,
    sort_with_row_numbers,
    with_sort_positions,
)
from fleetledger.plans.merge_requests.report import REPORT_FIELDS, ROW_ORDER
from fleetledger.scratch import checkpoint_in_order
from fleetledger.sinks.files import sort_for_partitioned_write, write_csv

log = logging.getLogger(__name__)

CSV_COLUMNS = ("project", "month", *REPORT_FIELDS)
COMBINED_ORDER = ("position", *ROW_ORDER)

# Sheet header, placeholder text for empty sheets, and column width padding and limits.
SHEET_HEADER = ("Month", *REPORT_FIELDS)
EMPTY_SHEET = "(no merge requests matched the given filters)"
WIDTH_PADDING, MIN_WIDTH, MAX_WIDTH = 2, 10, 60


def build_combined_rows(rows: DataFrame, selected_projects: DataFrame) -> DataFrame:
    """Join report rows to the selected projects, adding ``position`` and the ``project`` name."""
    return lookup(rows, selected_projects, ["project_id"])


def write_combined(combined_rows: DataFrame, path: str) -> int:
    """Write :func:`build_combined_rows` output sorted by requested project order, month and creation time."""
    return write_csv(combined_rows, path, CSV_COLUMNS, COMBINED_ORDER)


def write_combined_with_line_numbers(combined_rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_combined`, but return the rows with their ``line`` number, reusing the same sort."""
    numbered_rows = sort_with_row_numbers(combined_rows, COMBINED_ORDER, "line")
    write_csv(numbered_rows, path, CSV_COLUMNS, order=())
    return numbered_rows.select("line", *CSV_COLUMNS)


def write_all_projects(rows: DataFrame, path: str) -> int:
    """Write report rows that have a ``project`` column, sorted by project, month and creation time."""
    return write_csv(rows, path, CSV_COLUMNS, ["project", "project_id", *ROW_ORDER])


def build_sheet_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Assign rows to their ``sheet``. An empty sheet gets one row with placeholder text in ``month``."""
    sheets = sheets.select("project_id", "sheet")
    empty_sheets = sheets.join(
        rows.select("project_id").distinct(), "project_id", "left_anti"
    )
    placeholder_rows = empty_sheets.withColumn("month", F.lit(EMPTY_SHEET))
    return lookup(rows, sheets, ["project_id"]).unionByName(
        placeholder_rows, allowMissingColumns=True
    )


def write_sheets(sheet_rows: DataFrame, path: str) -> int:
    """Write :func:`build_sheet_rows` output in row order, partitioned into ``sheet=<name>`` directories."""
    month_col, *other_sort_cols = ROW_ORDER
    output_df = sheet_rows.withColumnRenamed(month_col, SHEET_HEADER[0])
    return write_csv(
        output_df,
        path,
        SHEET_HEADER,
        [SHEET_HEADER[0], *other_sort_cols],
        folder_per="sheet",
    )


def write_sheets_with_row_numbers(sheet_rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_sheets`, but return the rows with their per-sheet ``row_no``, reusing the same sort."""
    sorted_df = checkpoint_in_order(
        with_sort_positions(
            sort_for_partitioned_write(sheet_rows, "sheet", ROW_ORDER), "row_no"
        )
    )
    # Checkpointing drops the sort order metadata, so the writer would otherwise re-sort by sheet alone.
    output_df = sorted_df.sortWithinPartitions("sheet", "row_no").withColumnRenamed(
        "month", SHEET_HEADER[0]
    )
    write_csv(output_df, path, SHEET_HEADER, order=(), folder_per="sheet")
    return positions_to_row_numbers(sorted_df, ["sheet"], "row_no").select(
        "sheet", "row_no", "month", *REPORT_FIELDS
    )


def compute_column_widths(rows: DataFrame) -> DataFrame:
    """Compute the ``longest`` text length (header included) and display ``width`` per project and sheet column."""
    length_aggs = [
        F.greatest(
            F.max(F.length(F.col(header.lower()).cast("string"))), F.lit(len(header))
        ).alias(header)
        for header in SHEET_HEADER
    ]
    max_lengths = (
        rows.groupBy("project_id")
        .agg(*length_aggs)
        .unpivot("project_id", list(SHEET_HEADER), "header", "longest")
    )
    width = F.least(
        F.greatest(F.col("longest") + WIDTH_PADDING, F.lit(MIN_WIDTH)), F.lit(MAX_WIDTH)
    )
    return max_lengths.withColumn("width", width)


def write_sheet_layout(rows: DataFrame, sheets: DataFrame, path: str) -> int:
    """Write the workbook layout: the sheets in order, with column widths for the non-empty ones."""
    widths = (
        compute_column_widths(rows)
        .groupBy("project_id")
        .pivot("header", list(SHEET_HEADER))
        .max("width")
    )
    layout = sheets.join(widths, "project_id", "left")
    return write_csv(layout, path, ["sheet", "project", *SHEET_HEADER], ["position"])


def write_skipped_projects(resolved_projects: DataFrame, path: str) -> int:
    """Write the unknown or forbidden project identifiers and return their count."""
    skipped_count = write_csv(
        resolved_projects.where("status != 'ok'"),
        path,
        ["identifier", "status"],
        ["position"],
    )
    if skipped_count:
        log.warning("skipped %d project(s), listed in %s", skipped_count, path)
    return skipped_count
