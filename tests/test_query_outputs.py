"""Tests that the files written by queries match the DataFrames they return."""

from pathlib import Path

import pytest

from fleetledger.plans.drift.queries import drift_report_csv
from fleetledger.plans.inventory.queries import inventory_dry_run
from fleetledger.plans.merge_requests import queries as merge_requests
from fleetledger.plans.quality.queries import install_time_rejects, snapshot_file_scan
from fleetledger.plans.relational.queries import nested_inventory_export
from fleetledger.scratch import get_shared_folder
from tests.support import read_csv, read_json_lines, collect_sorted_rows


@pytest.fixture
def run(spark, odd_dir):
    """Return a function that runs a query on the edge-case tables and returns its result and new output directories."""

    def run_query(query):
        root = Path(get_shared_folder(spark))
        existing_paths = set(root.iterdir())
        result = query(spark, odd_dir)
        return result, *(
            path
            for path in set(root.iterdir()) - existing_paths
            if not path.name.startswith("scratch")
        )

    return run_query


def stringify_rows(rows):
    return [tuple("" if value is None else str(value) for value in row) for row in rows]


def test_combined_csv_is_ordered_by_line_number(run, any_slicing):
    result, output_dir = run(merge_requests.mr_combined_csv)
    assert read_csv(output_dir / "csv") == (
        tuple(result.columns[1:]),
        stringify_rows(row[1:] for row in collect_sorted_rows(result)),
    )


def test_project_sheets_preserve_row_order(run):
    result, output_dir = run(merge_requests.mr_project_sheets)
    rows = collect_sorted_rows(result)
    rows_by_sheet = {
        path.name.removeprefix("sheet="): read_csv(path)[1]
        for path in output_dir.glob("sheets/sheet=*")
    }
    assert rows_by_sheet == {
        sheet: stringify_rows(row[2:] for row in rows if row[0] == sheet)
        for sheet, *_ in rows
    }


def test_monthly_csv_is_ordered_by_project_month_and_creation_time(run):
    result, output_dir = run(merge_requests.mr_monthly_report)
    header, records = read_csv(output_dir)
    assert sorted(records) == sorted(
        stringify_rows(collect_sorted_rows(result, *header))
    )
    project_sort_keys = [(row[1], row[6]) for row in records if row[0] == "a/b"]
    assert project_sort_keys and project_sort_keys == sorted(project_sort_keys)
    assert [row[0] for row in records] == sorted(row[0] for row in records)


def test_drift_csv_contains_all_rows(run):
    result, output_dir = run(drift_report_csv)
    header, records = read_csv(output_dir / "csv")
    assert (list(header), sorted(records)) == (
        result.columns,
        sorted(stringify_rows(collect_sorted_rows(result))),
    )


def test_nested_export_writes_one_document_per_server(run):
    result, output_dir = run(nested_inventory_export)
    documents = sorted(
        (doc["uuid"], doc["group"], len(doc["packages"]))
        for doc in read_json_lines(output_dir)
    )
    assert documents == collect_sorted_rows(
        result.selectExpr("uuid", "server_group", "size(packages)")
    )


def test_file_scan_quarantines_files_reported_as_malformed_by_dry_run(run):
    (summary,), (_, output_dir) = run(inventory_dry_run), run(snapshot_file_scan)
    quarantined = sorted(
        (reject["file_id"],) for reject in read_json_lines(output_dir / "quarantine")
    )
    assert quarantined == collect_sorted_rows(
        summary.where("status = 'malformed'"), "file_id"
    )


def test_writes_all_rejected_install_times(spark, run):
    result, output_dir = run(install_time_rejects)
    written_df = (
        spark.read.parquet(str(output_dir))
        .select("run_id", "reason", "record_id", "position")
        .distinct()
    )
    assert collect_sorted_rows(
        written_df.groupBy("run_id", "reason").count()
    ) == collect_sorted_rows(result, "run_id", "reason", "entries")
