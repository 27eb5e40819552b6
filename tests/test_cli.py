import json
import os
from datetime import date
from pathlib import Path

import pytest

from fleetledger import schemas
from fleetledger.catalog import all_queries
from fleetledger.cli import main
from tests.support import (
    make_package_entry,
    create_df,
    read_csv,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    create_runs_df,
    server_uuid,
    utc,
)


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit status and returns its stdout."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_command


def write_json(path, document):
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps(document, indent=2))
    return path


def snapshot(path, *server_numbers):
    packages = [make_package_entry("x", installtime="01/02/25 03:00:00 PM EET")]
    return write_json(
        path,
        [
            {"uuid": server_uuid(n), "naam": f"host{n}", "extraPackages": packages}
            for n in server_numbers
        ],
    )


def test_daily_load_retry_export_and_expire_end_to_end(run, store, tmp_path):
    common_args = "--store", store.path(""), "--zone", "eet=2", "--history-detail"
    run(
        "load",
        snapshot(tmp_path / "monday.json", 1, 2),
        "--snapshot-date",
        "2026-01-05",
        *common_args,
    )
    tuesday_args = (
        "load",
        snapshot(tmp_path / "tuesday.json", 2, 3, 4),
        "--snapshot-date",
        "2026-01-06",
        *common_args,
    )
    server_stats = json.loads(run(*tuesday_args))["tables"]["current_servers"]
    assert server_stats == {"written": 3, "removed": 1, "failed": 0, "first_errors": []}
    assert (
        json.loads(run(*tuesday_args, "--run-id", 2))["tables"]["package_history"][
            "written"
        ]
        == 0
    )
    assert {
        time.hour
        for (time,) in collect_sorted_rows(store.read("package_history"), "installtime")
    } == {13}
    assert "host4" in run("table", "current_servers", "--store", store.path(""))

    run(
        "search-export",
        "--store",
        store.path(""),
        "--out",
        tmp_path / "bulk",
        "--documents-per-file",
        2,
    )
    bulk_requests = [
        path.read_text().splitlines()
        for path in (tmp_path / "bulk" / "target=current_servers").iterdir()
    ]
    assert sorted(map(len, bulk_requests)) == [2, 4]
    action, document = map(json.loads, bulk_requests[0][:2])
    assert action == {"index": {"_index": "current_servers", "_id": document["uuid"]}}
    assert document["extraPackages"][0]["installtime"] == "2025-01-02T13:00:00Z"

    expiry_stats = json.loads(
        run("expire", "--store", store.path(""), "--retention-days", 0)
    )
    assert expiry_stats["expired_runs"] == 4
    assert store.read("package_history").isEmpty()


def test_load_rejects_malformed_snapshot(run, store, tmp_path):
    (tmp_path / "nothing.json").touch()
    run("load", tmp_path / "nothing.json", "--store", store.path(""), status=1)
    assert store.tables() == []


def test_inbox_loads_each_file_once_as_separate_run(run, store, tmp_path):
    inbox = tmp_path / "inbox"
    files = [
        snapshot(inbox / "fleet-2026-01-05.json", 1, 2),
        write_json(inbox / "error.json", {"message": "a made-up failure"}),
        snapshot(inbox / "undated.json", 2),
    ]
    for hour, path in enumerate(files):
        os.utime(path, (0, utc(f"2026-01-06T0{hour}:00").timestamp()))
    for _ in range(2):
        run("load", inbox, "--store", store.path(""), "--inbox", "--mode", "current")
    ledger = collect_sorted_rows(
        store.read("load_ledger"),
        "run_id",
        "snapshot_date",
        "servers_removed",
        "servers_stored",
    )
    assert ledger == [(1, date(2026, 1, 5), 0, 2), (2, date(2026, 1, 6), 1, 1)]
    assert store.read("unreadable_input").count() == 1


@pytest.mark.parametrize(
    ("command", "count"), [("load", "late_records"), ("import", "quarantined")]
)
def test_backfill_detects_late_file_for_loaded_run(
    spark, run, store, tmp_path, command, count
):
    create_runs_df(spark, "2026-01-05").write.parquet(str(tmp_path / "runs"))
    partition_dir = tmp_path / "landing" / "run_id=1"
    partition_dir.mkdir(parents=True)
    reported_counts = []
    for number in (1, 2, 2):
        line = json.dumps(
            {"record_id": number, "uuid": server_uuid(number), "naam": "host"}
        )
        (partition_dir / f"{number}.json").write_text(line)
        stdout = run(
            command,
            partition_dir.parent,
            "--runs",
            tmp_path / "runs",
            "--store",
            store.path(""),
        )
        reported_counts.append(json.loads(stdout)[count])
    assert reported_counts == [0, 1, 0]


def test_check_reports_constraint_violations_after_import(run, store, tmp_path):
    servers = [
        {
            "uuid": server_uuid(1),
            "naam": "host",
            "sl": "s" * 21,
            "extraPackages": [make_package_entry("x", "9" * 101)],
        }
    ]
    run("import", write_json(tmp_path / "a.json", servers), "--store", store.path(""))
    assert json.loads(run("check", "--store", store.path(""))) == {
        "servers: lifecycle_status within 20 characters": 1,
        "package_versions: version within 100 characters": 1,
    }


def test_accumulate_retains_servers_missing_from_latest_snapshot(run, store, tmp_path):
    for number in (1, 2):
        run(
            "accumulate",
            snapshot(tmp_path / f"{number}.json", number),
            "--store",
            store.path(""),
        )
    assert collect_sorted_rows(store.read("current_servers"), "naam", "run_id") == [
        ("host1", 1),
        ("host2", 2),
    ]


def test_import_continues_run_ids_from_initial_tables(run, store, odd_dir, tmp_path):
    stdout = run(
        "import",
        snapshot(tmp_path / "a.json", 30),
        "--store",
        store.path(""),
        "--initial",
        odd_dir,
    )
    assert json.loads(stdout) == {"runs": 1, "quarantined": 0}
    assert collect_sorted_rows(
        store.read("servers").where("hostname = 'host30'"), "last_inventory_run"
    ) == [(13,)]
    decommission_stats = [
        json.loads(run("decommission", "--store", store.path(""), "--days", 30))
        for _ in range(2)
    ]
    assert min(decommission_stats[0].values()) > 0 and decommission_stats[1] == {
        "servers": 0,
        "links": 0,
    }


def test_drift_writes_expected_report_columns(run, tmp_path):
    versions = {
        "buckets": [{"key": "2", "doc_count": 30}, {"key": "1", "doc_count": 1}]
    }
    export = write_json(
        tmp_path / "export.json",
        {"buckets": [{"key": "x", "doc_count": 32, "versions": versions}]},
    )
    assert json.loads(run("drift", export, "--csv", tmp_path / "out")) == {"rows": 2}
    assert read_csv(tmp_path / "out") == (
        (
            "package",
            "version",
            "server_count",
            "pct_of_package",
            "total_versions_seen",
            "drift_flag",
        ),
        [("x", "2", "30", "93.75", "2", "YES"), ("x", "1", "1", "3.12", "2", "YES")],
    )


def test_mr_report_from_raw_pages(spark, run, store, tmp_path):
    create_df(spark, schemas.PROJECTS, [(1, "team/app", True)]).write.parquet(
        str(tmp_path / "projects")
    )
    merge_request = {
        "project_id": 1,
        "iid": 4,
        "author": {"username": "ana"},
        "created_at": "2025-03-04T09:15:02Z",
    }
    write_json(tmp_path / "pages" / "1.json", [{**merge_request, "state": "opened"}])
    write_json(tmp_path / "pages" / "2.json", [{**merge_request, "state": "merged"}])
    input_args = "--projects", tmp_path / "projects", "--pages", tmp_path / "pages"

    stdout = run(
        "mr-report",
        "team/app,7",
        *input_args,
        "--out",
        tmp_path / "out",
        "--csv",
        "--store",
        store.path(""),
    )
    assert "not_found" in stdout
    (report_dir,) = Path(tmp_path / "out").iterdir()
    assert [row[:6] for row in read_csv(report_dir / "csv")[1]] == [
        ("team/app", "2025-03", "4", "", "merged", "ana")
    ]
    assert store.read("merge_requests").count() == 1
    run("mr-report", "7", *input_args, "--show", 0, status=1)


def test_stream_processes_available_files_and_fails_on_missing_input(
    spark, run, store, tmp_path
):
    create_records_df(spark, [make_snapshot_record(1, "a", ["x"])]).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream", "rollup", "--records", tmp_path / "inbox", "--store", store.path(""))
    assert collect_sorted_rows(store.read("live_rollup"), "server_count") == [(1,)]
    run(
        "stream",
        "current-servers",
        "--records",
        tmp_path / "inbox",
        "--store",
        store.path(""),
        status=1,
    )


def test_query_lists_queries_and_validates_options(spark, run, odd_dir, tmp_path):
    listing = run("query")
    assert all(name in listing for name in all_queries())
    run(
        "query",
        "top_packages_per_owner",
        "--data",
        odd_dir,
        "--set",
        "count=2",
        "--out",
        tmp_path / "top",
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "top")), "rank")
    ) == {(1,), (2,)}
    run(
        "query",
        "top_packages_per_owner",
        "--data",
        odd_dir,
        "--set",
        "colour=red",
        status=1,
    )
    run(
        "query",
        "mr_merged_year_report",
        "--data",
        odd_dir,
        "--set",
        "since=soon",
        status=1,
    )
