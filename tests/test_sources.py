"""Tests for reading raw JSON input. The malformed documents are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleetledger.plans.drift.report import (
    REPORT_COLUMNS,
    build_drift_buckets,
    build_report_from_exports,
    build_report_from_fleet,
    write_exports,
)
from fleetledger.plans.sightings import get_current_fleet, deduplicate_per_run
from fleetledger.sinks.files import write_json_lines
from fleetledger.sources import snapshots
from fleetledger.sources.drift_exports import read_exports
from fleetledger.sources.merge_requests import scan_fetches, scan_pages
from fleetledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_package_entry,
    create_df,
    collect_sorted_rows,
    settings,
)


def create_files_df(spark, *bodies):
    return create_df(
        spark,
        "file_id bigint, file_path string, body string",
        [(n, "f", b) for n, b in enumerate(bodies)],
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    servers = [
        {
            "uuid": "a",
            "sl": 3,
            "managed": "true",
            "extra_packages": [7, {"name": "x", "version": 12}, None, [{}]],
        },
        {"uuid": "b", "managed": {"yes": 1}, "extra_packages": {"name": "not a list"}},
        {
            "uuid": "c",
            "managed": False,
            "extra_packages": [{"name": "y"}, "text"],
            "Owner": "other key",
        },
    ]
    valid_df, rejected_df = snapshots.scan_files(
        create_files_df(spark, json.dumps(servers))
    )
    assert collect_sorted_rows(
        valid_df,
        "uuid",
        "sl",
        "managed",
        "owner",
        "extra_packages.name",
        "extra_packages.version",
    ) == [
        ("a", "3", True, None, (None, "x", None, None), (None, "12", None, None)),
        ("b", None, None, None, (), ()),
        ("c", None, False, None, ("y", None), (None, None)),
    ]
    assert rejected_df.isEmpty()


def test_rejects_entire_file_unless_single_array_of_objects(spark):
    malformed = [
        "",
        "{}",
        '[{"uuid": "a"}, 1]',
        '[{"uuid": "a"}] tail',
        "[{}], [{}]",
        '[{}], [{"_seal": 1}]]',
        "[{},]",
    ]
    valid_df, rejected_df = snapshots.scan_files(
        create_files_df(spark, *malformed, "[]", '[{"uuid": "old", "uuid": "new"}]')
    )
    assert collect_sorted_rows(rejected_df, "file_id", "reason", "text") == [
        (n, "malformed", body) for n, body in enumerate(malformed)
    ]
    assert collect_sorted_rows(valid_df, "uuid") == [("new",)]


def test_assigns_record_ids_by_file_and_position(spark, tmp_path):
    (tmp_path / "b site.json").write_text(
        json.dumps([{"uuid": "third", "extraPackages": [{"name": "x"}]}])
    )
    (tmp_path / "a.json").write_text(
        json.dumps([{"uuid": "first"}, {"uuid": "second"}], indent=2)
    )
    (tmp_path / "zero bytes.json").touch()
    valid_df, rejected_df = snapshots.scan_snapshot(spark, str(tmp_path), run_id=9)
    expected = [(1, 9, "first", ()), (2, 9, "second", ()), (3, 9, "third", ("x",))]
    assert (
        collect_sorted_rows(
            valid_df, "record_id", "run_id", "uuid", "extra_packages.name"
        )
        == expected
    )
    ((path, reason),) = collect_sorted_rows(rejected_df, "file_path", "reason")
    assert path.endswith("bytes.json") and reason == "malformed"


def test_large_file_body_is_not_copied_per_server(spark):
    servers = [
        {
            "uuid": str(n),
            "extra_packages": [make_package_entry(f"package{k}") for k in range(15)],
        }
        for n in range(6000)
    ]
    valid_df, _ = snapshots.scan_files(create_files_df(spark, json.dumps(servers)))
    assert collect_sorted_rows(
        valid_df.selectExpr("count(*)", "sum(size(extra_packages))")
    ) == [(6000, 90_000)]


def test_runs_and_fetches_round_trip_through_json_lines(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    snapshots.write_runs_as_json_lines(tables.records, str(tmp_path / "runs"))
    write_json_lines(tables.merge_requests, str(tmp_path / "fetches"))
    records_df = snapshots.scan_runs(spark, str(tmp_path / "runs")).rows
    # A null array is read back as an empty array, and a null element as a struct of nulls.
    expected = [
        (*row[:-1], tuple(item or (None,) * 5 for item in row[-1] or ()))
        for row in collect_sorted_rows(tables.records)
    ]
    assert collect_sorted_rows(records_df, *tables.records.columns) == expected
    filtered_df = snapshots.scan_runs(
        spark, str(tmp_path / "runs"), after=9, also=[2]
    ).rows
    assert set(collect_sorted_rows(filtered_df, "run_id")) == {(2,), (11,), (12,)}
    assert collect_sorted_rows(
        scan_fetches(spark, str(tmp_path / "fetches")).rows
    ) == collect_sorted_rows(tables.merge_requests)


def test_json_array_and_multi_split_json_lines_yield_same_rows(spark, tmp_path):
    edge_cases = [
        {"extraPackages": [make_package_entry("x"), 7], "managed": "true"},
        {"sl": 3, "extra_packages": None, "managed": "so"},
    ]
    servers = [
        {"record_id": n + 1, "uuid": str(n), **edge_cases[n % 2]} for n in range(300)
    ]
    jsonl_path = tmp_path / "runs" / "run_id=5" / "servers.jsonl"
    jsonl_path.parent.mkdir(parents=True)
    jsonl_path.write_text("\n\n".join(map(json.dumps, servers)))
    (tmp_path / "servers.json").write_text(json.dumps(servers, indent=2))

    array_rows = collect_sorted_rows(
        snapshots.scan_snapshot(spark, str(tmp_path / "servers.json"), 5).rows
    )
    assert array_rows[0][-3:] == (
        True,
        None,
        (tuple(make_package_entry("x").values()), (None,) * 5),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            collect_sorted_rows(snapshots.scan_snapshot(spark, str(jsonl_path), 5).rows)
            == array_rows
        )
        assert (
            collect_sorted_rows(snapshots.scan_runs(spark, str(tmp_path / "runs")).rows)
            == array_rows
        )


def test_rejected_lines_include_run_id(spark, tmp_path):
    (tmp_path / "run_id=3").mkdir()
    (tmp_path / "run_id=3" / "a.json").write_text(
        '{"record_id": 1, "group": "web"}\n{"record_id": 2, "uu\n{"uuid": "x"}\n'
    )
    valid_df, rejected_df = snapshots.scan_runs(spark, str(tmp_path))
    assert collect_sorted_rows(valid_df, "run_id", "record_id", "server_group") == [
        (3, 1, "web")
    ]
    assert collect_sorted_rows(rejected_df, "run_id", "reason") == [
        (3, "malformed"),
        (3, "no valid record_id"),
    ]


def test_rejects_merge_requests_without_integer_keys(spark):
    page = [
        {"project_id": 1, "iid": iid, "author": "not an object"}
        for iid in (5, "5", 5.0, 2**63, None)
    ]
    valid_df, rejected_df = scan_pages(
        create_files_df(spark, json.dumps(page), "<html>")
    )
    assert collect_sorted_rows(valid_df, "iid", "author") == [(5, None)]
    expected = [(0, position, "no valid iid") for position in (2, 3, 4, 5)] + [
        (1, None, "malformed")
    ]
    assert collect_sorted_rows(rejected_df, "file_id", "position", "reason") == expected


def test_report_from_exports_matches_report_from_fleet(spark, odd_dir, tmp_path):
    records_df = Tables(spark, odd_dir).records
    export_dir = str(tmp_path / "exports")
    write_exports(build_drift_buckets(deduplicate_per_run(records_df)), export_dir)
    report_df = build_report_from_exports(
        read_exports(spark, export_dir).where("export_id = 12")
    )
    assert_same_rows(
        collect_sorted_rows(report_df, *REPORT_COLUMNS),
        collect_sorted_rows(build_report_from_fleet(get_current_fleet(records_df))),
    )


def test_malformed_export_raises(spark, tmp_path):
    (tmp_path / "export.json").write_text('{"buckets": [{"key": "a", "doc_count": ')
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="FAILED_READ_FILE|MALFORMED"
    ):
        read_exports(spark, str(tmp_path), one_per_file=True).collect()
