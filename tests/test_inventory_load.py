import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetledger.plans import runs as run_batches
from fleetledger.plans.inventory.ledger import load_ledger
from fleetledger.plans.inventory.load import (
    LoadOptions,
    upsert_snapshots,
    load_snapshots,
    load_tables,
)
from fleetledger.plans.inventory.search_export import (
    export_changes,
    build_search_documents,
)
from fleetledger.plans.inventory.tables import (
    PACKAGES,
    SERVER_HISTORY,
    SERVERS,
    HistoryTable,
    expire_history,
)
from fleetledger.plans.quarantine import InvalidInputError
from fleetledger.sinks.store import Store
from fleetledger.sources.json_files import Scan
from tests.support import (
    make_package_entry,
    create_df,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    create_runs_df,
    utc,
)

DAYS = ("2026-01-01", "2026-01-01", "2026-01-02")
RECORDS = [
    make_snapshot_record(1, "a", ["x", "y"]),
    make_snapshot_record(1, "b", ["x"]),
    make_snapshot_record(1, None, ["x"]),
    make_snapshot_record(2, "a", [make_package_entry("x", "2")]),
    make_snapshot_record(2, None, ["x"]),
    make_snapshot_record(
        3, "a", [make_package_entry("x", "2"), make_package_entry("x", "2")]
    ),
    make_snapshot_record(3, "c", None),
]
EXPECTED_LEDGER = [
    (1, date(2026, 1, 1), 3, 4, 1, 0, 0, 3, 4),
    (2, date(2026, 1, 1), 2, 2, 1, 0, 0, 4, 5),
    (3, date(2026, 1, 2), 2, 2, 1, 3, 4, 2, 1),
]


def make_scan(spark, records, reject_run_ids=()):
    rejects = [
        (run_id, f"file{n}", "malformed", "<html>")
        for n, run_id in enumerate(reject_run_ids)
    ]
    schema = "run_id bigint, file_path string, reason string, text string"
    return Scan(create_records_df(spark, records), create_df(spark, schema, rejects))


def read_all_tables(store):
    return {table: collect_sorted_rows(store.read(table)) for table in store.tables()}


def test_incremental_load_matches_single_batch_load(spark, store, tmp_path):
    scan = make_scan(spark, RECORDS)
    reports = [
        load_snapshots(store, scan, create_runs_df(spark, *DAYS[:count])).tables
        for count in (1, 2, 3)
    ]
    assert [(r[SERVERS.name].removed, r[PACKAGES.name].removed) for r in reports] == [
        (0, 0),
        (0, 0),
        (3, 4),
    ]
    assert collect_sorted_rows(load_ledger(store).read()) == EXPECTED_LEDGER
    assert collect_sorted_rows(store.read(SERVERS.name), "uuid", "package_count") == [
        ("a", 2),
        ("c", 0),
    ]
    assert collect_sorted_rows(store.read(PACKAGES.name), "doc_id") == [
        ("a_x_2_1_x86_64",)
    ]

    batch_store = Store(spark, str(tmp_path / "together"))
    batch_report = load_snapshots(
        batch_store, scan, create_runs_df(spark, *DAYS)
    ).tables
    assert read_all_tables(batch_store) == read_all_tables(store)
    for name, written, removed in ((SERVERS.name, 7, 3), (PACKAGES.name, 8, 4)):
        assert (
            sum(report[name].written for report in reports)
            == batch_report[name].written
            == written
        )
        assert batch_report[name].removed == removed


def test_interrupted_load_resumes_without_losing_or_duplicating_runs(
    spark, store, monkeypatch
):
    scan = make_scan(spark, RECORDS)
    runs_df = create_runs_df(spark, *DAYS)
    original_load = HistoryTable.load

    def fail_on_second_batch(table, store, records, batch):
        written = original_load(table, store, records, batch)
        if batch.last.run_id == 3:
            raise OSError("lost the cluster")
        return written

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(run_batches, "MAX_BATCH_RUNS", 2)
        patched.setattr(HistoryTable, "load", fail_on_second_batch)
        load_snapshots(store, scan, runs_df)
    reopened_store = Store(spark, store.path(""))
    assert reopened_store.read(SERVERS.name).count() == 4

    load_snapshots(reopened_store, scan, runs_df)
    final_tables = read_all_tables(reopened_store)
    assert final_tables["load_ledger"] == EXPECTED_LEDGER
    assert [row[0] for row in final_tables["rollup_history"]] == [1, 2, 3]
    load_snapshots(reopened_store, scan, runs_df)
    assert read_all_tables(reopened_store) == final_tables


def test_ledger_is_correct_across_multiple_batches(spark, store):
    days = [str(date(2026, 1, 1) + timedelta(days=n // 7)) for n in range(65)]
    scan = make_scan(
        spark, [make_snapshot_record(n, f"server{n}", ["x"]) for n in range(1, 66)]
    )
    load_snapshots(
        store, scan, create_runs_df(spark, *days), LoadOptions(mode="current")
    )
    expected = [(n + 1, 7 if n and n % 7 == 0 else 0, n % 7 + 1) for n in range(65)]
    assert (
        collect_sorted_rows(
            load_ledger(store).read(), "run_id", "servers_removed", "packages_stored"
        )
        == expected
    )


def test_load_modes_track_progress_independently(spark, store):
    scan = make_scan(spark, RECORDS)
    runs_df = create_runs_df(spark, *DAYS)
    history_report = load_snapshots(
        store,
        scan,
        runs_df,
        LoadOptions(mode="history", history_detail=True, server_history=True),
    )
    written = {name: report.written for name, report in history_report.tables.items()}
    assert written == {"rollup_history": 3, "server_history": 7, "package_history": 8}
    assert SERVERS.name not in store.tables()

    combined_report = load_snapshots(
        store, scan, runs_df, LoadOptions(table_names={SERVERS.name: "hosts"})
    )
    assert {
        name: report.written for name, report in combined_report.tables.items()
    } == {"hosts": 7, PACKAGES.name: 8, "rollup_history": 0}


def test_recreate_resets_only_current_tables(spark, store):
    scan = make_scan(spark, RECORDS)
    runs_df = create_runs_df(spark, *DAYS)
    load_snapshots(store, scan, runs_df.where("run_id = 1"))
    load_snapshots(store, scan, runs_df.where("run_id = 2"), LoadOptions(recreate=True))
    assert collect_sorted_rows(store.read(SERVERS.name), "uuid", "run_id") == [
        (None, 2),
        ("a", 2),
    ]
    assert collect_sorted_rows(store.read("rollup_history"), "run_id") == [(1,), (2,)]


def test_backdated_run_deletes_newer_rows_and_empty_run_deletes_all(spark, store):
    records_df = create_records_df(
        spark, [make_snapshot_record(1, "newer"), make_snapshot_record(2, "older")]
    )
    runs_df = create_runs_df(spark, "2026-01-05", "2026-01-04", "2026-01-06")
    for last_run_id, expected in ((1, [("newer",)]), (2, [("older",)]), (3, [])):
        load_tables(
            store, [SERVERS], records_df, runs_df.where(F.col("run_id") <= last_run_id)
        )
        assert collect_sorted_rows(store.read(SERVERS.name), "uuid") == expected


def test_dry_run_reports_counts_and_samples_without_writing(spark, store):
    records = [
        *RECORDS,
        make_snapshot_record(
            3, "d", [make_package_entry("x", installtime="01/02/25 03:04:05 PM XYZ")]
        ),
        make_snapshot_record(99, "no run"),
    ]
    report = load_snapshots(
        store,
        make_scan(spark, records),
        create_runs_df(spark, *DAYS),
        LoadOptions(dry_run=True),
    )
    assert report.parsed == {
        "servers": 8,
        "package_rows": 9,
        "rollup_buckets": 3,
        "time_warnings": 1,
        "unreadable": 0,
    }
    assert list(report.samples) == ["server", "package", "rollup"]
    assert not Path(store.path("")).exists()


def test_unreadable_input_is_quarantined_and_first_five_errors_are_reported(
    spark, store
):
    report = load_snapshots(
        store, make_scan(spark, RECORDS, [3] * 7), create_runs_df(spark, *DAYS)
    ).tables[SERVERS.name]
    assert (report.written, report.failed, len(report.first_errors)) == (7, 7, 5)
    assert "file0" in report.first_errors[0]
    assert store.read("unreadable_input").count() == 7


@pytest.mark.parametrize(
    ("records", "strict"),
    [(RECORDS, True), (RECORDS[:5], False)],
    ids=["strict", "nothing readable"],
)
def test_rejected_run_creates_no_tables(spark, store, records, strict):
    with pytest.raises(InvalidInputError):
        load_snapshots(
            store,
            make_scan(spark, records, [3]),
            create_runs_df(spark, *DAYS),
            LoadOptions(strict=strict),
        )
    assert store.tables() == []


@pytest.mark.parametrize("options", [{"mode": "all"}, {"retention_days": -1}])
def test_invalid_options_raise_value_error(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


def test_history_is_appended_and_expired_without_rewriting_other_runs(spark, store):
    records_df = create_records_df(spark, RECORDS)
    runs_df = create_runs_df(spark, "2026-01-01", "2026-01-02", "2026-01-12")
    load_tables(store, [SERVER_HISTORY], records_df, runs_df.where("run_id < 3"))
    expired_dir, retained_dir = (
        Path(store.path(part.folder)) for part in store.parts(SERVER_HISTORY.name)
    )
    original_mtimes = {path: path.stat().st_mtime_ns for path in retained_dir.iterdir()}

    load_tables(store, [SERVER_HISTORY], records_df, runs_df)
    assert store.read_files(SERVER_HISTORY.name).count() == 7
    reopened_store = Store(spark, f"file://{store.path('')}")
    expired_counts = [
        expire_history(
            reopened_store, [SERVER_HISTORY.name], 10, utc("2026-01-12T02:00")
        )
        for _ in range(2)
    ]
    assert store.read_files(SERVER_HISTORY.name).count() == 4
    assert expired_counts == [1, 0]
    assert collect_sorted_rows(store.read(SERVER_HISTORY.name), "run_id") == [
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert not expired_dir.exists()
    assert {
        path: path.stat().st_mtime_ns for path in retained_dir.iterdir()
    } == original_mtimes


def test_upsert_deletes_rows_only_with_recreate(spark, store):
    records_df = create_records_df(spark, RECORDS)
    upsert_snapshots(store, records_df.where("run_id = 1"))
    reports = upsert_snapshots(store, records_df.where("run_id = 3")).tables
    assert {name: report.written for name, report in reports.items()} == {
        SERVERS.name: 2,
        PACKAGES.name: 2,
    }
    upsert_snapshots(store, records_df.where("run_id = 3"), recreate=True)
    assert collect_sorted_rows(store.read(SERVERS.name), "uuid") == [("a",), ("c",)]


def test_each_table_reports_failed_rows_for_malformed_line(spark, store):
    # Synthetic truncated JSON line.
    text = json.dumps(make_snapshot_record(1, "z", ["x", "y", "w"]))[:-9]
    rows_df, rejects_df = make_scan(spark, RECORDS, [1])
    report = load_snapshots(
        store,
        Scan(rows_df, rejects_df.withColumn("text", F.lit(text))),
        create_runs_df(spark, *DAYS),
    )
    assert ([table.failed for table in report.tables.values()], report.unreadable) == (
        [1, 3, 0],
        1,
    )


def test_load_warns_about_unparseable_install_times(spark, store):
    times = ["01/02/25 03:04:05 PM EET", "13/02/25 03:04:05 PM UTC", "1700000000", ""]
    scan = make_scan(
        spark,
        [
            make_snapshot_record(
                1, "a", [make_package_entry("x", installtime=text) for text in times]
            )
        ],
    )
    assert [
        load_snapshots(store, scan, create_runs_df(spark, DAYS[0])).time_warnings
        for _ in range(2)
    ] == [2, 0]
    warnings = collect_sorted_rows(
        store.read("install_time_warnings"), "run_id", "uuid", "text", "reason"
    )
    assert warnings == [
        (1, "a", times[0], "unknown_zone"),
        (1, "a", times[1], "bad_datetime"),
    ]


def test_late_arriving_records_are_quarantined_once(spark, store):
    runs_df = create_runs_df(spark, *DAYS)
    on_time_records = [make_snapshot_record(1, "a")]
    load_snapshots(
        store, make_scan(spark, on_time_records), runs_df.where("run_id < 3")
    )
    scan = make_scan(
        spark,
        [
            *on_time_records,
            make_snapshot_record(3, "a"),
            make_snapshot_record(1, "late", ["x"]),
            make_snapshot_record(2, "later"),
            make_snapshot_record(0, "b"),
        ],
    )
    with pytest.raises(InvalidInputError):
        load_snapshots(store, scan, runs_df, LoadOptions(strict=True))
    assert [load_snapshots(store, scan, runs_df).late_records for _ in range(2)] == [
        2,
        0,
    ]
    late_rows = collect_sorted_rows(
        store.read("late_records"),
        "run_id",
        "uuid",
        F.get_json_object("text", "$.extra_packages[0].name"),
    )
    assert late_rows == [(1, "late", "x"), (2, "later", None)]


def test_late_arriving_records_are_reported_for_any_record_id(spark, store):
    def load_and_count_late(ids):
        records_df = create_records_df(
            spark, [make_snapshot_record(1, str(n), record_id=n) for n in ids]
        )
        return load_tables(
            store, [SERVERS], records_df, create_runs_df(spark, DAYS[0])
        ).late_records

    on_time_ids = [-64, 1, 3, 63, 2**63 - 1]
    late_ids = [-(2**63), -1, 0, 2, 65, 127]
    assert [
        load_and_count_late(ids)
        for ids in (on_time_ids, [2], on_time_ids + late_ids, late_ids + on_time_ids)
    ] == [0, 1, 5, 0]
    assert collect_sorted_rows(store.read("late_records"), "record_id") == [
        (n,) for n in late_ids
    ]


def test_late_arriving_unreadable_input_is_quarantined_once(spark, store):
    runs_df = create_runs_df(spark, DAYS[0])
    reports = [
        load_snapshots(store, make_scan(spark, RECORDS, [1] * count), runs_df)
        for count in (1, 3, 3)
    ]
    assert [report.unreadable for report in reports] == [1, 2, 0]


def test_ledger_stays_consistent_when_renamed_table_is_backfilled(spark, store):
    scan = make_scan(spark, RECORDS)
    rename_options = LoadOptions(mode="current", table_names={SERVERS.name: "hosts"})
    load_snapshots(
        store, scan, create_runs_df(spark, *DAYS[:2]), LoadOptions(mode="current")
    )
    load_snapshots(store, scan, create_runs_df(spark, *DAYS), rename_options)
    assert collect_sorted_rows(load_ledger(store).read()) == EXPECTED_LEDGER


def test_incremental_exports_keep_search_index_in_sync_with_tables(
    spark, store, tmp_path
):
    options = LoadOptions(
        history_detail=True, retention_days=0, table_names={SERVERS.name: "servers"}
    )
    index, line_counts = {}, []
    for step, count in enumerate((2, 3, 3)):
        load_snapshots(
            store,
            make_scan(spark, RECORDS),
            create_runs_df(spark, *DAYS[:count]),
            options,
        )
        export_changes(store, str(tmp_path / f"bulk{step}"))
        bulk_lines = [
            line
            for path in tmp_path.glob(f"bulk{step}/*/part-*")
            for line in path.read_text().splitlines()
        ]
        line_counts.append(len(bulk_lines))
        for action in (lines := iter(bulk_lines)):
            ((operation, metadata),) = json.loads(action).items()
            if operation == "delete":
                del index[metadata["_index"], metadata["_id"]]
            else:
                index[metadata["_index"], metadata["_id"]] = next(lines)
        assert index == {
            (row.target, row.doc_id): row.document
            for row in build_search_documents(store).collect()
        }
        assert len(index) == sum(
            store.read(table.name).count() for table in options.tables()
        )
    assert sorted(doc_id for target, doc_id in index if target == "servers") == [
        "a",
        "c",
    ]
    assert line_counts[-1] == 0
