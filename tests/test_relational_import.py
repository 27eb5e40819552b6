from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.plans.quarantine import InvalidInputError
from fleetledger.plans.relational import dimensions, importer, queries, retirement
from fleetledger.plans.relational.importer import create_tables, import_runs
from fleetledger.plans.relational.model import (
    Inventory,
    denormalize_builds,
    denormalize_links,
)
from fleetledger.plans.relational.retirement import LINK_ARCHIVE, retire_missing_servers
from fleetledger.plans.relational.run_log import (
    finish_runs,
    get_run_log_table,
    log_run_starts,
)
from fleetledger.plans.sightings import explode_entries
from fleetledger.sinks.store import Store
from fleetledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_package_entry,
    expected_rows,
    create_df,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    create_runs_df,
    server_uuid,
    utc,
)

A, B, C = map(server_uuid, (10, 11, 12))
INVALID_RECORDS = [
    make_snapshot_record(
        1,
        A,
        [
            "x",
            make_package_entry("y", arch=None),
            make_package_entry("z", installtime="soon"),
            make_package_entry("w", installtime=""),
        ],
    ),
    make_snapshot_record(1, "not-a-uuid", ["v"]),
    make_snapshot_record(1, B, ["v"], naam=None, name=""),
]


def collect_inventory_without_ids(store):
    inventory = Inventory.from_store(store)
    return (
        collect_sorted_rows(inventory.servers),
        collect_sorted_rows(
            denormalize_builds(inventory.packages, inventory.package_versions),
            *schemas.BUILD,
        ),
        collect_sorted_rows(
            denormalize_links(inventory), "server_id", *schemas.BUILD, "install_time"
        ),
        collect_sorted_rows(get_run_log_table(store).read(), "run_id", "server_count"),
    )


def test_only_active_servers_with_known_last_run_are_marked_missing(spark, store):
    initial_state = {
        A: ("DECOMMISSIONED", 0),
        "silent": ("ACTIVE", 0),
        "retired": ("DECOMMISSIONED", 0),
        "old": ("ACTIVE", None),
    }
    rows = [
        {
            "server_id": server_id,
            "hostname": "h",
            "owner": "ops",
            "inventory_status": status,
            "last_inventory_run": run_id,
        }
        for server_id, (status, run_id) in initial_state.items()
    ]
    create_tables(store, servers=create_df(spark, schemas.DB_SERVERS, rows))
    import_runs(
        store,
        create_records_df(spark, [make_snapshot_record(1, A.upper())]),
        create_runs_df(spark, "2026-01-01"),
        with_packages=False,
    )
    assert collect_sorted_rows(
        store.read("servers"), "server_id", "inventory_status", "owner"
    ) == [
        (A, "ACTIVE", None),
        ("old", "ACTIVE", "ops"),
        ("retired", "DECOMMISSIONED", "ops"),
        ("silent", "MISSING", "ops"),
    ]


def test_import_replaces_links_of_reported_servers_and_preserves_links_of_missing_servers(
    spark, store
):
    upgraded_packages = [
        make_package_entry("x", "2", installtime=f"01/02/25 0{hour}:00:00 AM CEST")
        for hour in (9, 8)
    ]
    records = create_records_df(
        spark,
        [
            *(make_snapshot_record(1, uuid, ["x"]) for uuid in (A, B, C)),
            make_snapshot_record(2, A, upgraded_packages),
            make_snapshot_record(2, B, []),
        ],
    )
    import_runs(store, records, create_runs_df(spark, "2026-01-01"))
    initial_versions = collect_sorted_rows(store.read("package_versions"))
    assert (
        import_runs(
            store, records, create_runs_df(spark, "2026-01-01", "2026-01-02")
        ).runs
        == 1
    )

    links = collect_sorted_rows(
        denormalize_links(Inventory.from_store(store)),
        "server_id",
        "version",
        "install_time",
    )
    assert links == [
        (A, "2", datetime(2025, 1, 2, 8)),
        (C, "1", datetime(2025, 1, 2, 15, 4, 5)),
    ]
    assert set(initial_versions) < set(
        collect_sorted_rows(store.read("package_versions"))
    )


def test_import_rewrites_only_link_buckets_with_changed_servers(spark, store):
    baseline_packages = ["x", "y"]
    equivalent_packages = [
        make_package_entry("x", installtime=""),
        "y",
        make_package_entry(None),
        "x",
    ]
    reinstalled_packages = [
        "x",
        make_package_entry("y", installtime="01/03/25 03:04:05 PM UTC"),
    ]
    packages_by_run = {
        1: baseline_packages,
        2: equivalent_packages,
        3: baseline_packages,
    }
    fleet = [
        make_snapshot_record(run_id, server_uuid(n), packages)
        for run_id, packages in packages_by_run.items()
        for n in range(80)
    ]
    records = create_records_df(
        spark, [*fleet, make_snapshot_record(3, A, reinstalled_packages)]
    )
    parts = []
    for last_run in packages_by_run:
        import_runs(store, records, create_runs_df(spark, *["2026-01-01"] * last_run))
        parts.append(
            [set(store.parts(table)) for table in ("server_packages", "link_digests")]
        )
    assert parts[0] == parts[1]
    assert [
        (len(new), len(new - old)) for old, new in zip(parts[1], parts[2], strict=True)
    ] == [(8, 1), (8, 1)]
    install_time_counts = collect_sorted_rows(
        store.read("server_packages").groupBy("install_time").count()
    )
    assert [count for _, count in install_time_counts] == [159, 1]


def test_retirement_is_atomic_and_reactivation_restores_links(
    spark, store, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("lost the cluster")

    def get_parts_by_table():
        return {table: store.parts(table) for table in store.tables()}

    records = create_records_df(
        spark,
        [
            make_snapshot_record(1, A, ["x", "y"]),
            make_snapshot_record(2, B, ["x"]),
            make_snapshot_record(3, A, ["x", "y"]),
        ],
    )
    run_dates = ("2026-01-01", "2026-01-11", "2026-01-12")
    import_runs(store, records, create_runs_df(spark, *run_dates[:2]))
    parts_before = get_parts_by_table()
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(retirement, "remove_links", simulate_failure)
        retire_missing_servers(store, days=9)
    assert get_parts_by_table() == parts_before

    assert [retire_missing_servers(store, days) for days in (10, 9)] == [(0, 0), (1, 2)]
    parts_after = get_parts_by_table()
    assert retire_missing_servers(store, days=0, now=utc("2030-01-01")) == (0, 0)
    assert get_parts_by_table() == parts_after
    assert collect_sorted_rows(store.read("server_packages"), "server_id") == [(B,)]

    import_runs(store, records, create_runs_df(spark, *run_dates))
    assert collect_sorted_rows(store.read("server_packages"), "server_id") == [
        (A,),
        (A,),
        (B,),
    ]
    assert collect_sorted_rows(store.read(LINK_ARCHIVE), "server_id") == [(A,), (A,)]


def test_incremental_import_matches_single_batch_import(
    spark, odd_dir, store, tmp_path
):
    tables = Tables(spark, odd_dir)
    single_batch_store = Store(spark, str(tmp_path / "at-once"))
    for target_store, run_cutoffs in ((store, (1, 8, 12)), (single_batch_store, (12,))):
        create_tables(target_store, **Inventory.from_tables(tables)._asdict())
        for last_run in run_cutoffs:
            import_runs(
                target_store,
                tables.records,
                tables.runs.where(F.col("run_id") <= last_run),
            )
    assert collect_inventory_without_ids(store) == collect_inventory_without_ids(
        single_batch_store
    )


def test_invalid_records_and_entries_are_quarantined_with_reason(spark, store):
    assert (
        import_runs(
            store,
            create_records_df(spark, INVALID_RECORDS),
            create_runs_df(spark, "2026-01-01"),
        ).quarantined
        == 4
    )
    assert collect_sorted_rows(
        store.read("rejected_records"), "record_id", "reason"
    ) == [(2, "invalid uuid"), (3, "no hostname")]
    assert collect_sorted_rows(
        store.read("rejected_entries"), "position", "reason"
    ) == [(2, "no arch"), (3, "invalid installtime")]
    assert collect_sorted_rows(store.read("packages"), "name") == [("w",), ("x",)]
    assert collect_sorted_rows(
        get_run_log_table(store).read(), "run_id", "server_count"
    ) == [(1, 3)]


@pytest.mark.parametrize(
    "flawed", [INVALID_RECORDS[:1], INVALID_RECORDS[1:]], ids=["entries", "records"]
)
def test_strict_import_fails_on_invalid_input_without_committing(spark, store, flawed):
    with pytest.raises(InvalidInputError):
        import_runs(
            store,
            create_records_df(spark, flawed),
            create_runs_df(spark, "2026-01-01"),
            strict=True,
        )
    assert not any(store.parts(table) for table in store.tables())


def test_import_can_be_retried_after_failure_in_last_step(spark, store, monkeypatch):
    records = create_records_df(spark, [make_snapshot_record(1, A, ["x"])])
    runs = create_runs_df(spark, "2026-01-01")

    def simulate_failure(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(importer, "finish_runs", simulate_failure)
        import_runs(store, records, runs)
    reopened_store = Store(spark, store.path(""))
    assert not any(reopened_store.parts(table) for table in reopened_store.tables())
    assert [import_runs(reopened_store, records, runs).runs for _ in range(2)] == [1, 0]
    assert [table.count() for table in Inventory.from_store(reopened_store)] == [
        1,
        1,
        1,
        1,
    ]


def test_new_packages_get_unique_ids_above_existing_max(spark, odd_dir):
    rows = collect_sorted_rows(queries.package_dimension_upsert(spark, odd_dir))
    max_existing_id = (
        Tables(spark, odd_dir).db_packages.agg(F.max("package_id")).first()[0]
    )
    masked_rows = [
        (name, package_id if package_id <= max_existing_id else None, is_new)
        for name, package_id, is_new in rows
    ]
    assert_same_rows(
        masked_rows,
        expected_rows(odd_dir, queries.package_dimension_upsert, "extended_names"),
    )
    assert len({package_id for _, package_id, _ in rows}) == len(rows)


def test_new_builds_reference_their_package_and_do_not_reuse_dangling_ids(
    spark, odd_dir
):
    rows = collect_sorted_rows(queries.package_version_dimension_upsert(spark, odd_dir))
    max_ids = (
        Tables(spark, odd_dir)
        .db_package_versions.agg(F.max("package_id"), F.max("package_version_id"))
        .first()
    )
    masked_rows = [
        (
            *build,
            package_id if package_id <= max_ids[0] else None,
            build_id if build_id <= max_ids[1] else None,
            is_new,
        )
        for *build, package_id, build_id, is_new in rows
    ]
    assert_same_rows(
        masked_rows,
        expected_rows(
            odd_dir, queries.package_version_dimension_upsert, "extended_builds"
        ),
    )
    assert len({row[5] for row in rows}) == len(rows)
    assert (
        len({(row[0], row[4]) for row in rows})
        == len({row[0] for row in rows})
        == len({row[4] for row in rows})
    )


def test_dimension_upsert_is_idempotent(spark, odd_dir, store):
    tables = Tables(spark, odd_dir)
    create_tables(
        store, packages=tables.db_packages, package_versions=tables.db_package_versions
    )
    assert dimensions.add_builds(store, explode_entries(tables.records, [])) > 0
    parts = [store.parts(table) for table in store.tables()]
    assert dimensions.add_builds(store, explode_entries(tables.records, [])) == 0
    assert [store.parts(table) for table in store.tables()] == parts


def test_run_is_logged_on_start_and_updated_on_completion(spark, store):
    runs = create_runs_df(spark, "2020-01-01", "2999-01-01")
    records = create_records_df(
        spark, [make_snapshot_record(1, None), make_snapshot_record(7, A)]
    )
    log_run_starts(store, runs)
    assert collect_sorted_rows(
        get_run_log_table(store).read(), "run_id", "completed_at", "server_count"
    ) == [(1, None, 0), (2, None, 0)]
    for _ in range(2):
        finish_runs(store, runs, records)
    log_rows = collect_sorted_rows(
        get_run_log_table(store).read(),
        "run_id",
        F.expr("completed_at >= started_at"),
        "source",
        "server_count",
    )
    assert log_rows == [(1, True, "JSON Import", 1), (2, True, "JSON Import", 0)]


def test_run_log_counts_all_records_per_run(spark, odd_dir):
    log_rows = collect_sorted_rows(
        queries.inventory_run_log(spark, odd_dir).drop("completed_at")
    )
    assert_same_rows(
        log_rows, expected_rows(odd_dir, queries.inventory_run_log, "run_record_counts")
    )
