"""Test each report on small inputs against hand-computed results, covering both sides of every threshold."""

import json
from datetime import date, datetime

import pytest

from fleetledger import schemas
from fleetledger.catalog import all_queries
from fleetledger.plans.relational.integrity import check_integrity
from fleetledger.plans.relational.model import Inventory
from tests.support import (
    make_approval_response,
    make_package_entry,
    make_mr_fetch,
    create_df,
    make_snapshot_record,
    collect_sorted_rows,
    server_uuid,
    utc,
    write_tables,
)

X86 = "x86_64"


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes the input tables and returns a function to run queries by name.

    The factory creates one snapshot run per entry in ``days``, numbered from 1. Each entry is either a date
    or an integer day of January 2026.
    """

    def setup_tables(records=(), days=(), **other_tables):
        dates = [january(day) if isinstance(day, int) else day for day in days]
        runs = [
            (run_id, day, utc(f"{day}T02:00")) for run_id, day in enumerate(dates, 1)
        ]
        records_with_ids = [
            {"record_id": record_id, **row} for record_id, row in enumerate(records, 1)
        ]
        data_dir = write_tables(
            tmp_path,
            snapshot_runs=runs,
            server_snapshots=records_with_ids,
            **other_tables,
        )
        return lambda name, *columns, **options: collect_sorted_rows(
            all_queries()[name](spark, data_dir, **options), *columns
        )

    return setup_tables


def january(day):
    return date(2026, 1, day)


def make_package_versions(*versions):
    return [make_package_entry("x", version) for version in versions]


def make_installed_entry(name, install_time):
    return make_package_entry(name, installtime=install_time)


def test_dashboard_search_and_top_packages(given):
    report = given(
        [
            make_snapshot_record(1, "gone", make_package_versions("1")),
            make_snapshot_record(2, "a", ["superseded"], owner="ops"),
            make_snapshot_record(
                2,
                "a",
                [
                    *make_package_versions("1", "1"),
                    make_package_entry("y", "2", arch="noarch"),
                ],
                owner="ops",
            ),
            make_snapshot_record(
                2,
                "b",
                [*make_package_versions("2"), make_package_entry("y", "1")],
                owner="ops",
            ),
            *(make_snapshot_record(2, uuid, None, owner="ops") for uuid in "cd"),
            make_snapshot_record(2, None, make_package_versions("1")),
        ]
    )
    facets = [row for row in report("fleet_dashboard") if row[0] in ("arch", "total")]
    assert facets == [
        ("arch", "noarch", 1, 1, 1),
        ("arch", X86, 2, 3, 2),
        ("total", None, 4, 4, 2),
    ]
    assert report(
        "servers_with_package_version", "uuid", "matches", package="x", version="1"
    ) == [("a", 2)]
    assert report("top_packages_per_owner", count=1) == [("ops", 1, "x", 2, 0.5)]
    assert report("identical_build_groups") == [
        ("a", "a", 1, 2),
        ("b", "b", 1, 2),
        ("c", "c", 2, 0),
        ("d", "c", 2, 0),
    ]


def test_week_starts_at_midnight_utc_and_patch_age_increments_after_24_hours(given):
    install_times = {
        "a": "01/05/26 12:59:59 AM CET",
        "b": "01/05/26 01:00:00 AM CET",
        "c": "01/05/26 02:00:00 AM UTC",
    }
    install_times |= {
        "d": "01/05/26 02:00:01 AM UTC",
        "wrong clock": "01/06/26 02:00:01 AM UTC",
    }
    report = given(
        [
            make_snapshot_record(1, uuid, [make_installed_entry("x", time)])
            for uuid, time in install_times.items()
        ],
        days=[6],
    )
    assert report("weekly_installs", "week_start", "installs") == [
        (date(2025, 12, 29), 1),
        (january(5), 4),
    ]
    assert report("server_patch_age", "uuid", "age_days", "group_rank") == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 1, 1),
        ("d", 0, 4),
        ("wrong clock", None, None),
    ]


def test_outdated_and_untested_versions(given):
    servers = {
        "a": (" Prod ", make_package_versions("3.0.9", "3.0.2")),
        "b": ("prod", make_package_versions("3.0.10")),
        "c": ("dev", make_package_versions("3.0.2")),
    }
    report = given(
        [
            make_snapshot_record(1, uuid, packages, sl=sl, owner="ops")
            for uuid, (sl, packages) in servers.items()
        ]
    )
    assert report(
        "outdated_packages", "uuid", "version", "newest_version", "builds_behind"
    ) == [("a", "3.0.9", "3.0.10", 1), ("c", "3.0.2", "3.0.10", 2)]
    assert report("owner_patch_compliance", "sl", "compliance") == [
        (" Prod ", 0),
        ("dev", 0),
        ("prod", 1),
    ]
    assert report("untested_production_versions") == [
        ("ops", "x", "3.0.10", 1, 1),
        ("ops", "x", "3.0.9", 1, 1),
    ]


def test_baseline_treats_exactly_80_percent_as_common_and_5_percent_as_rare(given):
    server_counts = {"on16": 16, "on15": 15, "on2": 2, "on1": 1}
    web_records = [
        make_snapshot_record(
            1,
            f"{n:02}",
            [name for name in server_counts if n < server_counts[name]],
            server_group="web",
        )
        for n in range(20)
    ]
    small_group_records = [
        make_snapshot_record(1, f"db{n}", ["x"] * n, server_group="db")
        for n in range(4)
    ]
    assert given(web_records + small_group_records)(
        "group_baseline_deviations", "uuid", "package", "deviation"
    ) == [("00", "on1", "rare"), *((str(n), "on16", "missing") for n in range(16, 20))]


def test_gap_of_exactly_30_minutes_continues_patch_session(given):
    install_times = {"x": "01:00:00", "y": "01:30:00", None: "02:00:01"}
    packages = [
        make_installed_entry(name, f"01/05/26 {time} AM UTC")
        for name, time in install_times.items()
    ]
    second_session_start = datetime(2026, 1, 5, 2, 0, 1)
    assert given(
        [make_snapshot_record(1, "a", packages), make_snapshot_record(2, "a", packages)]
    )("patch_sessions") == [
        ("a", datetime(2026, 1, 5, 1), datetime(2026, 1, 5, 1, 30), 2, 2),
        ("a", second_session_start, second_session_start, 1, 0),
    ]


def test_history_reports_handle_server_absence_and_owner_changes(given):
    history = [
        (1, make_package_versions("9"), "ops"),
        (3, make_package_versions("9"), "ops"),
        (4, make_package_versions("10"), None),
        (5, make_package_versions("9"), "ops"),
    ]
    report = given(
        [
            *(
                make_snapshot_record(run_id, "a", packages, owner=owner)
                for run_id, packages, owner in history
            ),
            make_snapshot_record(2, "b"),
        ]
    )
    assert report("snapshot_diff", "version", "change", "whole_server") == [
        ("10", "removed", 0),
        ("9", "added", 0),
    ]
    assert report("package_change_events", "run_id", "event") == [
        (4, "upgraded"),
        (5, "downgraded"),
    ]
    assert report(
        "package_history_intervals",
        "first_run",
        "last_run",
        "sightings",
        "closed_run",
        "version",
    ) == [(1, 3, 2, 4, "9"), (4, 4, 1, 5, "10"), (5, 5, 1, None, "9")]
    assert report("server_absence_spells") == [
        ("a", 2, 2, 1, 3, "ops"),
        ("b", 3, 5, 3, None, None),
    ]
    assert report(
        "server_attribute_history", "uuid", "revision", "from_run", "to_run", "owner"
    ) == [
        ("a", 1, 1, 4, "ops"),
        ("a", 2, 4, 5, None),
        ("a", 3, 5, None, "ops"),
        ("b", 1, 2, None, None),
    ]


def test_late_arriving_snapshot_is_attributed_to_its_snapshot_date(given):
    versions_by_server = {"upgrades": "1212", "regrets": "1221"}
    records = [
        make_snapshot_record(run_id, uuid, make_package_versions(versions[run_id - 1]))
        for uuid, versions in versions_by_server.items()
        for run_id in range(1, 5)
    ]
    report = given(records, days=[1, 5, 3, 7])
    assert report("rolled_back_builds") == [("x", "2", "1", X86, 2, 1, 0, january(7))]
    assert report("owner_upgrade_delay") == [(None, 2, 1.0, 1.8, 2)]
    as_of_rows = report(
        "fleet_as_of_date",
        "uuid",
        "version",
        "snapshot_date",
        dates="2025-12-31,2026-01-04",
    )
    assert as_of_rows == [("regrets", "2", january(3)), ("upgrades", "1", january(3))]
    adoption_rows = report(
        "version_adoption",
        "version",
        "snapshot_date",
        "share",
        "days_since_first",
        "majority_date",
    )
    expected = [
        ("2", january(day), share, day - 3, january(3))
        for day, share in ((3, 0.5), (5, 1), (7, 0.5))
    ]
    assert adoption_rows[-3:] == expected


def test_daily_series_deduplicate_reruns_and_look_back_exactly_90_days(given):
    days = [date(2025, 10, 2), date(2025, 10, 3), 1, 1]
    uuids_by_run = {1: "ab", 2: "a", 3: "ab", 4: "bc"}
    report = given(
        [
            make_snapshot_record(run_id, uuid, make_package_versions("1"))
            for run_id, uuids in uuids_by_run.items()
            for uuid in uuids
        ],
        days,
    )
    assert report("fleet_trend") == [
        (days[1], None, 1, 0, 1, None),
        (january(1), None, 3, 0, 3, 2),
    ]
    assert report("fleet_churn") == [
        (days[0], 2, 2, 0, 0),
        (days[1], 1, 0, 0, 1),
        (january(1), 3, 1, 1, 0),
    ]


def test_forecast_counts_days_without_servers_as_zero(given):
    web_records = [
        make_snapshot_record(run_id, uuid, server_group="web")
        for run_id, uuids in ((1, "a"), (2, "abc"))
        for uuid in uuids
    ]
    assert given([*web_records, make_snapshot_record(1, "z")], days=[1, 11])(
        "fleet_growth_forecast"
    ) == [
        (None, 0, pytest.approx(-0.1), pytest.approx(-9)),
        ("web", 3, pytest.approx(0.2), pytest.approx(21)),
    ]


def test_run_with_exactly_80_percent_of_fleet_is_not_partial(given):
    records = [
        make_snapshot_record(run_id, str(n))
        for run_id, server_count in enumerate([10, 8, 7, 0, 10], 1)
        for n in range(server_count)
    ]
    assert given(records, days=[2, 2, 3, 4, 1])(
        "snapshot_run_health", "run_id", "verdict"
    ) == list(enumerate(["ok", "ok", "partial", "empty", "outdated"], 1))


def test_exposures_include_first_affected_version_and_exclude_fixed_version(given):
    versions_by_server = {
        "relapses": ["3.0.9", "3.0.10", "3.0.2", "3.0.9"],
        "stays": ["3.0.2", None, "3.0.2", "3.0.2"],
        "vanishes": ["3.0.1", "3.0.9", None, None],
    }
    records = [
        make_snapshot_record(run_id, uuid, make_package_versions(version))
        for uuid, versions in versions_by_server.items()
        for run_id, version in enumerate(versions, 1)
        if version
    ]
    advisories = [
        (1, "x", january(1), "high", "3.0.2", "3.0.10"),
        (2, "x", january(9), "low", None, "3.0.3"),
    ]
    advisories += [
        (3, "x", january(11), "early", None, None),
        (4, "x", None, "unannounced", None, None),
    ]
    report = given(records, days=[1, 4, 6, 10], advisories=advisories)
    assert report(
        "vulnerable_servers",
        "uuid",
        "advisory_id",
        "version",
        "affected_since",
        "days_exposed",
    ) == [
        ("relapses", 1, "3.0.9", january(6), 4),
        ("stays", 1, "3.0.2", january(1), 9),
        ("stays", 2, "3.0.2", january(1), 1),
    ]
    assert report("advisory_remediation") == [
        (None, "high", 4, 1, 2, 1, 1, 3, 3),
        (None, "low", 1, 0, 1, 0, 0, None, None),
    ]


def test_upgrade_plan_skips_fixed_versions_affected_by_other_advisories(given):
    affected_ranges = [
        ("1", "3"),
        ("2", "9"),
        ("9", "10"),
        ("11", "12"),
        ("13", None),
        ("12", "4"),
        ("10", "10"),
    ]
    advisories = [
        (advisory_id, "x", january(1), None, *bounds)
        for advisory_id, bounds in enumerate(affected_ranges)
    ]
    advisories.append((9, "x", january(3), "too early", "10", "11"))
    packages_by_server = {
        "a": make_package_versions("2.5", "2.5", "11", None),
        "b": make_package_versions("10", "10", "0"),
        "c": make_package_versions("14"),
    }
    records = [
        make_snapshot_record(1, "gone", make_package_versions("10", "1")),
        *(
            make_snapshot_record(2, uuid, packages)
            for uuid, packages in packages_by_server.items()
        ),
    ]
    report = given(records, days=[1, 2], advisories=advisories)
    plan = report(
        "advisory_upgrade_plan",
        "uuid",
        "version",
        "advisory_count",
        "target_version",
        "servers_on_target",
    )
    assert plan == [
        ("a", "11", 1, "12", 0),
        ("a", "2.5", 2, "10", 1),
        ("c", "14", 1, None, None),
    ]


def test_missing_server_is_decommissioned_only_after_more_than_two_weeks(given):
    last_seen_by_server = {
        "active": "2026-01-01",
        "due": "2026-03-01T23:59:59.999999",
        "just": "2026-03-02",
        "now": "2026-03-16",
    }
    status_by_server = {"active": "ACTIVE", "retired": "DECOMMISSIONED"}
    servers = [
        {
            "server_id": server_id,
            "inventory_status": status_by_server.get(server_id, "MISSING"),
            "last_seen": last_seen and utc(last_seen),
        }
        for server_id, last_seen in (
            last_seen_by_server | {"never": None, "retired": None}
        ).items()
    ]
    links = [
        (server_id, package_version_id, None)
        for server_id in ("due", "just", "retired", "unknown")
        for package_version_id in (1, 2)
    ]
    report = given(db_servers=servers, db_server_packages=links)
    assert report(
        "relational_decommission",
        "server_id",
        "newly_retired",
        "links_kept",
        "links_archived",
    ) == [
        ("active", False, 0, 0),
        ("due", True, 0, 2),
        ("just", False, 2, 0),
        ("never", False, 0, 0),
        ("now", False, 0, 0),
        ("retired", False, 0, 2),
    ]


def test_package_upsert_deduplicates_names_and_keeps_lowest_id(given):
    report = given(
        [make_snapshot_record(1, "a", ["x"])], db_packages=[(7, "x"), (3, "x")]
    )
    assert report("package_dimension_upsert") == [("x", 3, False)]


def test_constraint_check_rejects_values_one_code_point_over_length_limit(given):
    valid_record = make_snapshot_record(
        1, server_uuid(1), [make_package_entry("", arch="a" * 50)], sl="🙂" * 20
    )
    invalid_record = make_snapshot_record(
        1,
        "no uuid",
        [make_package_entry(None, arch="a" * 51, installtime="soon")],
        sl="s" * 21,
        naam=None,
        name="",
    )
    assert [
        row[1:]
        for row in given([valid_record, invalid_record])("relational_constraint_check")
    ] == [
        (2, 0, "hostname", "null"),
        (2, 0, "sl", "too_long"),
        (2, 0, "uuid", "format"),
        (2, 1, "arch", "too_long"),
        (2, 1, "installtime", "format"),
        (2, 1, "name", "null"),
    ]


def test_required_key_with_null_value_is_not_missing(given):
    complete_record = dict.fromkeys(
        ["uuid", "group", "email", "owner", "sl", "managed", "extra_packages"]
    )
    missing_arch_record = complete_record | {
        "extra_packages": [dict.fromkeys(["name", "version", "release", "installtime"])]
        * 2
    }
    bodies = [json.dumps([complete_record, missing_arch_record]), "{}"]
    files = [
        (file_id, "inventory", "path", utc("2026-01-01"), body)
        for file_id, body in enumerate(bodies)
    ]
    assert given(landed_files=files)("snapshot_required_keys") == [
        (0, "package.arch", 2, 2),
        (1, "(malformed)", None, None),
    ]


def test_classifies_duplicate_records_and_detects_package_id_collisions(given):
    records = [
        make_snapshot_record(1, "a", None),
        make_snapshot_record(1, "a", []),
        make_snapshot_record(1, "b", make_package_versions("1")),
        make_snapshot_record(1, "b", make_package_versions("2")),
    ]
    records += [
        make_snapshot_record(1, ""),
        make_snapshot_record(1, "", name="other"),
        make_snapshot_record(
            2, "a", make_package_versions(None, "None", "None", "1", "1")
        ),
    ]
    report = given(
        [*records, make_snapshot_record(1, None), make_snapshot_record(1, None)]
    )
    assert report("duplicate_server_records") == [
        (1, "", 2, 6, 2, 2, "clone"),
        (1, "a", 2, 2, 1, 1, "repeat"),
        (1, "b", 2, 4, 2, 1, "conflict"),
    ]
    assert report("package_id_collisions") == [(2, "a_x_None_1_x86_64", 2, 3)]


def test_reconciliation_joins_on_lowercased_uuid(given):
    report = given(
        [
            make_snapshot_record(
                1, "A", make_package_versions("1", "3", "3"), owner="ops"
            ),
            make_snapshot_record(1, "new", make_package_versions("1")),
        ],
        db_servers=[
            {"server_id": server_id, "inventory_status": "ACTIVE"}
            for server_id in ("a", "old")
        ],
        db_packages=[(1, "x")],
        db_package_versions=[(1, 1, "1", "1", X86), (2, 1, "2", "1", X86)],
        db_server_packages=[("a", 1, None), ("a", 2, None), ("old", 99, None)],
    )
    assert report("registry_reconciliation") == [
        ("a", "both", "ACTIVE", True, 1, 1, 1),
        ("new", "reported_only", None, None, 0, 0, 1),
        ("old", "stored_only", "ACTIVE", None, 0, 0, 0),
    ]


def test_integrity_check_reports_only_injected_violations(spark):
    valid_fields = {
        "hostname": "h" * 255,
        "inventory_status": "ACTIVE",
        "last_inventory_run": 1,
    }
    overrides = [
        {"last_inventory_run": None},
        {"hostname": None},
        {"owner": "o" * 101},
        {"last_inventory_run": 2},
    ]
    servers = [
        {"server_id": server_uuid(n), **valid_fields, **override}
        for n, override in enumerate(overrides)
    ]
    inventory = Inventory(
        create_df(spark, schemas.DB_SERVERS, servers),
        create_df(spark, schemas.DB_PACKAGES, [(1, "x"), (2, "x")]),
        create_df(spark, schemas.DB_PACKAGE_VERSIONS, [(1, 1, "1", None, "a" * 51)]),
        create_df(spark, schemas.DB_SERVER_PACKAGES, [(server_uuid(0), 7, None)]),
    )
    violations_df = check_integrity(
        inventory, create_df(spark, "run_id long", [(1,)])
    ).where("violations > 0")
    assert dict(collect_sorted_rows(violations_df, "rule", "violations")) == {
        "hostname not null": 1,
        "owner within 100 characters": 1,
        "last_inventory_run in inventory_runs": 1,
        "unique name": 2,
        "release not null": 1,
        "arch within 50 characters": 1,
        "package_version_id in package_versions": 1,
    }


def test_lead_time_applies_utc_offsets_and_excludes_negative_durations(given):
    merge_times = [
        "2025-03-01T01:00:00+02:00",
        "2025-03-01T00:00:00Z",
        "2025-03-01T10:00:00.000Z",
        "2025-02-28T22:59:59Z",
    ]
    created_at = "2025-02-28T23:00:00Z"
    fetches = [
        make_mr_fetch(
            1, iid, state="merged", created_at=created_at, merged_at=merged_at
        )
        for iid, merged_at in enumerate(merge_times)
    ]
    assert given(merge_requests=fetches)("mr_lead_time") == [
        (1, "2025-03", 3, 4.0, 1.0, pytest.approx(9.0))
    ]


def test_merge_request_open_exactly_30_days_is_not_counted_as_over_30_days(given):
    fetches = [
        make_mr_fetch(1, 1, state="opened", created_at="2025-12-01"),
        make_mr_fetch(
            1, 2, state="closed", created_at="2025-11-30", updated_at="2026-01-31"
        ),
    ]
    assert given(merge_requests=fetches)("mr_open_backlog_age") == [
        (1, date(2025, 11, 30), 1, 0, 0),
        (1, date(2025, 12, 31), 2, 1, 31),
        (1, january(31), 1, 1, 61),
    ]


def test_state_transitions_are_ordered_by_fetch_time_and_include_null_states(given):
    states_by_day = {4: "opened", 1: None, 2: "closed", 3: "closed"}
    fetches = [
        make_mr_fetch(1, 1, f"2026-01-0{day}", state=state)
        for day, state in states_by_day.items()
    ] * 2
    assert given(merge_requests=fetches)(
        "mr_state_transitions", "change_no", "from_state", "to_state", "reopened"
    ) == [(1, None, "closed", False), (2, "closed", "opened", True)]


def test_approval_contributor_review_and_namespace_reports(given):
    approvers = [["ana"], ["ana", "ana", None], ["ana", "bo"], ["ana"], []]
    report = given(
        merge_requests=[
            make_mr_fetch(
                1, iid, state="merged", author="ana" if iid else None, merged_by="ana"
            )
            for iid in range(6)
        ],
        mr_approvals=[
            make_approval_response(1, iid, usernames)
            for iid, usernames in enumerate(approvers)
        ],
        projects=[(1, "a/b/c", True), (2, "a/empty", False), (3, "solo", True)],
    )
    expected_verdicts = [
        "approved",
        "self_approved",
        "approved",
        "self_approved",
        "unapproved",
        "unknown",
    ]
    audit_rows = report("mr_approval_audit", "iid", "verdict", "self_merged")
    assert audit_rows == [
        (iid, verdict, iid > 0) for iid, verdict in enumerate(expected_verdicts)
    ]
    assert report("mr_contributor_activity") == [
        ("ana", "(no date)", 5, 6, 4, 1),
        ("bo", "(no date)", 0, 0, 1, 1),
    ]
    assert report("mr_review_concentration") == [(1, 5, 2, "ana", 0.8, 1)]
    assert report("mr_namespace_rollup") == [
        ("a", 1, 2, 6, 0, 6, 0, 1),
        ("a/b", 2, 1, 6, 0, 6, 0, 1),
    ]
