from datetime import date
from pathlib import Path

import pytest

from fleetledger import schemas
from fleetledger.plans.merge_requests import outputs, queries
from fleetledger.plans.merge_requests.projects import parse_project_requests
from fleetledger.plans.merge_requests.report import ReportOptions, build_report_rows
from fleetledger.plans.merge_requests.run import (
    COMPLETE_MARKER,
    CodeHostData,
    OutputOptions,
    run_report,
)
from fleetledger.plans.merge_requests.table import (
    get_merge_request_table,
    sync_merge_requests,
)
from tests.support import (
    make_approval_response,
    assert_same_rows,
    expected_rows,
    make_mr_fetch,
    create_df,
    read_csv,
    collect_sorted_rows,
)

TITLE = 'Say "hi",\nthen 日本 '
FETCHES = [
    make_mr_fetch(
        1, 1, "2025-02-02T03:00", state="opened", created_at="2025-01-31T23:00:00-08:00"
    ),
    make_mr_fetch(
        1,
        1,
        state="merged",
        created_at="2025-01-31T23:00:00-08:00",
        merged_at="2025-03-01T00:00:00Z",
        title=TITLE,
    ),
    make_mr_fetch(
        1, 2, state="merged", created_at="2025-01-01T00:00:00Z", author="ana"
    ),
    make_mr_fetch(1, 3, state="opened", merged_at="2025-04-01T00:00:00Z"),
    make_mr_fetch(3, 1, state="opened", created_at="2025-05-01T00:00:00Z"),
]


@pytest.fixture
def host(spark):
    return CodeHostData(
        create_df(
            spark,
            schemas.PROJECTS,
            [(1, "team/app", True), (2, "team/idle", True), (3, "team/secret", False)],
        ),
        create_df(spark, schemas.MERGE_REQUESTS, FETCHES),
        create_df(
            spark,
            schemas.MR_APPROVALS,
            [
                make_approval_response(1, 1, ["bo", None, "ana"]),
                make_approval_response(1, 2, []),
            ],
        ),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (ReportOptions(), [(1, "2025-01"), (2, "2025-01"), (3, "(no date)")]),
        (ReportOptions(state="opened"), [(3, "(no date)")]),
        (ReportOptions(group_by="merged"), [(1, "2025-03"), (3, "2025-04")]),
        (ReportOptions(since=date(2025, 1, 31)), [(1, "2025-01")]),
        (ReportOptions(until=date(2025, 1, 1)), [(2, "2025-01")]),
        (ReportOptions(group_by="updated", until=date(2030, 1, 1)), []),
    ],
)
def test_options_filter_on_latest_state(host, options, expected):
    assert (
        collect_sorted_rows(
            build_report_rows(host.fetches.where("project_id = 1"), None, options),
            "iid",
            "month",
        )
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [
        {"state": "open"},
        {"group_by": "closed"},
        {"since": "2025"},
        {"since": date(2025, 2, 1), "until": date(2025, 1, 1)},
    ],
)
def test_invalid_options_raise_value_error(options):
    with pytest.raises(ValueError):
        ReportOptions(**options)


def test_run_writes_same_merge_requests_to_all_outputs(spark, host, store, tmp_path):
    project_requests = parse_project_requests(
        spark, ["team/idle, 1", "team/secret,nowhere", "team/app,1"]
    )
    output_options = OutputOptions(
        str(tmp_path), csv=True, sheets=True, table=get_merge_request_table(store)
    )
    result = run_report(
        host, project_requests, ReportOptions(approvals=True), output_options
    )
    assert collect_sorted_rows(result.totals) == [
        (1, "team/idle", "ok", "team/idle", 0, 0, 0),
        (2, "1", "ok", "team/app", 3, 2, 2),
        (3, "team/secret", "forbidden", "team/secret", None, None, None),
        (4, "nowhere", "not_found", "nowhere", None, None, None),
        (5, "team/app", "ok", "team/app", 3, 2, 2),
    ]
    assert result.written == {"skipped": 2, "csv": 6, "sheets": 7, "table": 3}

    output_dir = Path(result.folder)
    rows = [
        ("(no date)", "3", "", "opened", "-", "", "2025-04-01", "-", "n/a", ""),
        ("2025-01", "2", "", "merged", "ana", "2025-01-01", "-", "-", "-", ""),
        (
            "2025-01",
            "1",
            TITLE,
            "merged",
            "-",
            "2025-01-31",
            "2025-03-01",
            "-",
            "bo, ana",
            "",
        ),
    ]
    assert read_csv(output_dir / "csv") == (
        outputs.CSV_COLUMNS,
        [("team/app", *row) for row in rows] * 2,
    )
    for sheet in ("team_app", "team_app_1"):
        assert read_csv(output_dir / "sheets" / f"sheet={sheet}") == (
            outputs.SHEET_HEADER,
            rows,
        )
    assert read_csv(output_dir / "sheets" / "sheet=team_idle")[1] == [
        (outputs.EMPTY_SHEET, *[""] * 9)
    ]
    widths = [
        (row[0], row[2], row[4]) for row in read_csv(output_dir / "sheet_layout")[1]
    ]
    assert widths == [
        ("team_idle", "", ""),
        ("team_app", "11", "20"),
        ("team_app_1", "11", "20"),
    ]
    assert read_csv(output_dir / "skipped")[1] == [
        ("team/secret", "forbidden"),
        ("nowhere", "not_found"),
    ]
    assert collect_sorted_rows(
        output_options.table.read(),
        "iid",
        "author",
        "created_at",
        "merged_at",
        "approved_by",
    ) == [
        (1, None, date(2025, 1, 31), date(2025, 3, 1), "bo, ana"),
        (2, "ana", date(2025, 1, 1), None, None),
        (3, None, None, date(2025, 4, 1), "n/a"),
    ]


def test_run_without_accessible_projects_fails_and_writes_nothing(
    spark, host, store, tmp_path
):
    output_options = OutputOptions(
        str(tmp_path / "out"),
        csv=True,
        sheets=True,
        table=get_merge_request_table(store),
    )
    result = run_report(
        host,
        parse_project_requests(spark, ["team/secret"]),
        ReportOptions(),
        output_options,
    )
    assert not result.succeeded
    assert list(tmp_path.iterdir()) == []


def test_interrupted_run_can_be_retried(spark, host, store, tmp_path, monkeypatch):
    output_options = OutputOptions(
        str(tmp_path), csv=True, table=get_merge_request_table(store)
    )
    args = host, parse_project_requests(spark, ["1"]), ReportOptions(), output_options

    def fail_write(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(outputs, "write_combined", fail_write)
        run_report(*args)
    result = run_report(*args)
    assert list(tmp_path.glob(f"*/{COMPLETE_MARKER}")) == [
        Path(result.folder) / COMPLETE_MARKER
    ]
    assert get_merge_request_table(store).read().count() == 3


def test_repeated_sync_updates_only_synced_at_and_stale_sync_is_noop(host, store):
    table = get_merge_request_table(store)
    older_df = host.fetches.where("year(fetched_at) = 2025")
    newer_df = host.fetches.where("year(fetched_at) = 2026")
    states = []
    for fetches_df, expected_count in ((newer_df, 4), (newer_df, 4), (older_df, 1)):
        assert (
            sync_merge_requests(table, fetches_df, host.approvals, host.projects)
            == expected_count
        )
        states.append(
            (
                collect_sorted_rows(table.read().drop("synced_at")),
                set(collect_sorted_rows(table.read(), "synced_at")),
            )
        )
    (
        (first_rows, (first_synced_at,)),
        (second_rows, (second_synced_at,)),
        state_after_stale_sync,
    ) = states
    assert first_rows == second_rows and first_synced_at < second_synced_at
    assert state_after_stale_sync == states[1]


def test_synced_table_has_approvals_as_of_each_fetch_date(spark, odd_dir):
    expected = expected_rows(odd_dir, queries.mr_table_sync, "synced_requests")
    assert_same_rows(
        collect_sorted_rows(queries.mr_table_sync(spark, odd_dir).drop("synced_at")),
        expected,
    )
