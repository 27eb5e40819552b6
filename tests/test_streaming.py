"""Tests for late data, restarts and batch replay. Full backfills are checked against SQL elsewhere."""

import gzip
import json
import os
import time
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetledger import schemas
from fleetledger.plans.inventory.load import LoadOptions
from fleetledger.plans.quarantine import InvalidInputError
from fleetledger.plans.runs import Run
from fleetledger.scratch import get_shared_folder
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store
from fleetledger.streaming import feeds, inventory, merge_requests
from fleetledger.streaming.batches import start_foreach_batch, read_inbox
from fleetledger.streaming.live_counts import update_member_counts
from fleetledger.streaming.snapshots import (
    announce_run,
    load_arriving_folders,
    load_arriving_snapshots,
)
from tests.support import (
    make_approval_response,
    create_arrow_table,
    make_package_entry,
    make_mr_fetch,
    make_snapshot_record,
    collect_sorted_rows,
    create_runs_df,
    utc,
)


class StreamingJobHarness:
    """Run a streaming job, restarting it with a new Store instance for each delivery of input files."""

    def __init__(self, store, job, *input_schemas):
        self.store = store
        self.job = job
        self.layouts = input_schemas or [schemas.SERVER_SNAPSHOTS]
        self.inboxes = [Path(store.path(f"inbox{n}")) for n in range(len(self.layouts))]
        self.numbers = count(1)

    def land(self, *rows_per_inbox):
        for inbox, schema, rows in zip(
            self.inboxes, self.layouts, rows_per_inbox, strict=True
        ):
            inbox.mkdir(parents=True, exist_ok=True)
            rows_with_ids = [{"record_id": next(self.numbers), **row} for row in rows]
            pq.write_table(
                create_arrow_table(schema, rows_with_ids),
                inbox / f"{next(self.numbers)}.parquet",
            )

    def run(self):
        spark = self.store.spark
        sources = zip(self.inboxes, self.layouts, strict=True)
        streams = [
            read_inbox(spark, str(inbox), schema, max_files=1)
            for inbox, schema in sources
        ]
        self.job(*streams, store=Store(spark, self.store.path(""))).awaitTermination()

    def deliver(self, *rows_per_inbox):
        self.land(*rows_per_inbox)
        self.run()

    def forget_that_the_last_batch_ended(self):
        """Delete the latest checkpoint commit to simulate a crash between the sink's commit and Spark's."""
        latest_commit = max(
            Path(self.store.path("checkpoints")).glob("*/commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(store):
    pending_errors = [OSError("lost the cluster")]

    def copy_records(records_df, store):
        def process_batch(batch_df):
            store.append("copy", batch_df)
            if pending_errors and store.read("copy").count() > 1:
                raise pending_errors.pop()

        return start_foreach_batch(records_df, store, "copy", process_batch)

    job = StreamingJobHarness(store, copy_records)
    job.deliver([make_snapshot_record(1, "a")])
    with pytest.raises(StreamingQueryException):
        job.deliver([make_snapshot_record(1, "b")])
    assert collect_sorted_rows(store.read("copy"), "uuid") == [("a",)]
    job.run()
    job.forget_that_the_last_batch_ended()
    job.deliver([make_snapshot_record(1, "c")])
    assert collect_sorted_rows(store.read("copy"), "uuid") == [("a",), ("b",), ("c",)]


def test_late_record_does_not_restore_removed_server(spark, store):
    runs_df = create_runs_df(spark, "2026-01-01", "2026-01-02", "2026-01-02")
    job = StreamingJobHarness(
        store, partial(inventory.keep_current_servers, runs=runs_df)
    )
    job.deliver([make_snapshot_record(1, "a"), make_snapshot_record(1, "gone")])
    job.deliver([make_snapshot_record(3, "a"), make_snapshot_record(3, None)])
    job.deliver(
        [make_snapshot_record(1, "gone"), make_snapshot_record(9, "unknown run")]
    )
    job.deliver(
        [
            make_snapshot_record(2, "a"),
            make_snapshot_record(2, "b"),
            make_snapshot_record(2, None),
        ]
    )
    assert collect_sorted_rows(
        inventory.live_servers(store).read(), "uuid", "run_id"
    ) == [(None, 2), (None, 3), ("a", 3), ("b", 2)]


def test_history_append_is_idempotent_on_batch_replay(spark, store):
    job = StreamingJobHarness(
        store,
        partial(
            inventory.append_package_history, runs=create_runs_df(spark, "2026-01-01")
        ),
    )
    job.deliver([make_snapshot_record(1, "a", ["x", "x"])])
    job.forget_that_the_last_batch_ended()
    job.deliver([make_snapshot_record(1, "a", ["y"])])
    assert collect_sorted_rows(
        inventory.read_package_history(store), "package", "position"
    ) == [("x", 1), ("x", 2), ("y", 1)]


def test_late_record_updates_distinct_package_count_of_its_run(store):
    job = StreamingJobHarness(store, inventory.keep_rollup)
    job.land([make_snapshot_record(1, "a", ["x", None])])
    job.land([make_snapshot_record(2, "a", ["x"]), make_snapshot_record(1, "c", None)])
    job.deliver([make_snapshot_record(1, "b", ["x", "y", None])])
    assert len(store.parts("live_rollup_names")) == 2
    counts = collect_sorted_rows(
        inventory.live_rollup(store).read(),
        "run_id",
        "server_count",
        "package_count",
        "unique_package_count",
    )
    assert counts == [(1, 3, 5, 3), (2, 1, 1, 1)]


def test_late_record_from_earlier_run_reassigns_install(store):
    job = StreamingJobHarness(store, inventory.count_weekly_installs)
    job.deliver(
        [
            make_snapshot_record(2, "a", ["x"], owner="second"),
            make_snapshot_record(3, "a", ["x"], owner="third"),
        ]
    )
    assert collect_sorted_rows(
        inventory.weekly_installs(store).read(), "owner", "installs"
    ) == [("second", 1)]
    job.deliver([make_snapshot_record(1, "a", ["x"], owner="first")])
    expected = [
        (date(2024, 12, 30), owner, None, None, installs)
        for owner, installs in (("first", 1), ("second", 0))
    ]
    assert collect_sorted_rows(inventory.weekly_installs(store).read()) == expected


def test_reassigned_install_is_counted_once_across_replays_with_rocksdb_state(
    spark, store
):
    job = StreamingJobHarness(store, inventory.count_weekly_installs)
    job.deliver(
        [
            make_snapshot_record(5, "a", ["x"], owner=None),
            make_snapshot_record(5, "b", ["x"], owner=None),
        ]
    )
    job.forget_that_the_last_batch_ended()
    job.deliver(
        [
            make_snapshot_record(4, "a", ["x"], owner="other"),
            make_snapshot_record(6, "b", ["x"], owner="later"),
        ]
    )
    job.forget_that_the_last_batch_ended()
    job.deliver(
        [
            make_snapshot_record(3, "a", ["x"], owner=None),
            make_snapshot_record(3, "b", ["x"], owner=None),
        ]
    )
    job.deliver([make_snapshot_record(2, "a", ["x", "y"], owner="first")])
    counts = collect_sorted_rows(
        inventory.weekly_installs(store).read(), "owner", "installs"
    )
    assert counts == [(None, 1), ("first", 2), ("other", 0)]
    assert collect_sorted_rows(
        store.read("reassigned_installs"), "uuid", "package"
    ) == [("a", "x")]

    checkpoint = store.path("checkpoints/weekly_installs")
    assert "RocksDBStateStoreProvider" in Path(checkpoint, "offsets", "0").read_text()
    state_df = spark.read.format("statestore").load(checkpoint)
    assert collect_sorted_rows(state_df, "key.uuid", "key.package") == [
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
    ]


def test_updates_status_of_servers_absent_from_batch(store):
    job = StreamingJobHarness(store, inventory.track_server_status)
    status_table = inventory.server_status(store)
    job.deliver(
        [make_snapshot_record(2, "a", owner="new"), make_snapshot_record(2, "b")]
    )
    job.forget_that_the_last_batch_ended()
    job.deliver([make_snapshot_record(5, None)])
    assert collect_sorted_rows(status_table.read(), "uuid", "status") == [
        ("a", "MISSING"),
        ("b", "MISSING"),
    ]
    job.land([make_snapshot_record(5, "b")])
    job.deliver([make_snapshot_record(1, "a", owner="old")])
    assert collect_sorted_rows(status_table.read()) == [
        ("a", 1, 2, 2, 1, "MISSING", "new", None),
        ("b", 2, 5, 2, 0, "ACTIVE", None, None),
    ]


def test_merge_request_counts_track_state_changes_and_ignore_stale_fetches(store):
    job = StreamingJobHarness(
        store, merge_requests.count_by_month, schemas.MERGE_REQUESTS
    )
    for day, state in (("08", "opened"), ("15", "merged"), ("01", "locked")):
        job.deliver([make_mr_fetch(1, 1, f"2026-01-{day}T03:00", state=state)] * 2)
    assert collect_sorted_rows(merge_requests.month_counts(store).read()) == [
        (1, "(no date)", "merged", 1),
        (1, "(no date)", "opened", 0),
    ]


def test_joins_approval_responses_to_fetches_in_any_arrival_order(store):
    job = StreamingJobHarness(
        store,
        merge_requests.pair_with_answers,
        schemas.MERGE_REQUESTS,
        schemas.MR_APPROVALS,
    )
    joined_table = merge_requests.answered_fetches(store)
    job.deliver(
        [make_mr_fetch(1, 1, "2026-01-04T03:05")],
        [make_approval_response(1, 2, ["early"], "2026-03-01T03:10")],
    )
    assert collect_sorted_rows(joined_table.read(), "iid", "approved_by") == [
        (1, "n/a")
    ]
    job.deliver(
        [make_mr_fetch(1, 2, "2026-03-01T03:00")],
        [make_approval_response(1, 1, ["second"], "2026-01-04T03:15")],
    )
    assert collect_sorted_rows(joined_table.read(), "iid", "approved_by") == [
        (1, "second"),
        (2, "early"),
    ]
    job.deliver(
        [],
        [
            make_approval_response(1, 1, [], "2026-01-04T03:05"),
            make_approval_response(1, 1, ["before"], "2026-01-04T03:04:59"),
        ],
    )
    assert collect_sorted_rows(
        joined_table.read(), "iid", "answered_at", "approved_by"
    ) == [
        (1, datetime(2026, 1, 4, 3, 5), "-"),
        (2, datetime(2026, 3, 1, 3, 10), "early"),
    ]


def test_feed_health_includes_old_files_and_late_rows(store):
    def make_landed_file(received_at, body):
        return {"feed": "inventory", "received_at": utc(received_at), "body": body}

    job = StreamingJobHarness(store, feeds.watch_feeds, schemas.LANDED_FILES)
    job.deliver(
        [
            make_landed_file("2026-01-01T03:00", "[{}]"),
            make_landed_file("2026-01-01T04:00", "[]"),
            make_landed_file("2026-01-10", "[{},{}]"),
        ]
    )
    job.land([make_landed_file("2026-01-01T03:59:59.999999", None)])
    month_ago = datetime.now().timestamp() - 30 * 86400
    os.utime(
        max(job.inboxes[0].iterdir(), key=lambda path: int(path.stem)),
        (month_ago, month_ago),
    )
    job.run()
    assert collect_sorted_rows(
        feeds.feed_health(store).read(), "hour", "files", "malformed", "objects"
    ) == [
        (datetime(2026, 1, 1, 3), 2, 1, 1),
        (datetime(2026, 1, 1, 4), 1, 0, 0),
        (datetime(2026, 1, 10), 1, 0, 2),
    ]


def test_single_key_batch_reads_only_affected_buckets(spark, store, monkeypatch):
    members = KeyedTable(store, "members", ["id"], ["version"], buckets=20)
    counts = KeyedTable(store, "counts", ["team"], buckets=20)
    update_member_counts(
        members,
        spark.range(20_000).selectExpr("id", "1 AS version", "id % 2000 AS team"),
        counts,
        "size",
    )

    scanned_parts = []
    original_read_parts = store.read_parts
    monkeypatch.setattr(
        store,
        "read_parts",
        lambda table, parts: scanned_parts.extend(parts)
        or original_read_parts(table, parts),
    )
    update_member_counts(
        members,
        spark.range(1).selectExpr("id", "2 AS version", "7L AS team"),
        counts,
        "size",
    )
    assert (
        sum(
            pq.read_table(store.path(part.folder)).num_rows
            for part in set(scanned_parts)
        )
        < 1500
    )
    assert collect_sorted_rows(counts.read().where("size != 10")) == [(0, 9), (7, 11)]


def test_loads_folder_after_manifest_is_written_and_cleans_up_scratch_tables(
    spark, store, tmp_path
):
    def stage_run(run_id, **uuids_by_suffix):
        folder = tmp_path / "inbox" / f"site [{run_id}]"
        folder.mkdir(parents=True)
        for suffix, uuids in uuids_by_suffix.items():
            servers = [
                {"uuid": uuid, "extraPackages": [make_package_entry("x")]}
                for uuid in uuids
            ]
            text = (
                json.dumps(servers)
                if suffix == "json"
                else "\n".join(map(json.dumps, servers))
            )
            (folder / f"servers.{suffix}").write_text(text)
        return partial(
            announce_run,
            spark,
            str(folder),
            Run(run_id, date(2026, 1, run_id), utc(f"2026-01-0{run_id}")),
        )

    def run_stream():
        load_arriving_folders(
            str(tmp_path / "inbox"), Store(spark, store.path(""))
        ).awaitTermination()
        return collect_sorted_rows(
            store.read("load_ledger"),
            "run_id",
            "packages_parsed",
            "servers_removed",
            "servers_stored",
        )

    scratch_before = set(Path(get_shared_folder(spark)).glob("scratch-*"))
    announce_first = stage_run(1, json="ab", jsonl="cb")
    announce_late = stage_run(2, jsonl="z")
    announce_third = stage_run(3, jsonl="a")
    announce_empty = stage_run(4)
    announce_first()
    assert run_stream() == [(1, 4, 0, 3)]
    assert collect_sorted_rows(store.read("current_servers"), "uuid", "record_id") == [
        ("a", 1),
        ("b", 4),
        ("c", 3),
    ]
    StreamingJobHarness(store, None).forget_that_the_last_batch_ended()
    announce_empty()
    announce_third()
    assert run_stream() == [(1, 4, 0, 3), (3, 1, 2, 1), (4, 0, 1, 0)]
    announce_late()
    assert len(run_stream()) == 3
    assert collect_sorted_rows(store.read("late_records"), "run_id", "uuid") == [
        (2, "z")
    ]
    assert collect_sorted_rows(store.read("rollup_history"), "run_id") == [(1,), (3,)]
    assert set(Path(get_shared_folder(spark)).glob("scratch-*")) == scratch_before


def test_files_added_or_modified_after_manifest_are_reported_exactly_once(
    spark, store, tmp_path
):
    def write_file(name, *uuids):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        servers = [json.dumps({"uuid": uuid}) for uuid in uuids]
        (tmp_path / "inbox" / name).write_text(
            "\n".join(servers) if name.endswith("l") else f"[{','.join(servers)}]"
        )

    def write_manifest(run_id):
        announce_run(
            spark,
            f"{tmp_path}/inbox/{run_id}",
            Run(run_id, date(2026, 1, run_id), utc("2026-01-09")),
        )

    def run_stream():
        load_arriving_folders(
            str(tmp_path / "inbox"), Store(spark, store.path(""))
        ).awaitTermination()

    write_file("1/m.jsonl", "a", "b")
    write_file("2/early.jsonl", "waits")
    write_manifest(1)
    run_stream()
    write_file("1/a sorts first.jsonl", "late")
    write_file("1/site/z.json", "later")
    (tmp_path / "inbox" / "1" / "zero bytes.json").touch()
    run_stream()
    StreamingJobHarness(store, None).forget_that_the_last_batch_ended()
    write_file("1/m.jsonl", "a", "b", "appended")
    write_file("1/last.jsonl", "latest")
    write_manifest(2)
    run_stream()
    expected_late_records = [(1, 3, "late"), (1, 4, "later"), (1, 5, "latest")]
    assert (
        collect_sorted_rows(store.read("late_records"), "run_id", "record_id", "uuid")
        == expected_late_records
    )
    assert collect_sorted_rows(store.read("unreadable_input"), "reason") == [
        ("changed after it was loaded",),
        ("malformed",),
    ]
    assert collect_sorted_rows(
        store.read("load_ledger"), "run_id", "servers_parsed"
    ) == [(1, 2), (2, 1)]
    assert (
        store.read("consumed_files").count()
        == store.read("consumed_files").distinct().count()
        == 9
    )


@pytest.mark.parametrize("load", [load_arriving_snapshots, load_arriving_folders])
def test_same_size_overwrite_is_reported_once_without_new_files(
    spark, store, tmp_path, load
):
    def write_file(uuid, mtime):
        file.write_text(json.dumps([{"uuid": uuid}]))
        os.utime(file, (mtime, mtime))

    def run_stream(**options):
        load(
            str(inbox), Store(spark, store.path("")), LoadOptions(**options)
        ).awaitTermination()
        return (
            collect_sorted_rows(store.read("unreadable_input"), "run_id", "reason")
            if store.parts("unreadable_input")
            else []
        )

    inbox = tmp_path / "inbox"
    file = (
        inbox
        / ("1" if load is load_arriving_folders else "")
        / "fleet [é] 2026-01-01.json"
    )
    file.parent.mkdir(parents=True)
    write_file("a", 1000)
    if load is load_arriving_folders:
        announce_run(
            spark, str(file.parent), Run(1, date(2026, 1, 1), utc("2026-01-01"))
        )
    assert run_stream() == run_stream() == []
    write_file("b", 2000)
    with pytest.raises(InvalidInputError, match="changed after it was loaded"):
        run_stream(strict=True)
    assert run_stream() == run_stream() == [(1, "changed after it was loaded")]
    assert collect_sorted_rows(store.read("current_servers"), "uuid") == [("a",)]


def test_truncated_gzip_file_does_not_block_later_snapshots(store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for day, truncate_at in ((1, -9), (2, None)):
        file = inbox / f"2026-01-0{day}.json.gz"
        file.write_bytes(
            gzip.compress(json.dumps([{"uuid": f"day {day}"}]).encode())[:truncate_at]
        )
        os.utime(file, (day, day))
    load_arriving_snapshots(str(inbox), store).awaitTermination()
    assert collect_sorted_rows(store.read("unreadable_input"), "reason") == [
        ("malformed",)
    ]
    assert collect_sorted_rows(store.read("current_servers"), "uuid") == [("day 2",)]


def test_weekly_installs_fails_to_start_while_clock_is_behind_then_resumes(
    store, monkeypatch
):
    job = StreamingJobHarness(store, inventory.count_weekly_installs)
    an_hour_ago = time.time() - 3600
    job.land([make_snapshot_record(1, "a", ["x"])])
    job.run()
    job.land([make_snapshot_record(2, "a", ["x", "y"])])
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="clock is .* behind"
    ):
        patched.setattr(time, "time", lambda: an_hour_ago)
        job.run()
    job.run()
    assert collect_sorted_rows(inventory.weekly_installs(store).read(), "installs") == [
        (2,)
    ]


def test_glob_like_file_name_fails_stream_to_prevent_duplicate_read(store):
    job = StreamingJobHarness(store, inventory.keep_rollup)
    job.land([make_snapshot_record(1, "a")])
    pq.write_table(
        create_arrow_table(schemas.SERVER_SNAPSHOTS, [make_snapshot_record(1, "b")]),
        job.inboxes[0] / "site [2].parquet",
    )
    with pytest.raises(StreamingQueryException, match="looks like a pattern"):
        job.run()
