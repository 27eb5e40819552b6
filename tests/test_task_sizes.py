"""Tests that task size stays bounded as input grows and that jobs avoid unnecessary shuffles and broadcasts."""

import gzip
import json
from collections import Counter
from datetime import date
from functools import partial
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators import graph
from fleetledger.operators.joins import lookup, packed_lookup
from fleetledger.operators.ordered import sort_groups
from fleetledger.plans.inventory.rows import name_counts
from fleetledger.plans.sightings import daily_sightings
from fleetledger.plans.timeline import advisories
from fleetledger.plans.timeline.queries import advisory_remediation, vulnerable_servers
from fleetledger.scratch import materialize
from fleetledger.sources import snapshots
from fleetledger.streaming import batches, inventory
from tests.support import (
    create_arrow_table,
    make_package_entry,
    get_final_plan,
    create_df,
    collect_plan_metrics,
    make_snapshot_record,
    create_records_df,
    collect_sorted_rows,
    create_runs_df,
    settings,
    utc,
    write_tables,
)


@pytest.fixture
def exposed_fleet(spark, monkeypatch):
    """Return records, runs and advisories for ten servers that are vulnerable, patched, then vulnerable again.

    The 30 records, 30 package entries and 40 advisory matches need 20 tasks at 5 rows per task.
    """
    monkeypatch.setattr(advisories, "_ROWS_PER_TASK", 5)
    records = [
        make_snapshot_record(run_id, str(n), [make_package_entry("ssl", version)])
        for n in range(10)
        for run_id, version in enumerate("121", 1)
    ]
    advisory_rows = [
        (advisory_id, "ssl", date(2025, 1, 1), "high", None, "2")
        for advisory_id in (1, 2)
    ]
    runs_df = create_runs_df(spark, "2026-01-01", "2026-01-03", "2026-01-04")
    return (
        create_records_df(spark, records),
        runs_df,
        create_df(spark, schemas.ADVISORIES, advisory_rows),
    )


def test_open_exposures_partition_count_scales_with_row_count(exposed_fleet):
    exposures_df = advisories.open_exposures(*exposed_fleet)
    assert collect_plan_metrics(exposures_df, "Exchange", "numPartitions") == [20, 20]
    actual = sorted(
        (row.uuid, row.advisory_id, row.affected_since)
        for row in exposures_df.collect()
    )
    assert actual == [
        (str(n), advisory_id, date(2026, 1, 4))
        for n in range(10)
        for advisory_id in (1, 2)
    ]


def test_skewed_uuid_is_partially_deduplicated_before_final_shuffle(spark):
    records_df = create_records_df(spark, [make_snapshot_record(1, "clone")] * 500)
    sightings_df = daily_sightings(
        records_df, create_runs_df(spark, "2026-01-01"), tasks=4
    )
    assert collect_plan_metrics(sightings_df, "Exchange", "shuffleRecordsWritten") == [
        4,
        500,
    ]
    assert [row.record_id for row in sightings_df.collect()] == [500]


def read_landed_records(folder):
    """Return a list of JSON records for each gzipped part file, ordered by file name."""
    files = sorted(folder.glob("part-*"))
    return [
        list(map(json.loads, gzip.decompress(file.read_bytes()).splitlines()))
        for file in files
    ]


def test_agent_files_are_compressed_and_ordered(spark, tmp_path):
    records_df = create_records_df(
        spark,
        [
            make_snapshot_record(1, str(n * 7 % 40), ["ssl"], record_id=n * 7 % 40)
            for n in range(40)
        ],
    )
    snapshots.write_runs_as_agent_files(
        records_df, str(tmp_path / "inbox"), files_per_run=4
    )
    files = read_landed_records(tmp_path / "inbox" / "run_id=1")
    assert len(files) >= 4
    assert [server["uuid"] for file in files for server in file] == list(
        map(str, range(40))
    )
    assert set(files[0][0]) == {
        "uuid",
        "naam",
        "name",
        "group",
        "email",
        "owner",
        "sl",
        "managed",
        "extraPackages",
    }


def test_record_id_assignment_sorts_only_one_row_per_split(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []
    lines = [json.dumps({"uuid": str(n)}) for n in range(1, 61)]
    monkeypatch.setattr(
        snapshots,
        "sort_groups",
        lambda *args: sorted_row_counts.append(args[0].count()) or sort_groups(*args),
    )
    (tmp_path / "a.jsonl").write_text("\n\n".join(lines[:20]))
    (tmp_path / "b.json").write_text(f"[{','.join(lines[20:30])}]")
    # Synthetic input: a malformed line, offset by a line with two servers so the line and record counts match.
    (tmp_path / "c.jsonl").write_text(
        "\n".join([lines[30], "{", ",".join(lines[31:33]), *lines[33:40]])
    )
    (tmp_path / "d.jsonl.gz").write_bytes(gzip.compress("\n".join(lines[40:]).encode()))
    valid_df, rejected_df = snapshots.scan_snapshot(spark, str(tmp_path), 1)
    assert collect_sorted_rows(valid_df, "record_id", "uuid") == [
        (n, str(n)) for n in range(1, 61)
    ]
    assert (sorted_row_counts, rejected_df.count()) == ([4], 1)


def test_packed_lookup_broadcasts_one_row_per_block_without_shuffle(spark):
    keys = [(run, n) for run in (None, 1) for n in range(-256, 512)]
    values = {
        (run, n): n if n % 2 else None
        for run, n in keys
        if n % 3 == (run or 0) and n < 256
    }
    lookup_df = create_df(
        spark,
        "run long, n long, value int",
        [(*key, value) for key, value in values.items()],
    )
    joined_df = packed_lookup(
        create_df(spark, "run long, n long", keys), lookup_df, ["run", "n"]
    )
    assert collect_plan_metrics(joined_df, "BroadcastExchange", "numOutputRows") == [4]
    assert collect_plan_metrics(joined_df, "Exchange", "shuffleRecordsWritten") == []
    assert collect_sorted_rows(joined_df) == [(*key, values.get(key)) for key in keys]


@pytest.mark.parametrize("broadcast_limit, shuffles", [("10m", 2), ("-1", 3)])
def test_remediation_partition_count_scales_with_row_count(
    spark, exposed_fleet, broadcast_limit, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        totals_df = advisories.remediation(*exposed_fleet)
        assert (
            collect_plan_metrics(totals_df, "Exchange", "numPartitions").count(20)
            == shuffles
        )
    assert collect_sorted_rows(totals_df) == [(None, "high", 40, 20, 20, 0, 20, 2.0, 2)]


@pytest.fixture
def large_history(tmp_path, monkeypatch):
    """Write 1,500 servers with the same vulnerable version to one file about 10x the target task size."""
    monkeypatch.setattr(advisories, "_TASK_BYTES", 12_000)
    monkeypatch.setattr(advisories, "_JOIN_BYTES", 12_000)
    monkeypatch.setattr(advisories, "_ROWS_PER_TASK", 150)
    runs = [(1, date(2026, 1, 1), utc("2026-01-01T02:00"))]
    folder = write_tables(
        tmp_path,
        snapshot_runs=runs,
        advisories=[(1, "ssl", date(2025, 1, 1), "high", None, "2")],
    )
    records = [
        make_snapshot_record(1, sha256(b"%d" % n).hexdigest(), ["ssl"], record_id=n)
        for n in range(1500)
    ]
    table = create_arrow_table(schemas.SERVER_SNAPSHOTS, records)
    pq.write_table(table, tmp_path / "server_snapshots.parquet", row_group_size=100)
    return folder


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (advisory_remediation, "still_open", [(1500,)]),
        (vulnerable_servers, "days_exposed", [(0,)] * 1500),
    ],
)
def test_large_history_scan_and_join_are_split_across_tasks(
    spark, large_history, monkeypatch, query, column, expected
):
    partition_sizes_per_step = []

    def record_partition_sizes(df):
        if "uuid" in df.columns:
            partition_sizes_per_step.append(
                Counter(
                    partition_id
                    for partition_id, _ in df.select(
                        F.spark_partition_id(), "uuid"
                    ).collect()
                )
            )
        return df

    monkeypatch.setattr(
        advisories,
        "daily_sightings",
        lambda records_df, *args: daily_sightings(
            record_partition_sizes(records_df), *args
        ),
    )
    monkeypatch.setattr(
        advisories, "lookup", lambda *args: record_partition_sizes(lookup(*args))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        original_conf = spark.conf.getAll
        assert collect_sorted_rows(query(spark, large_history), column) == expected
        assert spark.conf.getAll == original_conf
    assert [sizes.total() for sizes in partition_sizes_per_step] == [1500, 1500]
    assert max(max(sizes.values()) for sizes in partition_sizes_per_step) <= 300


@pytest.fixture
def large_feed(spark, tmp_path, monkeypatch):
    """Return a replay source of 1,500 single-package servers in one file about 10x the target task size."""
    monkeypatch.setattr(batches, "_TASK_BYTES", 12_000)
    records_df = create_records_df(
        spark,
        [
            make_snapshot_record(1, str(n), [sha256(b"%d" % n).hexdigest()])
            for n in range(1500)
        ],
    )
    return batches.ReplaySource(
        records_df.coalesce(1), F.col("record_id"), str(tmp_path / "inbox")
    )


def test_large_batch_rollup_is_split_across_tasks(
    spark, store, large_feed, monkeypatch
):
    partition_sizes = []

    def spy_name_counts(batch_df, keep):
        partition_sizes.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return name_counts(batch_df, keep)

    monkeypatch.setattr(inventory, "name_counts", spy_name_counts)
    original_conf = spark.conf.getAll
    batches.replay_feeds(
        [large_feed], partial(inventory.keep_rollup, store=store), deliveries=1
    )
    assert sum(partition_sizes) == 1500 and max(partition_sizes) <= 300
    assert collect_sorted_rows(inventory.live_rollup(store).read()) == [
        (1, *[None] * 5, 1500, 1500, 1500)
    ]
    assert spark.conf.getAll == original_conf


def test_large_backfill_increases_install_state_partitions(store, large_feed):
    queries = []

    def start_query(records_df):
        queries.append(inventory.count_weekly_installs(records_df, store))
        return queries[-1]

    batches.replay_feeds([large_feed], start_query, deliveries=1)
    assert queries[0].lastProgress["stateOperators"][0]["numShufflePartitions"] >= 10
    assert collect_sorted_rows(inventory.weekly_installs(store).read(), "installs") == [
        (1500,)
    ]


def test_backlog_is_fully_processed_in_batches_bounded_by_partition_count(
    spark, store, large_feed
):
    large_feed.table.write.option("maxRecordsPerFile", 250).parquet(large_feed.inbox)
    batch_sizes = []
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = batches.start_foreach_batch(
            large_feed.stream(),
            store,
            "sizes",
            lambda batch_df: batch_sizes.append(batch_df.count()),
        )
    query.awaitTermination()
    assert sum(batch_sizes) == 1500 and max(batch_sizes) <= 500


def test_pagerank_iterations_do_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    scores_df = graph.pagerank(
        create_df(
            spark,
            "source string, target string, weight long",
            [("a", "b", 1), ("b", "a", 3)],
        )
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx({"a": 0.5, "b": 0.5})
    _, *iteration_plans = plans
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)


def test_runs_are_written_to_compressed_files_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_RECORDS_PER_FILE", 15)
    records_df = create_records_df(
        spark, [make_snapshot_record(1, str(n), ["ssl"]) for n in range(40)]
    )
    path = tmp_path / "runs"
    snapshots.write_runs_as_json_lines(records_df.coalesce(1), str(path))
    assert list(map(len, read_landed_records(path / "run_id=1"))) == [15, 15, 10]
    assert collect_sorted_rows(
        snapshots.scan_runs(spark, str(path)).rows, *records_df.columns
    ) == collect_sorted_rows(records_df)
