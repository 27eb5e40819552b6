"""Backfill the streaming jobs from a directory of input tables.

Each query writes its input to an inbox in three chunks, restarts the stream for each chunk, and returns
the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.operators.joins import packed_lookup
from fleetledger.plans.inventory.load import LoadOptions, load_tables
from fleetledger.plans.inventory.tables import SERVER_HISTORY, SERVERS, TIME_WARNINGS
from fleetledger.plans.runs import iter_run_batches
from fleetledger.schemas import BUILD, SERVER
from fleetledger.scratch import new_job_path
from fleetledger.sinks.store import Store
from fleetledger.sources.snapshots import write_runs_as_agent_files
from fleetledger.sources.tables import Tables
from fleetledger.streaming import feeds, inventory, merge_requests
from fleetledger.streaming.batches import DELIVERIES, ReplaySource, replay_feeds
from fleetledger.streaming.snapshots import announce_run, load_arriving_folders


def inventory_inbox_load(
    spark: SparkSession, data_dir: str, files_per_run: int = 4
) -> DataFrame:
    """Load runs arriving as JSON Lines folders and return the nested server history with an ``is_current`` flag."""
    tables = Tables(spark, data_dir)
    work_dir = new_job_path(spark, "inbox-load")
    store = Store(spark, f"{work_dir}/store")
    inbox = f"{work_dir}/inbox"
    options = LoadOptions(server_history=True)
    write_runs_as_agent_files(tables.records, inbox, files_per_run)
    for batch in iter_run_batches(tables.runs):
        for chunk_index in range(DELIVERIES):
            start, end = (
                len(batch.runs) * n // DELIVERIES
                for n in (chunk_index, chunk_index + 1)
            )
            for run in batch.runs[start:end]:
                announce_run(spark, f"{inbox}/run_id={run.run_id}", run)
            load_arriving_folders(inbox, store, options).awaitTermination()
    if not store.tables():
        load_tables(
            store, [SERVERS, SERVER_HISTORY, TIME_WARNINGS], tables.records, tables.runs
        )

    record_key = ["run_id", "record_id"]
    warnings_df = store.read(TIME_WARNINGS.name).selectExpr(
        *record_key, "1 AS warnings", "false AS is_current"
    )
    grouped = warnings_df.union(
        store.read(SERVERS.name).selectExpr(*record_key, "0", "true")
    ).groupBy(*record_key)
    record_status_df = grouped.agg(
        F.sum("warnings").cast("int").alias("warnings"),
        F.max("is_current").alias("is_current"),
    )
    return packed_lookup(
        store.read(SERVER_HISTORY.name), record_status_df, record_key
    ).selectExpr(
        "run_id",
        "record_id AS position",
        "run_at",
        *SERVER,
        "packages",
        "zeroifnull(warnings) AS time_warnings",
        "coalesce(is_current, false) AS is_current",
    )


def stream_current_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current server table, updated incrementally from snapshot records."""
    tables = Tables(spark, data_dir)
    store = _run_backfill(
        partial(inventory.keep_current_servers, runs=tables.runs), tables.records
    )
    return inventory.live_servers(store).read().drop("doc_id", "run_id")


def stream_package_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package audit history, with each incoming record appended exactly once."""
    tables = Tables(spark, data_dir)
    store = _run_backfill(
        partial(inventory.append_package_history, runs=tables.runs), tables.records
    )
    history_df = inventory.read_package_history(store)
    return history_df.select(
        "record_id", "position", "run_at", "uuid", "owner", *BUILD, "installtime"
    )


def stream_rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's rollup, updated incrementally and corrected for late-arriving records."""
    return inventory.live_rollup(
        _run_backfill(inventory.keep_rollup, Tables(spark, data_dir).records)
    ).read()


def stream_weekly_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install counts per week, owner, email and service level, deduplicated across snapshots."""
    store = _run_backfill(
        inventory.count_weekly_installs, Tables(spark, data_dir).records
    )
    return inventory.weekly_installs(store).read().where("installs > 0")


def stream_server_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's status (active or missing), updated as records arrive."""
    return inventory.server_status(
        _run_backfill(inventory.track_server_status, Tables(spark, data_dir).records)
    ).read()


def stream_mr_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed merge request table, upserted from fetches that may repeat or arrive late."""
    tables = Tables(spark, data_dir)
    store = _run_backfill(
        partial(merge_requests.keep_requests, projects=tables.projects),
        tables.merge_requests,
    )
    return merge_requests.live_requests(store).read()


def stream_mr_approval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merge request fetch joined to the approvals response that followed it, streaming both inputs."""
    tables = Tables(spark, data_dir)
    store = _run_backfill(
        merge_requests.pair_with_answers, tables.merge_requests, tables.approvals
    )
    return merge_requests.answered_fetches(store).read()


def stream_mr_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current merge request counts per project, month and state."""
    store = _run_backfill(
        merge_requests.count_by_month, Tables(spark, data_dir).merge_requests
    )
    return merge_requests.month_counts(store).read().where("mr_count > 0")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly file, object and malformed file counts per feed."""
    return feeds.feed_health(
        _run_backfill(feeds.watch_feeds, Tables(spark, data_dir).landed_files)
    ).read()


def _run_backfill(job: Callable[..., StreamingQuery], *tables: DataFrame) -> Store:
    spark = tables[0].sparkSession
    work_dir = new_job_path(spark, "stream")
    store = Store(spark, f"{work_dir}/store")
    replay_feeds(
        [_build_feed(table, f"{work_dir}/inbox-{i}") for i, table in enumerate(tables)],
        partial(job, store=store),
    )
    return store


def _build_feed(table: DataFrame, inbox: str) -> ReplaySource:
    """Build a replay source whose arrival order is ``record_id`` or ``file_id``, falling back to stored row order."""
    sequence_cols = [
        column for column in ("record_id", "file_id") if column in table.columns
    ]
    return ReplaySource(
        table,
        F.col(sequence_cols[0] if sequence_cols else "_metadata.row_index"),
        inbox,
    )
