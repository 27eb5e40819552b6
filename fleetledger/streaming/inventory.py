"""Streaming jobs over snapshot records.

Each job returns its running query. ``every`` is the trigger interval; if unset, the job processes all available
input and stops. The runs table is static: records of runs missing from it at query start are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.dates import week_start
from fleetledger.functions.servers import package_count, package_list, server_doc_id
from fleetledger.operators.keyed import find_new_keys, latest_per_key, upsert
from fleetledger.plans.inventory.rows import (
    name_counts,
    package_rows,
    rollup_from_name_counts,
)
from fleetledger.plans.runs import build_sequence_index
from fleetledger.plans.sightings import filter_non_null_uuid
from fleetledger.schemas import (
    BUILD,
    OWNERSHIP,
    SERVER,
    SERVER_SNAPSHOTS,
    SNAPSHOT_RUNS,
)
from fleetledger.scratch import materialize, materialize_with_metrics
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store
from fleetledger.sources.tables import empty_table
from fleetledger.streaming.batches import (
    start_foreach_batch,
    start_timed_foreach_batch,
    make_triggered_writer,
)
from fleetledger.streaming.live_counts import (
    update_assignment_counts,
    get_earliest_assignments,
)

PACKAGE_HISTORY = "live_package_history"


def live_servers(store: Store) -> KeyedTable:
    return KeyedTable(
        store, "live_servers", ["doc_id"], version=["run_id", "record_id"]
    )


def live_rollup(store: Store) -> KeyedTable:
    return KeyedTable(store, "live_rollup", ["run_id", *OWNERSHIP])


def weekly_installs(store: Store) -> KeyedTable:
    return KeyedTable(store, "weekly_installs", ["week_start", "owner", "email", "sl"])


def server_status(store: Store) -> KeyedTable:
    return KeyedTable(store, "server_status", ["uuid"])


def keep_current_servers(
    records: DataFrame, runs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`live_servers` with the servers from the latest snapshot date seen so far.

    The first record with a newer date truncates the table; records with older dates are ignored.
    """
    table = live_servers(store)
    servers_df = records.join(runs, "run_id").select(
        server_doc_id().alias("doc_id"),
        "run_id",
        "record_id",
        *SERVER,
        package_count().alias("package_count"),
        "snapshot_date",
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_day = batch_df.agg(F.max(F.unix_date("snapshot_date"))).first()[0]
        stored_day = store.mark(table.name)
        if stored_day is None or (batch_day is not None and batch_day > stored_day):
            store.truncate(table.name)
            store.set_mark(table.name, batch_day)
        current_df = batch_df.where(
            F.unix_date("snapshot_date") == F.lit(store.mark(table.name))
        )
        table.upsert(latest_per_key(current_df, table.key, table.version))

    return start_foreach_batch(servers_df, store, table.name, process_batch, every)


def append_package_history(
    records: DataFrame, runs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one row per package list entry to the store's ``live_package_history`` Parquet directory.

    Spark's file sink logs the files of each batch, which makes the append exactly-once.
    """
    writer = make_triggered_writer(
        _build_history_rows(records, runs), store, PACKAGE_HISTORY, every
    )
    return (
        writer.partitionBy("run_id")
        .format("parquet")
        .start(store.path(PACKAGE_HISTORY))
    )


def read_package_history(store: Store) -> DataFrame:
    """Read the rows committed by :func:`append_package_history`; the result is empty if there are none yet."""
    empty_df = _build_history_rows(
        empty_table(store.spark, SERVER_SNAPSHOTS),
        empty_table(store.spark, SNAPSHOT_RUNS),
    )
    return store.spark.read.schema(empty_df.schema).parquet(store.path(PACKAGE_HISTORY))


def keep_rollup(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`live_rollup` for every run, including late-arriving records.

    Distinct counts are not additive across batches, so intermediate counts are stored per run, ownership
    group and package name. Each batch updates the counts of the affected runs and recomputes their rollup.
    """
    table = live_rollup(store)
    counts_table_name = "live_rollup_names"

    def process_batch(batch_df: DataFrame) -> None:
        counts_df, metrics = materialize_with_metrics(
            name_counts(batch_df, ["run_id"]), runs=F.collect_set("run_id")
        )
        affected_runs = set(map(str, metrics["runs"]))
        if previous_parts := store.drop_parts(
            counts_table_name, lambda part: part.label in affected_runs
        ):
            grouped = counts_df.union(
                store.read_parts(counts_table_name, previous_parts)
            ).groupBy(*table.key, "package")
            counts_df = grouped.agg(
                F.sum("servers").alias("servers"), F.sum("entries").alias("entries")
            )
        store.append(counts_table_name, counts_df, label=F.col("run_id"))
        totals_df = store.read_parts(
            counts_table_name,
            [
                part
                for part in store.parts(counts_table_name)
                if part.label in affected_runs
            ],
        )
        table.upsert(rollup_from_name_counts(totals_df, ["run_id"]))

    projected_df = records.select(
        *table.key, package_list("name").alias("extra_packages")
    )
    return start_foreach_batch(projected_df, store, table.name, process_batch, every)


def count_weekly_installs(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`weekly_installs`, deduplicating installs that repeat across snapshots.

    An install is attributed to the owner on its earliest record, so a late-arriving earlier record can reassign it.
    Known installs are kept in Spark's state store, and each batch accesses only its own keys.
    """
    install_key = ["uuid", *BUILD, "installtime"]
    order_cols = ["run_id", "record_id"]
    counts_table = weekly_installs(store)
    packages_df = package_rows(filter_non_null_uuid(records), order_cols).where(
        "installtime IS NOT NULL"
    )
    installs_df = packages_df.withColumn("week_start", week_start(F.col("installtime")))

    def process_batch(assignments_df: DataFrame) -> None:
        update_assignment_counts(
            assignments_df,
            counts_table,
            "installs",
            KeyedTable(store, "reassigned_installs", install_key),
        )

    return start_timed_foreach_batch(
        get_earliest_assignments(
            installs_df, install_key, order_cols, counts_table.key
        ),
        store,
        counts_table.name,
        process_batch,
        every,
    )


def track_server_status(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`server_status`, marking each server as active or missing.

    Spark's state store holds each server's runs and latest contact details. A batch with only known runs
    upserts just its own servers; the first record of a new run recomputes ``runs_silent`` for all servers.
    """
    table = server_status(store)
    runs_table_name = "seen_runs"
    servers_df = records.groupBy("uuid").agg(
        F.collect_set("run_id").alias("runs"),
        F.max_by(F.struct("owner", "email"), F.struct("run_id", "record_id")).alias(
            "contact"
        ),
    )

    def process_batch(batch_df: DataFrame) -> None:
        changed_df = materialize(batch_df)
        batch_runs_df = changed_df.select(F.explode("runs").alias("run_id"))
        known_runs_df = (
            store.read(runs_table_name)
            if store.parts(runs_table_name)
            else batch_runs_df.limit(0)
        )
        new_runs = store.append(
            runs_table_name, find_new_keys(known_runs_df, batch_runs_df, ["run_id"])
        )
        updates_df = filter_non_null_uuid(changed_df).selectExpr(
            "uuid",
            "array_min(runs) AS first_run",
            "array_max(runs) AS last_run",
            "bigint(size(runs)) AS runs_seen",
            "contact.*",
        )
        if new_runs and table.exists():
            table.replace(
                _with_status(
                    upsert(table.read(), updates_df, table.key),
                    store.read(runs_table_name),
                )
            )
        else:
            table.upsert(_with_status(updates_df, store.read(runs_table_name)))

    return start_foreach_batch(servers_df, store, table.name, process_batch, every)


def _build_history_rows(records: DataFrame, runs: DataFrame) -> DataFrame:
    timestamped_df = records.join(
        runs.select("run_id", F.col("started_at").alias("run_at")), "run_id"
    )
    return package_rows(timestamped_df, ["run_id", "record_id", "run_at"])


def _with_status(servers: DataFrame, runs: DataFrame) -> DataFrame:
    later_runs_df = build_sequence_index(runs, "run_id").selectExpr(
        "run_id AS last_run", "later"
    )
    return servers.join(later_runs_df, "last_run").selectExpr(
        "uuid",
        "first_run",
        "last_run",
        "runs_seen",
        "bigint(later) AS runs_silent",
        "IF(later = 0, 'ACTIVE', 'MISSING') AS status",
        "owner",
        "email",
    )
