"""Queries that run the snapshot load and its individual stages on a directory of input tables.

Each query loads into a new store the way a deployment would: first a backfill of the earlier runs,
then an incremental load of the latest run.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.dates import utc_date
from fleetledger.operators.joins import lookup
from fleetledger.plans.inventory.dry_run import summarize_files, sample_rows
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
    PACKAGE_HISTORY,
    PACKAGES,
    ROLLUP_HISTORY,
    SERVER_HISTORY,
    SERVERS,
    HistoryTable,
    Table,
    expire_history,
)
from fleetledger.plans.runs import split_backfill_and_latest, get_latest_start_time
from fleetledger.schemas import BUILD, SERVER
from fleetledger.scratch import new_job_path, materialize
from fleetledger.sinks.store import Store
from fleetledger.sources import snapshots
from fleetledger.sources.tables import Tables

log = logging.getLogger(__name__)


def inventory_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON snapshots into the current tables and the rollup history; return each run's counts."""
    tables = Tables(spark, data_dir)
    work_dir = new_job_path(spark, "daily-load")
    snapshots.write_runs_as_json_lines(tables.records, f"{work_dir}/landing")
    scan = snapshots.scan_runs(spark, f"{work_dir}/landing")
    store = Store(spark, f"{work_dir}/store")
    for runs in split_backfill_and_latest(tables.runs):
        load_snapshots(store, scan, runs, LoadOptions(mode="both"))
    return load_ledger(store).read()


def inventory_current_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current server table after all runs: one row per server, with its packages nested."""
    servers = _load_into_store(Tables(spark, data_dir), SERVERS).read(SERVERS.name)
    return servers.select(
        "record_id", *SERVER, "package_count", "snapshot_date", "packages"
    )


def inventory_current_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current package table after all runs: one row per server and build, for dashboards."""
    packages = _load_into_store(Tables(spark, data_dir), PACKAGES).read(PACKAGES.name)
    return packages.select("doc_id", *SERVER, *BUILD, "installtime", "snapshot_date")


def inventory_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots without deleting; return each server with the number of builds it ever reported."""
    store = Store(spark, new_job_path(spark, "upsert-load"))
    for records in split_backfill_and_latest(Tables(spark, data_dir).records):
        upsert_snapshots(store, records)
    servers = lookup(
        store.read(SERVERS.name),
        store.read(PACKAGES.name).groupBy("uuid").count(),
        ["uuid"],
        "left",
    )
    package_rows = F.when(F.col("uuid").isNotNull(), F.coalesce("count", F.lit(0)))
    return servers.select(
        "record_id", *SERVER, "package_count", package_rows.alias("package_rows")
    )


def inventory_rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup history: server, package and distinct name counts per run and ownership bucket."""
    return _load_into_store(Tables(spark, data_dir), ROLLUP_HISTORY).read(
        ROLLUP_HISTORY.name
    )


def inventory_server_history(
    spark: SparkSession, data_dir: str, retention_days: int = 180
) -> DataFrame:
    """Return the server records of every run within the retention period."""
    history = _load_retained_history(
        Tables(spark, data_dir), SERVER_HISTORY, retention_days
    )
    return history.select("record_id", "run_at", *SERVER, "package_count")


def inventory_package_history(
    spark: SparkSession, data_dir: str, retention_days: int = 90
) -> DataFrame:
    """Return the audit history: every package of every server and run within the retention period."""
    history = _load_retained_history(
        Tables(spark, data_dir), PACKAGE_HISTORY, retention_days
    )
    return history.select(
        "record_id", "position", "run_at", *SERVER, *BUILD, "installtime"
    )


def history_expiry(
    spark: SparkSession, data_dir: str, retention_days: int = 90
) -> DataFrame:
    """Load and expire all three history tables; count the deleted and retained rows per table and day."""
    tables = Tables(spark, data_dir)
    history_tables = {
        "servers": SERVER_HISTORY,
        "packages": PACKAGE_HISTORY,
        "rollup": ROLLUP_HISTORY,
    }
    store = Store(spark, new_job_path(spark, "history-expiry"))
    load_tables(store, list(history_tables.values()), tables.records, tables.runs)

    def count_stored_rows(count_column: str) -> DataFrame:
        dfs = [
            store.read_files(table.name).select(
                F.lit(label).alias("history"), utc_date(F.col("run_at")).alias("day")
            )
            for label, table in history_tables.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            .groupBy("history", "day")
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialize(count_stored_rows("rows_before"))
    expire_history(
        store,
        [table.name for table in history_tables.values()],
        retention_days,
        get_latest_start_time(tables.runs),
    )
    joined = counts_before.join(
        count_stored_rows("rows_after"), ["history", "day"], "left"
    ).fillna({"rows_after": 0})
    return joined.selectExpr(
        "history",
        "day",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def inventory_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current tables and the rollup as bulk files for a search index; return the documents."""
    tables = Tables(spark, data_dir)
    work_dir = new_job_path(spark, "search-export")
    store = Store(spark, f"{work_dir}/store")
    load_tables(store, LoadOptions().tables(), tables.records, tables.runs)
    export_changes(store, f"{work_dir}/bulk")
    return build_search_documents(store).drop("run_id")


def inventory_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw snapshot file, count the rows that loading it would write, and log sample rows."""
    files = Tables(spark, data_dir).landed_files.where("feed = 'inventory'")
    parsed = snapshots.parse_files(files)
    for kind, sample in sample_rows(parsed.where("reason IS NULL"), "file_id").items():
        log.info("sample %s row: %s", kind, sample)
    return summarize_files(files, parsed)


def _load_into_store(tables: Tables, target: Table) -> Store:
    store = Store(tables.spark, new_job_path(tables.spark, target.name))
    for runs in split_backfill_and_latest(tables.runs):
        load_tables(store, [target], tables.records, runs)
    return store


def _load_retained_history(
    tables: Tables, history_table: HistoryTable, retention_days: int
) -> DataFrame:
    store = _load_into_store(tables, history_table)
    expire_history(
        store, [history_table.name], retention_days, get_latest_start_time(tables.runs)
    )
    return store.read(history_table.name)
