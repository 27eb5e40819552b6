"""Commands for fleet snapshots: load, accumulate, import, decommission, check, expire, search-export and drift."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger import schemas
from fleetledger.cli.common import (
    AddParser,
    add_command,
    add_key_value_option,
    print_json,
)
from fleetledger.functions.install_time import ZONE_OFFSETS
from fleetledger.plans.drift.report import build_report_from_exports, write_report
from fleetledger.plans.inventory.load import (
    MODES,
    LoadOptions,
    upsert_snapshots,
    get_last_loaded_run,
    load_snapshots,
    get_last_fully_loaded_run,
)
from fleetledger.plans.inventory.search_export import DOCUMENTS_PER_FILE, export_changes
from fleetledger.plans.inventory.tables import HISTORY_TABLES, expire_history
from fleetledger.plans.relational.importer import (
    LAST_IMPORTED_RUN,
    create_tables,
    import_runs,
    get_last_known_run,
)
from fleetledger.plans.relational.integrity import check_integrity
from fleetledger.plans.relational.model import Inventory
from fleetledger.plans.relational.retirement import GRACE_DAYS, retire_missing_servers
from fleetledger.plans.relational.run_log import DEFAULT_SOURCE, get_run_log_table
from fleetledger.plans.runs import create_single_run
from fleetledger.sinks.store import Store
from fleetledger.sources import snapshots
from fleetledger.sources.drift_exports import read_exports
from fleetledger.sources.json_files import Scan
from fleetledger.sources.tables import Tables
from fleetledger.streaming.snapshots import (
    load_arriving_folders,
    load_arriving_snapshots,
)

_INBOX_LOADS = {"files": load_arriving_snapshots, "folders": load_arriving_folders}


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "load", load)
    _add_snapshot_options(parser)
    parser.add_argument(
        "--mode",
        choices=MODES,
        default="both",
        help="the tables to maintain (default: both)",
    )
    parser.add_argument(
        "--recreate", action="store_true", help="empty the current tables first"
    )
    parser.add_argument(
        "--history-detail",
        action="store_true",
        help="also keep every package row of every run",
    )
    parser.add_argument(
        "--server-history",
        action="store_true",
        help="also keep every server row of every run",
    )
    parser.add_argument("--retention-days", type=int, help="expire older history")
    parser.add_argument(
        "--dry-run", action="store_true", help="count and sample, but write no table"
    )
    parser.add_argument(
        "--inbox",
        nargs="?",
        choices=_INBOX_LOADS,
        const="files",
        help="SNAPSHOT is an inbox in which each new file, or each folder with a run.manifest, is a run",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="with --inbox, keep polling, such as '5 minutes'",
    )
    add_key_value_option(
        parser,
        "--zone",
        "ZONE=HOURS",
        "a further time zone and its offset from UTC, such as EET=2",
    )
    add_key_value_option(
        parser,
        "--table",
        "DEFAULT=NAME",
        "another name for a table, such as current_servers=hosts",
    )

    parser = add_command(add_parser, "accumulate", accumulate)
    _add_snapshot_options(parser)
    parser.add_argument(
        "--recreate", action="store_true", help="empty the tables first"
    )

    parser = add_command(add_parser, "import", relational_import)
    _add_snapshot_options(parser)
    parser.add_argument(
        "--initial",
        metavar="DATA",
        help="a folder with db_ tables from which a new store starts",
    )
    parser.add_argument(
        "--source", default=DEFAULT_SOURCE, help="what the run log names as the origin"
    )

    parser = add_command(add_parser, "decommission", decommission)
    parser.add_argument("--store", required=True)
    parser.add_argument(
        "--days",
        type=int,
        default=GRACE_DAYS,
        help="how long a server may be missing (default: 14)",
    )

    parser = add_command(add_parser, "check", check)
    parser.add_argument("--store", required=True)

    parser = add_command(add_parser, "expire", expire)
    parser.add_argument("--store", required=True)
    parser.add_argument("--retention-days", type=int, required=True)
    parser.add_argument(
        "--tables", nargs="+", default=[table.name for table in HISTORY_TABLES]
    )

    parser = add_command(add_parser, "search-export", search_export)
    parser.add_argument("--store", required=True)
    parser.add_argument(
        "--out", required=True, metavar="FOLDER", help="a new folder for the bulk files"
    )
    parser.add_argument("--documents-per-file", type=int, default=DOCUMENTS_PER_FILE)
    parser.add_argument(
        "--everything",
        action="store_true",
        help="also the documents that were exported before",
    )
    add_key_value_option(
        parser,
        "--table",
        "DEFAULT=NAME",
        "the name of a table, if not that of the last load",
    )

    parser = add_command(add_parser, "drift", drift)
    parser.add_argument(
        "exports",
        help="a JSON export of package and version counts, or a folder of them",
    )
    parser.add_argument(
        "--csv", required=True, metavar="FOLDER", help="a new folder for the report"
    )
    parser.add_argument(
        "--lines",
        action="store_true",
        help="one export per line, each with its export_id",
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a snapshot into the current and history tables."""
    options = LoadOptions(
        mode=args.mode,
        recreate=args.recreate,
        history_detail=args.history_detail,
        server_history=args.server_history,
        retention_days=args.retention_days,
        dry_run=args.dry_run,
        strict=args.strict,
        zones=ZONE_OFFSETS | {zone.upper(): int(hours) for zone, hours in args.zone},
        table_names=dict(args.table),
    )
    store = Store(spark, args.store)
    if args.inbox:
        _INBOX_LOADS[args.inbox](
            args.snapshot, store, options, args.every
        ).awaitTermination()
        return
    last_completed_run = get_last_fully_loaded_run(
        store, options.tables(), options.recreate
    )
    with _iter_snapshots(
        store, args, "load", get_last_loaded_run(store), last_completed_run
    ) as (scan, runs):
        print_json(asdict(load_snapshots(store, scan, runs, options)))


def accumulate(spark: SparkSession, args: Namespace) -> None:
    """Upsert a snapshot into the server and package tables without deleting anything."""
    store = Store(spark, args.store)
    with _iter_snapshots(
        store, args, "accumulate", get_last_loaded_run(store), done=None
    ) as ((rows, rejects), _):
        report = upsert_snapshots(
            store, rows, rejects=rejects, recreate=args.recreate, strict=args.strict
        )
    print_json(asdict(report))


def relational_import(spark: SparkSession, args: Namespace) -> None:
    """Import a snapshot into the relational inventory and mark the servers that are missing."""
    store = Store(spark, args.store)
    if args.initial:
        create_tables(
            store, **Inventory.from_tables(Tables(spark, args.initial))._asdict()
        )
    with _iter_snapshots(
        store, args, "import", get_last_known_run(store), store.mark(LAST_IMPORTED_RUN)
    ) as (scan, runs):
        report = import_runs(
            store,
            scan.rows,
            runs,
            rejects=scan.rejects,
            strict=args.strict,
            source=args.source,
        )
    print_json(report._asdict())


def decommission(spark: SparkSession, args: Namespace) -> None:
    """Retire imported servers that are still missing after the grace period, and archive their package links."""
    print_json(retire_missing_servers(Store(spark, args.store), args.days)._asdict())


def check(spark: SparkSession, args: Namespace) -> None:
    """List the integrity constraints that the imported tables violate."""
    store = Store(spark, args.store)
    runs = (
        get_run_log_table(store).read() if get_run_log_table(store).exists() else None
    )
    violations_df = check_integrity(Inventory.from_store(store), runs).where(
        "violations > 0"
    )
    print_json(
        {
            f"{row.table_name}: {row.rule}": row.violations
            for row in violations_df.collect()
        }
    )


def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove runs older than the retention period from the history tables."""
    store = Store(spark, args.store)
    expired = expire_history(store, args.tables, args.retention_days, datetime.now(UTC))
    print_json({"expired_runs": expired, "retired_folders": store.retired_folders()})


def search_export(spark: SparkSession, args: Namespace) -> None:
    """Export changes to the loaded tables as bulk files for a search index."""
    export_changes(
        Store(spark, args.store),
        args.out,
        dict(args.table),
        args.documents_per_file,
        args.everything,
    )


def drift(spark: SparkSession, args: Namespace) -> None:
    """Build the drift CSV from exported package and version counts."""
    report = build_report_from_exports(
        read_exports(spark, args.exports, one_per_file=not args.lines)
    )
    print_json({"rows": write_report(report, args.csv, with_export_id=args.lines)})


def _add_snapshot_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "snapshot",
        help="a JSON array of servers, a .jsonl file of them, or a folder of such files",
    )
    parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--snapshot-date",
        type=date.fromisoformat,
        help="the day it describes (default: today, UTC)",
    )
    parser.add_argument(
        "--run-id",
        type=int,
        help="makes a retry harmless (default: the next free number)",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    parser.add_argument(
        "--runs",
        metavar="PARQUET",
        help="backfill this run table; SNAPSHOT then has JSON Lines in run_id=N folders",
    )


@contextmanager
def _iter_snapshots(
    store: Store, args: Namespace, job: str, last_run: int, done: int | None
) -> Iterator[tuple[Scan, DataFrame]]:
    """Yield the scan and run table for a single run after ``last_run``, or for a backfill after run ``done``.

    A backfill also rereads earlier run folders whose size has changed since ``job`` last succeeded.
    """
    spark = store.spark
    if not args.runs:
        run_id = last_run + 1 if args.run_id is None else args.run_id
        yield snapshots.scan_snapshot(spark, args.snapshot, run_id), create_single_run(
            spark, run_id, args.snapshot_date
        )
        return
    state_key = f"bytes read by {job}"
    folder_sizes = snapshots.get_run_folder_sizes(spark, args.snapshot)
    changed_run_ids = [
        int(run_id)
        for run_id, _ in folder_sizes.items() - (store.mark(state_key) or {}).items()
    ]
    runs = spark.read.schema(schemas.SNAPSHOT_RUNS).parquet(args.runs)
    yield snapshots.scan_runs(
        spark, args.snapshot, after=done, also=changed_run_ids
    ), runs
    if not vars(args).get("dry_run"):
        with store.transaction():
            store.set_mark(state_key, folder_sizes)
