"""Load snapshots into the inventory tables, with one commit across all tables per batch of runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.install_time import ZONE_OFFSETS
from fleetledger.plans.arrivals import ConsumedRecords
from fleetledger.plans.inventory.dry_run import sample_rows
from fleetledger.plans.inventory.ledger import (
    LEDGER_SCHEMA,
    build_ledger_rows,
    load_ledger,
)
from fleetledger.plans.inventory.rows import (
    PARSED_COUNT_COLUMNS,
    ZoneOffsets,
    count_parsed_rows,
)
from fleetledger.plans.inventory.tables import (
    PACKAGE_HISTORY,
    PACKAGES,
    ROLLUP_HISTORY,
    SERVER_HISTORY,
    SERVERS,
    TIME_WARNINGS,
    CurrentTable,
    HistoryTable,
    Table,
    WriteResult,
    expire_history,
)
from fleetledger.plans.quarantine import (
    MAX_ERROR_SAMPLES,
    LATE_RECORDS_TABLE,
    RejectSummary,
    quarantine_late_rejects,
    quarantine_unreadable,
)
from fleetledger.plans.runs import RunBatch, get_latest_start_time, iter_run_batches
from fleetledger.plans.sightings import deduplicate_package_lists
from fleetledger.scratch import materialize_with_metrics
from fleetledger.session import run_concurrently
from fleetledger.sinks.store import Store
from fleetledger.sources.json_files import Scan
from fleetledger.sources.snapshots import with_lost_counts
from fleetledger.sources.tables import empty_table

log = logging.getLogger(__name__)

MODES = ("current", "history", "both")
_LAST_LOADED_RUN = "last loaded run"
_TABLE_NAMES = "table names"


@dataclass(frozen=True)
class LoadOptions:
    """Options for :func:`load_snapshots`.

    Attributes:
        mode: Refresh the ``current`` tables, append to the ``history``, or ``both``.
        recreate: Truncate the current tables first. History is never reset.
        history_detail: Also keep every package row of every run. This produces a very large table.
        server_history: Also keep every server row of every run, with its packages nested.
        retention_days: Expire history more than this many days older than the latest run.
        dry_run: Only count and sample what would be written.
        strict: Fail on any unreadable or late input instead of quarantining it.
        zones: The UTC offset in hours of each time zone abbreviation in install times.
        table_names: Table name overrides, keyed by default name.
    """

    mode: str = "both"
    recreate: bool = False
    history_detail: bool = False
    server_history: bool = False
    retention_days: int | None = None
    dry_run: bool = False
    strict: bool = False
    zones: ZoneOffsets = field(default_factory=ZONE_OFFSETS.copy)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.retention_days is not None and self.retention_days < 0:
            raise ValueError("retention_days must not be negative")

    def tables(self) -> list[Table]:
        load_current = self.mode != "history"
        load_history = self.mode != "current"
        candidates = [
            (SERVERS, load_current),
            (PACKAGES, load_current),
            (ROLLUP_HISTORY, load_history),
            (SERVER_HISTORY, load_history and self.server_history),
            (PACKAGE_HISTORY, load_history and self.history_detail),
        ]
        return [
            replace(
                table,
                name=self.table_names.get(table.name, table.name),
                zones=self.zones,
            )
            for table, enabled in candidates
            if enabled
        ]


@dataclass
class TableReport:
    """Load metrics for one table: rows written, stale rows removed, and rows lost to unreadable input."""

    written: int = 0
    removed: int = 0
    failed: int = 0
    first_errors: list[str] = field(default_factory=list)


@dataclass
class LoadReport:
    """The result of a load, which is the same whether its runs are loaded individually or in a batch.

    Attributes:
        tables: Load metrics, keyed by table name.
        unreadable: Number of lines and files quarantined in ``unreadable_input``.
        late_records: Number of records quarantined in ``late_records`` for arriving after their run was loaded.
        time_warnings: Number of install times set to null and listed in ``install_time_warnings``.
        expired_runs: Number of runs expired from history tables, counted once per table.
        retired_folders: Folders still in storage that no table references any more.
        parsed, samples: The only fields populated by a dry run.
    """

    tables: dict[str, TableReport] = field(default_factory=dict)
    unreadable: int = 0
    late_records: int = 0
    time_warnings: int = 0
    expired_runs: int = 0
    retired_folders: list[str] = field(default_factory=list)
    parsed: dict[str, int] = field(default_factory=dict)
    samples: dict[str, str] = field(default_factory=dict)

    def add(
        self,
        tables: Sequence[Table],
        results: Sequence[WriteResult],
        failures: RejectSummary,
        rejects: DataFrame | None,
    ) -> None:
        """Add the metrics of one commit. ``failures`` summarizes its quarantined ``rejects``."""
        self.unreadable += failures.total
        for table, result in zip(tables, results, strict=True):
            table_report = self.tables[table.name]
            table_report.written += result.rows
            table_report.removed += (
                sum(result.turnover.removed) if result.turnover else 0
            )
            if not (failures.total and table.unit):
                continue
            if (
                failed_rows := with_lost_counts(rejects)
                .selectExpr(f"sum({table.unit.in_reject})")
                .first()[0]
            ):
                table_report.failed += failed_rows
                table_report.first_errors = [
                    *table_report.first_errors,
                    *failures.first,
                ][:MAX_ERROR_SAMPLES]


def load_snapshots(
    store: Store, scan: Scan, runs: DataFrame, options: LoadOptions | None = None
) -> LoadReport:
    """Incrementally load new ``runs`` from scanned JSON, then apply the retention policy.

    Whenever the current tables are refreshed, each run's counts are added to ``load_ledger``.
    """
    options = options or LoadOptions()
    if options.dry_run:
        return _build_dry_run_report(scan, runs, options.zones)
    tables = [*options.tables(), replace(TIME_WARNINGS, zones=options.zones)]
    report = load_tables(
        store,
        tables,
        scan.rows,
        runs,
        rejects=scan.rejects,
        recreate=options.recreate,
        strict=options.strict,
        keep_ledger=options.mode != "history",
    )
    with store.transaction():
        overrides = {
            default: name
            for default, name in options.table_names.items()
            if name in report.tables
        }
        previous = {
            default: name
            for default, name in get_loaded_table_names(store).items()
            if default not in report.tables
        }
        store.set_mark(_TABLE_NAMES, previous | overrides)
    report.time_warnings = report.tables.pop(TIME_WARNINGS.name).written
    if report.time_warnings:
        log.warning(
            "%d install times are unreadable; see the table %s",
            report.time_warnings,
            TIME_WARNINGS.name,
        )
    if options.retention_days is not None:
        history_tables = [
            table.name for table in tables if isinstance(table, HistoryTable)
        ]
        report.expired_runs = expire_history(
            store, history_tables, options.retention_days, get_latest_start_time(runs)
        )
    report.retired_folders = store.retired_folders()
    return report


def load_tables(
    store: Store,
    tables: Sequence[Table],
    records: DataFrame,
    runs: DataFrame,
    *,
    rejects: DataFrame | None = None,
    recreate: bool = False,
    strict: bool = False,
    keep_ledger: bool = False,
) -> LoadReport:
    """Incrementally load ``runs`` into each of ``tables``, creating any table that is missing.

    ``keep_ledger`` requires ``tables`` to include both current tables, with the server table first.
    """
    report = LoadReport({table.name: TableReport() for table in tables})
    to_reset = {
        table.name for table in tables if recreate and isinstance(table, CurrentTable)
    }
    watermarks = {
        table.name: None if table.name in to_reset else store.mark(table.name)
        for table in tables
    }
    consumed = get_consumed_records(store)
    min_watermark = get_last_fully_loaded_run(store, tables, recreate)
    max_watermark = max(
        (watermark for watermark in watermarks.values() if watermark is not None),
        default=None,
    )
    report.late_records = consumed.quarantine_late(
        records, runs, max_watermark, strict
    ).total
    report.unreadable = quarantine_late_rejects(
        store, rejects, min_watermark, strict
    ).total

    for batch in iter_run_batches(runs, after=min_watermark):
        pending = [
            (table, new_runs)
            for table in tables
            if (new_runs := batch.after(watermarks[table.name]))
        ]
        batch_rejects = None if rejects is None else batch.select(rejects)
        with store.transaction():
            while to_reset:
                store.truncate(to_reset.pop())
            failures = quarantine_unreadable(
                store, batch.select(records), batch_rejects, strict
            )
            actions = [
                partial(table.load, store, records, new_runs)
                for table, new_runs in pending
            ]
            *results, _ = run_concurrently(
                store.spark, *actions, partial(consumed.add, records, batch)
            )
            row_counts = [result.turnover for result in results if result.turnover]
            if keep_ledger and len(row_counts) == 2:
                load_ledger(store).upsert(
                    build_ledger_rows(records, batch, *row_counts)
                )
            for table, _ in pending:
                store.set_mark(table.name, batch.last.run_id)
            _update_last_loaded_run(store, batch.last.run_id)
        report.add([table for table, _ in pending], results, failures, batch_rejects)

    # Create or reset the tables even if there were no runs to load.
    with store.transaction():
        for table in tables:
            if table.name not in store.tables() or table.name in to_reset:
                store.replace(table.name, table.rows(RunBatch().stamp(records)))
                store.set_mark(table.name, None)
        if keep_ledger and not load_ledger(store).exists():
            load_ledger(store).replace(empty_table(store.spark, LEDGER_SCHEMA))
    if report.late_records:
        log.warning(
            "%d records came after their run was loaded; see the table %s",
            report.late_records,
            LATE_RECORDS_TABLE,
        )
    _log_table_reports(report.tables)
    return report


def upsert_snapshots(
    store: Store,
    records: DataFrame,
    *,
    rejects: DataFrame | None = None,
    recreate: bool = False,
    strict: bool = False,
) -> LoadReport:
    """Upsert records into both current tables without deleting, so every key ever reported is retained."""
    tables = [SERVERS, PACKAGES]
    with store.transaction():
        if recreate:
            for table in tables:
                store.truncate(table.name)
        failures = quarantine_unreadable(store, records, rejects, strict)
        deduped = deduplicate_package_lists(records, ["run_id", "record_id"])
        deduped, metrics = materialize_with_metrics(deduped, last_run=F.max("run_id"))
        results = run_concurrently(
            store.spark,
            *(partial(table.accumulate, store, records, deduped) for table in tables),
        )
        _update_last_loaded_run(store, metrics["last_run"] or 0)
    report = LoadReport({table.name: TableReport() for table in tables})
    report.add(tables, results, failures, rejects)
    _log_table_reports(report.tables)
    return report


def get_consumed_records(store: Store) -> ConsumedRecords:
    return ConsumedRecords(store, "load")


def get_last_fully_loaded_run(
    store: Store, tables: Sequence[Table], recreate: bool = False
) -> int | None:
    """Return the last run loaded into all of ``tables``, or None if any of them needs a full load."""
    watermarks = [
        None if recreate and isinstance(table, CurrentTable) else store.mark(table.name)
        for table in tables
    ]
    return None if None in watermarks else min(watermarks)


def get_last_loaded_run(store: Store) -> int:
    """Return the highest run ID loaded into the store, or 0 if there is none."""
    return store.mark(_LAST_LOADED_RUN) or 0


def get_loaded_table_names(store: Store) -> dict[str, str]:
    """Return the name overrides that tables were last loaded with, keyed by default name."""
    return store.mark(_TABLE_NAMES) or {}


def _update_last_loaded_run(store: Store, run_id: int) -> None:
    store.set_mark(_LAST_LOADED_RUN, max(run_id, get_last_loaded_run(store)))


def _build_dry_run_report(
    scan: Scan, runs: DataFrame, zones: ZoneOffsets
) -> LoadReport:
    records = scan.rows.join(runs, "run_id", "left_semi")
    counts = count_parsed_rows(records, ["run_id"], zones)
    totals = counts.agg(
        *(
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in PARSED_COUNT_COLUMNS
        )
    ).first()
    parsed = {**totals.asDict(), "unreadable": scan.rejects.count()}
    return LoadReport(parsed=parsed, samples=sample_rows(records, "run_id", zones))


def _log_table_reports(reports: Mapping[str, TableReport]) -> None:
    for name, report in reports.items():
        log.info(
            "%s: %d rows written, %d stale removed, %d failed",
            name,
            report.written,
            report.removed,
            report.failed,
        )
