"""Inventory table definitions and the logic for loading a batch of runs into each.

Every table tracks its last loaded run as a watermark in the store. The watermark is committed with
the rows, so a repeated or resumed load neither skips nor duplicates a run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.install_time import ZONE_OFFSETS
from fleetledger.operators.keyed import upsert
from fleetledger.plans.inventory import ledger, rows
from fleetledger.plans.inventory.rows import ZoneOffsets
from fleetledger.plans.runs import RunBatch, to_epoch_micros
from fleetledger.session import run_concurrently
from fleetledger.sinks.store import Store

RowBuilder = Callable[[DataFrame, Sequence[str], ZoneOffsets], DataFrame]


class WriteResult(NamedTuple):
    """The number of rows sent to a table, including duplicates, plus per-run row counts for a current table."""

    rows: int
    turnover: ledger.RunRowCounts | None = None


class RowGrain(NamedTuple):
    """A table's grain, as SQL expressions for the number of rows per record and per rejected line or file."""

    in_record: str
    in_reject: str


# Each unreadable line or file counts as at least one server.
PER_SERVER = RowGrain("1", "greatest(lost_servers, 1)")
PER_ENTRY = RowGrain("array_size(extra_packages.name)", "lost_entries")


@dataclass(frozen=True)
class CurrentTable:
    """A table keyed by ``doc_id`` that holds the state of the fleet as of the last loaded snapshot."""

    name: str
    shape: RowBuilder
    keys: ledger.KeyExtractor
    write_order: Sequence[str]
    unit: RowGrain
    zones: ZoneOffsets = field(default_factory=ZONE_OFFSETS.copy)

    def rows(self, run_records: DataFrame) -> DataFrame:
        return self.shape(
            run_records, ["run_id", "record_id", "snapshot_date"], self.zones
        )

    def load(self, store: Store, records: DataFrame, batch: RunBatch) -> WriteResult:
        """Upsert a batch of runs, each of which deletes the rows with a different snapshot date.

        A run with a new date overwrites the table, while a rerun on the same date deletes nothing. Only
        rows from the batch's last consecutive runs with the same date can remain, so just the keys are
        read from earlier runs. The counts still match those of loading the runs one by one.
        """
        final_runs = batch.final_series()
        incoming = self.rows(final_runs.stamp(records))
        existing = self._stored(store, incoming)
        superseded = RunBatch(batch.runs[: -len(final_runs.runs)])
        retained = existing.where(
            F.lit(not superseded) & (F.col("snapshot_date") == batch.last.snapshot_date)
        )
        merged = upsert(retained, incoming, ["doc_id"], self.write_order)

        # Track per-run key presence separately from the upsert to avoid sorting superseded keys.
        batch_keys = self.keys(
            batch.select(records).withColumn("bits", ledger.run_bitmask(batch))
        )
        all_keys = batch_keys.union(
            existing.select("doc_id", ledger.stored_bitmask(batch), F.lit(0))
        )
        key_stats = all_keys.groupBy("doc_id").agg(
            F.bit_or("bits").alias("bits"), F.sum("writes").alias("writes")
        )
        totals = key_stats.agg(
            F.sum("writes").alias("sent"), *ledger.run_row_count_aggregates(batch)
        )
        counts, _ = run_concurrently(
            store.spark, totals.first, partial(store.replace, self.name, merged)
        )
        return WriteResult(
            counts.sent or 0, ledger.RunRowCounts(counts.removed, counts.stored)
        )

    def accumulate(
        self, store: Store, records: DataFrame, deduped_records: DataFrame
    ) -> WriteResult:
        """Upsert ``deduped_records`` with a null snapshot date and no deletes. The row count covers all ``records``."""
        incoming = self.rows(
            deduped_records.withColumn("snapshot_date", F.lit(None).cast("date"))
        )
        store.replace(
            self.name,
            upsert(
                self._stored(store, incoming), incoming, ["doc_id"], self.write_order
            ),
        )
        return WriteResult(
            records.selectExpr(f"sum({self.unit.in_record})").first()[0] or 0
        )

    def _stored(self, store: Store, incoming: DataFrame) -> DataFrame:
        return store.read(self.name) if store.parts(self.name) else incoming.limit(0)


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table partitioned by run, so that expiry never rewrites a row."""

    name: str
    shape: RowBuilder
    keep: Sequence[str]
    unit: RowGrain | None = None
    zones: ZoneOffsets = field(default_factory=ZONE_OFFSETS.copy)

    def rows(self, run_records: DataFrame) -> DataFrame:
        return self.shape(run_records, self.keep, self.zones)

    def load(self, store: Store, records: DataFrame, batch: RunBatch) -> WriteResult:
        return WriteResult(
            store.append(
                self.name,
                self.rows(batch.stamp(records)),
                label=F.unix_micros("run_at"),
            )
        )


Table = CurrentTable | HistoryTable

_RECORD_KEY = ("run_id", "record_id")
SERVERS = CurrentTable(
    "current_servers",
    rows.keyed_server_rows,
    ledger.server_keys,
    _RECORD_KEY,
    PER_SERVER,
)
PACKAGES = CurrentTable(
    "current_packages",
    rows.keyed_package_rows,
    ledger.package_keys,
    (*_RECORD_KEY, "position"),
    PER_ENTRY,
)
ROLLUP_HISTORY = HistoryTable("rollup_history", rows.rollup_rows, ("run_id", "run_at"))
SERVER_HISTORY = HistoryTable(
    "server_history", rows.server_rows, (*_RECORD_KEY, "run_at"), PER_SERVER
)
PACKAGE_HISTORY = HistoryTable(
    "package_history", rows.package_rows, (*_RECORD_KEY, "run_at"), PER_ENTRY
)
TIME_WARNINGS = HistoryTable(
    "install_time_warnings", rows.warning_rows, (*_RECORD_KEY, "run_at")
)
HISTORY_TABLES = (ROLLUP_HISTORY, SERVER_HISTORY, PACKAGE_HISTORY, TIME_WARNINGS)


def expire_history(
    store: Store, tables: Sequence[str], retention_days: int, now: datetime
) -> int:
    """Delete the runs that started more than ``retention_days`` (24-hour days) before ``now``.

    A run exactly at the cutoff is retained. Returns the number of run partitions dropped.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    if any(part.label is None for table in tables for part in store.parts(table)):
        raise ValueError(
            f"only history tables can expire, which not all of {tables} are"
        )
    cutoff_micros = to_epoch_micros(now - timedelta(days=retention_days))
    expired = []
    with store.transaction():
        for table in tables:
            expired += store.drop_parts(
                table, lambda part: int(part.label) < cutoff_micros
            )
    store.purge(part.folder for part in expired)
    return len(expired)
