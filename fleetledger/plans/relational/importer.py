"""Incremental import into the relational inventory. Each batch of runs commits atomically across all tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import hostname, is_uuid
from fleetledger.operators.keyed import latest_per_key, upsert
from fleetledger.plans.arrivals import ConsumedRecords
from fleetledger.plans.quarantine import (
    RejectSummary,
    quarantine,
    quarantine_late_rejects,
    quarantine_unreadable,
)
from fleetledger.plans.relational.dimensions import add_builds
from fleetledger.plans.relational.links import (
    find_changed_servers,
    entry_reject_reason,
    link_table,
    replace_links,
)
from fleetledger.plans.relational.model import Inventory
from fleetledger.plans.relational.run_log import DEFAULT_SOURCE, finish_runs
from fleetledger.plans.runs import RunBatch, iter_run_batches
from fleetledger.plans.sightings import explode_entries
from fleetledger.schemas import BUILD
from fleetledger.scratch import materialize
from fleetledger.session import run_concurrently
from fleetledger.sinks.store import Store

LAST_IMPORTED_RUN = "last imported run"
REJECTED_RECORDS = "rejected_records"
REJECTED_ENTRIES = "rejected_entries"


class ImportReport(NamedTuple):
    """The number of imported runs, and the total number of quarantined files, lines, records and entries."""

    runs: int
    quarantined: int


def create_tables(store: Store, **initial: DataFrame) -> None:
    """Create the named tables with the given rows, skipping any that already exist."""
    links = link_table(store)
    write_tasks = [
        (
            partial(links.replace, df)
            if name == links.name
            else partial(store.replace, name, df)
        )
        for name, df in initial.items()
        if name not in store.tables()
    ]
    with store.transaction():
        run_concurrently(store.spark, *write_tasks)


def import_runs(
    store: Store,
    records: DataFrame,
    runs: DataFrame,
    *,
    rejects: DataFrame | None = None,
    strict: bool = False,
    with_packages: bool = True,
    source: str = DEFAULT_SOURCE,
) -> ImportReport:
    """Import new ``runs``, with the same result as importing them sequentially in ``run_id`` order.

    Invalid records and entries are quarantined with a reason, as are the scan's ``rejects`` and
    records that arrived after their run was imported. If ``strict``, they fail the import instead.
    If ``with_packages`` is false, only the server table and the run log are maintained.
    """
    empty_inventory = Inventory.empty(store.spark)
    create_tables(
        store,
        **(
            empty_inventory._asdict()
            if with_packages
            else {"servers": empty_inventory.servers}
        ),
    )
    consumed = ConsumedRecords(store, "import")
    last_run_id = store.mark(LAST_IMPORTED_RUN)
    late_summaries = consumed.quarantine_late(
        records, runs, last_run_id, strict
    ), quarantine_late_rejects(store, rejects, last_run_id, strict)
    imported_count = 0
    quarantined_count = sum(summary.total for summary in late_summaries)
    for batch in iter_run_batches(runs, after=last_run_id):
        validated = batch.stamp(records).withColumns(
            {"server_id": F.lower("uuid"), "reason": record_reject_reason()}
        )
        accepted = validated.where("reason IS NULL").drop("reason")
        rejected_records = validated.where("reason IS NOT NULL").select(
            "run_id", "record_id", "reason", "uuid"
        )
        unreadable = None if rejects is None else batch.select(rejects)
        with store.transaction():
            *reject_summaries, _, _ = run_concurrently(
                store.spark,
                partial(
                    quarantine_unreadable,
                    store,
                    batch.select(records),
                    unreadable,
                    strict,
                ),
                partial(quarantine, store, REJECTED_RECORDS, rejected_records, strict),
                partial(_import_records, store, accepted, batch, with_packages, strict),
                partial(
                    finish_runs,
                    store,
                    batch.table(store.spark),
                    batch.select(records),
                    source,
                ),
                partial(consumed.add, records, batch),
            )
            store.set_mark(LAST_IMPORTED_RUN, batch.last.run_id)
        imported_count += len(batch.runs)
        quarantined_count += sum(summary.total for summary in reject_summaries)
    return ImportReport(imported_count, quarantined_count)


def get_last_known_run(store: Store) -> int:
    """Return the last imported run id, falling back to the highest one in the initial server rows, then to 0."""
    if store.mark(LAST_IMPORTED_RUN) is None and store.parts("servers"):
        return store.read("servers").agg(F.max("last_inventory_run")).first()[0] or 0
    return store.mark(LAST_IMPORTED_RUN) or 0


def record_reject_reason() -> Column:
    """Return the reject reason for a server record, or null if it is valid."""
    return F.when(
        F.col("uuid").isNull() | ~is_uuid(F.col("uuid")), "invalid uuid"
    ).when(hostname().isNull(), "no hostname")


def merge_servers(
    existing: DataFrame, accepted: DataFrame, batch: RunBatch
) -> DataFrame:
    """Upsert the batch into the server table and mark servers that stopped reporting as ``MISSING``.

    A server that reports becomes ``ACTIVE`` regardless of its previous status. Only active servers with a known
    last run can become missing, so decommissioned servers and rows that predate the run log keep their status.
    """
    updates = accepted.select(
        "server_id",
        hostname().alias("hostname"),
        "server_group",
        "email",
        "owner",
        F.col("sl").alias("lifecycle_status"),
        "managed",
        F.lit("ACTIVE").alias("inventory_status"),
        F.col("run_at").alias("last_seen"),
        F.col("run_id").alias("last_inventory_run"),
        "record_id",
    )
    after_first_run = mark_missing(existing, batch.runs[0].run_id)
    merged = upsert(
        after_first_run, updates, ["server_id"], ["last_inventory_run", "record_id"]
    )
    return mark_missing(merged, batch.last.run_id)


def mark_missing(servers: DataFrame, run_id: int) -> DataFrame:
    status = F.col("inventory_status")
    is_missing = (status == "ACTIVE") & (F.col("last_inventory_run") != run_id)
    return servers.withColumn(
        "inventory_status", F.when(is_missing, "MISSING").otherwise(status)
    )


def _import_records(
    store: Store,
    accepted: DataFrame,
    batch: RunBatch,
    with_packages: bool,
    strict: bool,
) -> RejectSummary:
    """Update the package dimensions, and set each reporting server's row and links from its latest record."""
    if not with_packages:
        store.replace("servers", merge_servers(store.read("servers"), accepted, batch))
        return RejectSummary()
    reject_summary, changed_servers = run_concurrently(
        store.spark,
        partial(_update_package_dimensions, store, accepted, strict),
        partial(_update_servers, store, accepted, batch),
    )
    replace_links(store, changed_servers)
    return reject_summary


def _update_servers(store: Store, accepted: DataFrame, batch: RunBatch) -> DataFrame:
    """Write the server table and return the servers whose links need updating."""
    latest_records = materialize(
        latest_per_key(accepted, ["server_id"], ["run_id", "record_id"])
    )
    changed_servers, _ = run_concurrently(
        store.spark,
        lambda: materialize(find_changed_servers(store, latest_records)),
        lambda: store.replace(
            "servers", merge_servers(store.read("servers"), latest_records, batch)
        ),
    )
    return changed_servers


def _update_package_dimensions(
    store: Store, accepted: DataFrame, strict: bool
) -> RejectSummary:
    # A single pass deduplicates valid entries into distinct builds and preserves every invalid entry.
    origin = F.when(
        F.col("reason").isNotNull(),
        F.struct("run_id", "record_id", "position", "reason", "installtime"),
    )
    distinct_entries = materialize(
        _validate_entries(accepted).select(origin.alias("origin"), *BUILD).distinct()
    )
    rejected_entries = distinct_entries.where("origin IS NOT NULL").select(
        "origin.*", *BUILD
    )
    reject_summary, _ = run_concurrently(
        store.spark,
        partial(quarantine, store, REJECTED_ENTRIES, rejected_entries, strict),
        partial(add_builds, store, distinct_entries.where("origin IS NULL")),
    )
    return reject_summary


def _validate_entries(records: DataFrame) -> DataFrame:
    entries = explode_entries(
        records, ["run_id", "record_id", "server_id"], [*BUILD, "installtime"]
    )
    return entries.withColumn("reason", entry_reject_reason())
