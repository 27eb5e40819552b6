"""Invalid input handling: quarantine it with a reject reason, or fail the run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sinks.store import Store

log = logging.getLogger(__name__)

UNREADABLE_INPUT_TABLE = "unreadable_input"
LATE_RECORDS_TABLE = "late_records"
MAX_ERROR_SAMPLES = 5


class InvalidInputError(ValueError):
    """Raised when the input cannot be loaded as requested. No part of the failed batch is committed."""


class RejectSummary(NamedTuple):
    """The number of quarantined rows, and the first few as JSON samples."""

    total: int = 0
    first: Sequence[str] = ()


def quarantine(
    store: Store, table: str, rejects: DataFrame, strict: bool = False
) -> RejectSummary:
    """Append ``rejects`` to ``table``; if ``strict``, any reject fails the transaction instead."""
    existing_part_count = len(store.parts(table))
    reject_count = store.append(table, rejects)
    if not reject_count:
        return RejectSummary()
    new_rejects = store.read_parts(
        table, store.parts(table)[existing_part_count:]
    ).drop("text")
    samples = (
        new_rejects.orderBy(*new_rejects.columns)
        .limit(MAX_ERROR_SAMPLES)
        .select(F.to_json(F.struct("*")))
    )
    summary = RejectSummary(reject_count, [row[0] for row in samples.collect()])
    if strict:
        raise InvalidInputError(
            f"{reject_count} rejected, among them {', '.join(summary.first)}"
        )
    log.info(
        "%d set aside in %s, among them %s",
        reject_count,
        table,
        ", ".join(summary.first),
    )
    return summary


def quarantine_unreadable(
    store: Store, records: DataFrame, rejects: DataFrame | None, strict: bool = False
) -> RejectSummary:
    """Quarantine the lines and files of a snapshot scan that could not be parsed.

    A run whose input is entirely unreadable always fails, because loading it as an empty snapshot
    would mark every server as missing.
    """
    if rejects is None:
        return RejectSummary()
    summary = quarantine(store, UNREADABLE_INPUT_TABLE, rejects, strict)
    if summary.total:
        unreadable_run = (
            rejects.select("run_id")
            .subtract(records.select("run_id").distinct())
            .first()
        )
        if unreadable_run:
            raise InvalidInputError(
                f"nothing of run {unreadable_run.run_id} is readable: {', '.join(summary.first)}"
            )
    return summary


def quarantine_late_rejects(
    store: Store,
    rejects: DataFrame | None,
    last_loaded_run_id: int | None,
    strict: bool = False,
) -> RejectSummary:
    """Quarantine late-arriving unreadable input for runs up to and including ``last_loaded_run_id``."""
    if (
        rejects is None
        or last_loaded_run_id is None
        or (
            late_rejects := rejects.where(F.col("run_id") <= last_loaded_run_id)
        ).isEmpty()
    ):
        return RejectSummary()
    with store.transaction():
        new_rejects = (
            late_rejects.exceptAll(store.read(UNREADABLE_INPUT_TABLE))
            if store.parts(UNREADABLE_INPUT_TABLE)
            else late_rejects
        )
        return quarantine(store, UNREADABLE_INPUT_TABLE, new_rejects, strict)
