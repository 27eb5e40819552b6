"""Helpers for snapshot runs. Each run loads one fleet snapshot, and runs are applied in ``run_id`` order."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.schemas import SNAPSHOT_RUNS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Maximum runs per commit. The load ledger uses one bit per run in a 64-bit bitmask.
MAX_BATCH_RUNS = 60


class Run(NamedTuple):
    run_id: int
    snapshot_date: date
    started_at: datetime


@dataclass(frozen=True)
class RunBatch:
    """Up to ``MAX_BATCH_RUNS`` consecutive runs, loaded together and embedded in query plans as literals."""

    runs: tuple[Run, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.runs)

    @property
    def last(self) -> Run:
        return self.runs[-1]

    def after(self, run_id: int | None) -> RunBatch:
        """Return the pending runs for a table that is loaded up to ``run_id``."""
        return RunBatch(
            tuple(run for run in self.runs if run_id is None or run.run_id > run_id)
        )

    def final_series(self) -> RunBatch:
        """Return the trailing consecutive runs that share the last run's snapshot date."""
        trailing_runs = takewhile(
            lambda run: run.snapshot_date == self.last.snapshot_date,
            reversed(self.runs),
        )
        return RunBatch(tuple(trailing_runs)[::-1])

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.inline(self._literal()))

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter rows to this batch's runs, using a predicate that is pushed down to the scan."""
        return rows.where(F.col("run_id").isin([run.run_id for run in self.runs]))

    def place(self) -> Column:
        """Return the zero-based index of a row's ``run_id`` within the batch."""
        return (
            F.array_position(self._literal()["run_id"], F.col("run_id")).cast("int") - 1
        )

    def stamp(self, records: DataFrame) -> DataFrame:
        """Filter records to this batch and add their run's ``snapshot_date`` and start time (``run_at``)."""
        run = F.get(self._literal(), self.place())
        return self.select(records).withColumns(
            {"snapshot_date": run["snapshot_date"], "run_at": run["started_at"]}
        )

    def _literal(self) -> Column:
        """Return the runs as an array of structs. One JSON string plans much faster than a literal per value."""
        runs_json = json.dumps(
            [run._asdict() for run in self.runs],
            default=lambda value: value.isoformat(),
        )
        return F.from_json(F.lit(runs_json), f"array<struct<{SNAPSHOT_RUNS}>>")


def iter_run_batches(runs: DataFrame, after: int | None = None) -> Iterator[RunBatch]:
    """Yield batches of the runs whose ``run_id`` is greater than ``after``, in order."""
    while True:
        pending = runs if after is None else runs.where(F.col("run_id") > after)
        page = pending.orderBy("run_id").select(
            "run_id", "snapshot_date", F.unix_micros("started_at")
        )
        batch = RunBatch(
            tuple(
                Run(run_id, day, _from_epoch_micros(micros))
                for run_id, day, micros in page.take(MAX_BATCH_RUNS)
            )
        )
        if batch:
            yield batch
        if len(batch.runs) < MAX_BATCH_RUNS:
            return
        after = batch.last.run_id


def create_single_run(
    spark: SparkSession,
    run_id: int,
    snapshot_date: date | None = None,
    started_at: datetime | None = None,
) -> DataFrame:
    """Create a single-row run table. The start time defaults to now, and the snapshot date to the UTC start date."""
    started_at = started_at or datetime.now(UTC)
    run = Run(run_id, snapshot_date or started_at.astimezone(UTC).date(), started_at)
    return RunBatch((run,)).table(spark)


def get_max_run_id(rows: DataFrame) -> int | None:
    return rows.agg(F.max("run_id")).first()[0]


def get_latest_start_time(runs: DataFrame) -> datetime:
    """Return the latest run start time, or the epoch if there are no runs. Used as the retention reference time."""
    return _from_epoch_micros(
        runs.agg(F.max(F.unix_micros("started_at"))).first()[0] or 0
    )


def latest_start_time_column(runs: DataFrame) -> Column:
    """Return the latest run start time as a scalar subquery for computing ages; null if there are no runs."""
    return runs.agg(F.max("started_at")).scalar()


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def split_backfill_and_latest(rows: DataFrame) -> list[DataFrame]:
    """Split rows by run into two loads: the backfill of all earlier runs, then the latest run."""
    is_latest = F.col("run_id") == F.lit(get_max_run_id(rows))
    return [rows.where(~is_latest), rows.where(is_latest)]


def build_sequence_index(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct run ids or dates in ``column``, each with its sort position and adjacent values.

    ``place`` is the zero-based position, ``previous`` and ``following`` are null at the boundaries, ``later``
    counts the greater values and ``final`` is the maximum. The output size is independent of the fleet size.
    """
    sorted_values = (
        rows.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)).alias("ordered"))
    )
    return sorted_values.select(
        "ordered", F.posexplode("ordered").alias("place", column)
    ).selectExpr(
        column,
        "place",
        "get(ordered, place - 1) AS previous",
        "get(ordered, place + 1) AS following",
        "size(ordered) - place - 1 AS later",
        "get(ordered, size(ordered) - 1) AS final",
    )


def _from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)
