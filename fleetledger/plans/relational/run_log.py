"""Run log that tracks each import's start time, end time and server record count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store

DEFAULT_SOURCE = "JSON Import"


def get_run_log_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "inventory_runs", key=["run_id"], buckets=1)


def log_run_starts(store: Store, runs: DataFrame, source: str = DEFAULT_SOURCE) -> None:
    """Log the runs as in progress, with a null end time and a count of 0. Overwrites their existing rows."""
    started_runs = runs.withColumns(
        {
            "completed_at": F.lit(None).cast("timestamp"),
            "count": F.lit(None).cast("long"),
        }
    )
    _upsert_run_log(store, started_runs, source)


def finish_runs(
    store: Store, runs: DataFrame, records: DataFrame, source: str = DEFAULT_SOURCE
) -> None:
    """Log each run's completion time and record count, including invalid records."""
    run_counts = runs.join(records.groupBy("run_id").count(), "run_id", "left")
    _upsert_run_log(
        store,
        run_counts.withColumn(
            "completed_at", F.greatest(F.current_timestamp(), "started_at")
        ),
        source,
    )


def _upsert_run_log(store: Store, runs: DataFrame, source: str) -> None:
    get_run_log_table(store).upsert(
        runs.select(
            "run_id",
            "started_at",
            "completed_at",
            F.lit(source).alias("source"),
            F.coalesce("count", F.lit(0)).alias("server_count"),
        )
    )
