"""Base views over the snapshot records, shared by most reports.

A server may report several times in a run, and a cloned image can report thousands of times. A
*sighting* is the latest of those records. Deduplicating to sightings first leaves at most one row
per server and run, which makes it safe to group and window by ``uuid`` downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import package_list, package_names, server_doc_id
from fleetledger.operators.keyed import Columns, latest_per_key
from fleetledger.plans.runs import get_max_run_id
from fleetledger.schemas import BUILD


def filter_non_null_uuid(records: DataFrame) -> DataFrame:
    return records.where("uuid IS NOT NULL")


def deduplicate_per_run(records: DataFrame) -> DataFrame:
    """Return the latest record per server and run."""
    return latest_per_key(
        filter_non_null_uuid(records), ["uuid", "run_id"], ["record_id"]
    )


def daily_sightings(
    records: DataFrame, runs: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the latest record per server and ``snapshot_date``, across all runs of that date.

    If ``tasks`` is set, each sort uses that many partitions regardless of input splits, and the result is
    partitioned by ``uuid``. Records are first deduplicated on a salted key to avoid skew from cloned servers.
    """
    key_cols = ["uuid", "snapshot_date"]
    order_cols = ["run_id", "record_id"]
    dated_records = filter_non_null_uuid(records).join(
        runs.select("run_id", "snapshot_date"), "run_id"
    )
    if tasks:
        salted = dated_records.withColumn(
            "_lot", F.pmod(F.xxhash64(*order_cols), F.lit(tasks))
        ).repartition(tasks, *key_cols, "_lot")
        dated_records = (
            latest_per_key(salted, [*key_cols, "_lot"], order_cols)
            .drop("_lot")
            .repartition(tasks, "uuid")
        )
    return latest_per_key(dated_records, key_cols, order_cols)


def filter_latest_run(records: DataFrame) -> DataFrame:
    """Return the records of the latest run. Its id is passed as a literal to enable predicate pushdown."""
    return records.where(F.col("run_id") == F.lit(get_max_run_id(records)))


def get_current_fleet(records: DataFrame) -> DataFrame:
    """Return each server's latest record from the latest run, partitioned by ``uuid``."""
    return latest_per_key(
        filter_non_null_uuid(filter_latest_run(records)), ["uuid"], ["record_id"]
    )


def deduplicate_package_lists(records: DataFrame, order_by: Columns) -> DataFrame:
    """Deduplicate each server's records with identical package lists, keeping the latest by ``order_by``.

    Most snapshots are unchanged from the previous one, so this avoids most per-entry processing.
    """
    dedup_keys = [server_doc_id(), F.col("extra_packages")]
    return latest_per_key(records, [F.xxhash64(*dedup_keys), *dedup_keys], order_by)


def explode_entries(
    records: DataFrame,
    keep_cols: Columns,
    fields: Sequence[str] = BUILD,
    outer: bool = False,
) -> DataFrame:
    """Explode package lists to one row per entry, with ``keep_cols``, a one-based ``position`` and ``fields``.

    If ``outer`` is set, a record with no entries produces one row with a null position.
    """
    explode_fn = F.posexplode_outer if outer else F.posexplode
    projected = records.select(*keep_cols, "extra_packages")
    col_names = projected.columns[:-1]
    exploded = projected.select(
        *col_names, explode_fn(package_list(*fields)).alias("position", "entry")
    )
    return exploded.selectExpr(*col_names, "position + 1 AS position", "entry.*")


def get_package_name_sets(fleet: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each server's ``uuid``, ``keep_cols`` and set of installed package ``names``."""
    return fleet.select("uuid", *keep_cols, package_names().alias("names"))
