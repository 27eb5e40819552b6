"""The load ledger: per-run row counts, as if each run of a batch had been loaded individually.

Loading runs one by one would rewrite the current tables once per run. Instead, a single aggregation
builds a bitmask per key of the runs that contain it. After any run, the table holds only the keys from
the latest consecutive runs with that snapshot date, so both "stored" and "removed" are bitmask tests.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import (
    join_id_fields,
    package_count,
    package_list,
    server_doc_id,
)
from fleetledger.plans.runs import RunBatch
from fleetledger.schemas import BUILD, OWNERSHIP
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store

COUNT_COLUMNS = (
    "servers_parsed",
    "packages_parsed",
    "rollup_buckets",
    "servers_removed",
    "packages_removed",
    "servers_stored",
    "packages_stored",
)
LEDGER_SCHEMA = "run_id bigint, snapshot_date date, " + ", ".join(
    f"{column} bigint" for column in COUNT_COLUMNS
)

# The two lowest bits flag keys already in the table; each higher bit represents one run.
_STORED_OTHER_DATE = 1
_STORED_SAME_DATE = 2
_FIRST_RUN_BIT = 2

# Maps records tagged with their run's ``bits`` to the (doc_id, bits, writes) of the rows they write to a table.
KeyExtractor = Callable[[DataFrame], DataFrame]


class RunRowCounts(NamedTuple):
    """Per-run counts for one table: the stale rows removed by the run and the rows stored after it."""

    removed: list[int]
    stored: list[int]


def load_ledger(store: Store) -> KeyedTable:
    return KeyedTable(store, "load_ledger", key=["run_id"], buckets=1)


def server_keys(records: DataFrame) -> DataFrame:
    return records.select(
        server_doc_id().alias("doc_id"), "bits", F.lit(1).alias("writes")
    )


def package_keys(records: DataFrame) -> DataFrame:
    """Extract package keys. Most runs repeat a server's list, so lists are deduplicated as strings before exploding."""
    builds = F.transform(
        package_list(*BUILD),
        lambda entry: join_id_fields(*(entry[field] for field in BUILD)),
    )
    grouped = records.groupBy("uuid", builds.alias("builds"))
    distinct_lists = grouped.agg(
        F.bit_or("bits").alias("bits"), F.count("*").alias("writes")
    )
    exploded = distinct_lists.select(
        "uuid", "bits", "writes", F.explode("builds").alias("build")
    )
    return exploded.select(
        join_id_fields("uuid", "build").alias("doc_id"), "bits", "writes"
    )


def run_bitmask(batch: RunBatch) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), batch.place() + _FIRST_RUN_BIT
    )


def stored_bitmask(batch: RunBatch) -> Column:
    same_date = F.col("snapshot_date") == batch.runs[0].snapshot_date
    return F.when(same_date, _STORED_SAME_DATE).otherwise(_STORED_OTHER_DATE)


def run_row_count_aggregates(batch: RunBatch) -> list[Column]:
    """Return the aggregates for :class:`RunRowCounts`. They expect one row per key with its combined ``bits``."""
    masks = _get_presence_masks(batch)
    removed = ", ".join(
        f"count_if(bits & {before} != 0 AND bits & {after} = 0)"
        for before, after in masks
    )
    stored = ", ".join(f"count_if(bits & {after} != 0)" for _, after in masks)
    return [
        F.expr(f"array({removed}) AS removed"),
        F.expr(f"array({stored}) AS stored"),
    ]


def build_ledger_rows(
    records: DataFrame, batch: RunBatch, servers: RunRowCounts, packages: RunRowCounts
) -> DataFrame:
    """Build one row of ``COUNT_COLUMNS`` for each run in ``batch`` that was new to both tables."""
    num_new_runs = min(len(servers.stored), len(packages.stored))
    batch = RunBatch(batch.runs[-num_new_runs:])
    count_exprs = [
        F.count("*").alias("servers"),
        F.sum(package_count()).alias("packages"),
    ]
    buckets = batch.select(records).groupBy("run_id", *OWNERSHIP).agg(*count_exprs)
    runs = batch.table(records.sparkSession).unionByName(
        buckets, allowMissingColumns=True
    )
    parsed_counts = runs.groupBy("run_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        *(
            F.zeroifnull(F.sum(entity)).alias(f"{entity}_parsed")
            for entity in ("servers", "packages")
        ),
        F.count("servers").alias("rollup_buckets"),
    )
    metric_columns = {
        f"{entity}_{metric}": F.from_json(
            F.lit(str(counts[-num_new_runs:])), "array<bigint>"
        )[batch.place()]
        for entity, row_counts in (("servers", servers), ("packages", packages))
        for metric, counts in row_counts._asdict().items()
    }
    return parsed_counts.withColumns(metric_columns).select(
        "run_id", "snapshot_date", *COUNT_COLUMNS
    )


def _get_presence_masks(batch: RunBatch) -> list[tuple[int, int]]:
    """Return, for each run, the bitmasks matching the keys in the table before and after it."""
    masks = []
    before = _STORED_OTHER_DATE | _STORED_SAME_DATE
    retained = _STORED_SAME_DATE
    prev_date = batch.runs[0].snapshot_date
    for bit, run in enumerate(batch.runs, start=_FIRST_RUN_BIT):
        after = (retained if run.snapshot_date == prev_date else 0) | 1 << bit
        masks.append((before, after))
        before = after
        retained = after
        prev_date = run.snapshot_date
    return masks
