"""Upgrade metrics: upgrade delay per owner and rollbacks per build.

Records are compared in snapshot date order. In load order, a late-arriving older snapshot would
make that day's upgrades look like rollbacks, and the upgrades would then be counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.plans.sightings import explode_entries
from fleetledger.plans.timeline.packages import detect_change_events
from fleetledger.schemas import BUILD


def compute_upgrade_delays(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize, per owner, the days between a build's first appearance in the fleet and each upgrade to it.

    Delays are whole days between snapshot dates, so their cardinality is low. They are pre-aggregated
    into counts, which serve as frequencies for the exact percentiles.
    """
    entries = explode_entries(_with_snapshot_date(records, runs), ["snapshot_date"])
    first_seen = entries.groupBy(*BUILD).agg(F.min("snapshot_date").alias("debut"))
    upgrades = _get_dated_change_events(records, runs).where("event = 'upgraded'")
    target_builds = upgrades.withColumnsRenamed(
        {"new_version": "version", "new_release": "release"}
    )
    delay_days = F.datediff("snapshot_date", "debut")
    delay_counts = (
        lookup(target_builds, first_seen, BUILD)
        .groupBy("owner", delay_days.alias("days"))
        .count()
    )
    return delay_counts.groupBy("owner").agg(
        F.sum("count").alias("upgrades"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        F.percentile("days", 0.9, F.col("count")).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def find_rollbacks(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the builds that servers were downgraded from, with their rollback and upgrade counts."""
    is_upgrade = F.col("event") == "upgraded"
    version_changes = _get_dated_change_events(records, runs).where(
        "event IN ('upgraded', 'downgraded')"
    )
    higher_build_cols = {
        name: F.when(is_upgrade, F.col(f"new_{name}")).otherwise(F.col(f"old_{name}"))
        for name in ("version", "release")
    }
    by_build = version_changes.withColumns(higher_build_cols).groupBy(*BUILD)
    return by_build.agg(
        F.count_if(is_upgrade).alias("upgrades"),
        F.count_if(~is_upgrade).alias("rollbacks"),
        F.count_distinct(F.when(~is_upgrade, F.col("owner"))).alias("owners"),
        F.max(F.when(~is_upgrade, F.col("snapshot_date"))).alias("last_rollback"),
    ).where("rollbacks > 0")


def _with_snapshot_date(records: DataFrame, runs: DataFrame) -> DataFrame:
    return records.join(runs.select("run_id", "snapshot_date"), "run_id")


def _get_dated_change_events(records: DataFrame, runs: DataFrame) -> DataFrame:
    return detect_change_events(
        _with_snapshot_date(records, runs),
        keep=["owner", "snapshot_date"],
        order=["snapshot_date", "run_id"],
    )
