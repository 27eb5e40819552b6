"""Query entry points for the history reports. Each reads a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.plans.timeline import (
    advisories,
    identity,
    packages,
    rollouts,
    servers,
    summaries,
    trends,
)
from fleetledger.scratch import new_job_path
from fleetledger.sinks.files import write_table
from fleetledger.sources.tables import Tables


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the builds added or removed between the last two runs."""
    records = Tables(spark, data_dir).records
    last_two_runs = (
        records.select("run_id").distinct().orderBy(F.desc("run_id")).take(2)
    )
    new_run_id, old_run_id, *_ = [row.run_id for row in last_two_runs] + [None, None]
    return packages.diff_runs(records, old_run_id, new_run_id)


def package_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the package history as validity intervals, which preserve the audit trail in far fewer rows."""
    intervals = packages.compute_build_intervals(Tables(spark, data_dir).records)
    return write_table(intervals, new_job_path(spark, "package-intervals"))


def package_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive install, removal, upgrade and downgrade events from consecutive snapshots."""
    return packages.detect_change_events(Tables(spark, data_dir).records)


def owner_upgrade_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days each owner takes to upgrade to a build after it first appears in the fleet."""
    tables = Tables(spark, data_dir)
    return rollouts.compute_upgrade_delays(tables.records, tables.runs)


def rolled_back_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the builds that servers were downgraded from, an indicator of bad releases."""
    tables = Tables(spark, data_dir)
    return rollouts.find_rollbacks(tables.records, tables.runs)


def vulnerable_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servers currently affected by a security advisory, with the number of days exposed."""
    tables = Tables(spark, data_dir)
    return advisories.compute_with_bounded_tasks(
        advisories.open_exposures, tables.records, tables.runs, tables.advisories
    )


def advisory_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed and reopened exposure counts and time to remediate, per owner and severity."""
    tables = Tables(spark, data_dir)
    return advisories.compute_with_bounded_tasks(
        advisories.remediation, tables.records, tables.runs, tables.advisories
    )


def advisory_upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest upgrade unaffected by any advisory, for each vulnerable package on each server."""
    tables = Tables(spark, data_dir)
    return advisories.build_upgrade_plan(tables.records, tables.runs, tables.advisories)


def fleet_as_of_date(
    spark: SparkSession, data_dir: str, dates: str = "2025-12-31,2026-02-28,2026-03-26"
) -> DataFrame:
    """Return the builds installed on each server as of each of the comma-separated audit ``dates``."""
    tables = Tables(spark, data_dir)
    return packages.get_builds_as_of(
        tables.records,
        tables.runs,
        [date.fromisoformat(day) for day in dates.split(",")],
    )


def server_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval of runs in which a known server did not report, and whether it resumed reporting."""
    return servers.find_absence_intervals(Tables(spark, data_dir).records)


def server_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a versioned table of each server's name, group, owner and service level."""
    revisions = servers.build_attribute_history(Tables(spark, data_dir).records)
    return write_table(revisions, new_job_path(spark, "server-revisions"))


def server_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the uuids that belong to the same machine, based on shared hostnames."""
    return identity.find_identity_clusters(Tables(spark, data_dir).records)


def patch_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the install times from all snapshots into maintenance sessions per server."""
    return servers.sessionize_installs(Tables(spark, data_dir).records, gap_minutes)


def fleet_trend(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Return daily server and package counts per group for the most recent ``days``."""
    tables = Tables(spark, data_dir)
    return trends.compute_group_trend(tables.records, tables.runs, days)


def fleet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned servers per day."""
    tables = Tables(spark, data_dir)
    return trends.compute_churn(tables.records, tables.runs)


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption rate of each package version across the fleet."""
    tables = Tables(spark, data_dir)
    return trends.compute_version_adoption(tables.records, tables.runs)


def fleet_growth_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 90
) -> DataFrame:
    """Return each group's historical growth and forecast server count."""
    tables = Tables(spark, data_dir)
    return trends.forecast_growth(tables.records, tables.runs, days_ahead)


def approx_unique_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per run and group, then use the sketches to estimate distinct servers and builds per month."""
    tables = Tables(spark, data_dir)
    sketches = write_table(
        summaries.build_run_sketches(tables.records, tables.runs),
        new_job_path(spark, "run-sketches"),
    )
    return summaries.estimate_distinct_per_period(sketches)


def approx_install_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of package install age per run and service level."""
    tables = Tables(spark, data_dir)
    return summaries.estimate_install_age_quantiles(tables.records, tables.runs)


def approx_common_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent builds across the full package history."""
    return summaries.find_common_builds(Tables(spark, data_dir).records)
