"""Entry points for the data quality checks, which read a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans.quality import constraints, duplicates, install_times, run_health
from fleetledger.scratch import new_job_path
from fleetledger.sinks.files import write_json_lines, write_table
from fleetledger.sources import json_files, snapshots
from fleetledger.sources.tables import Tables


def snapshot_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw snapshot files into typed server rows and quarantine the malformed files."""
    work_dir = new_job_path(spark, "snapshot-scan")
    json_files.write_body_files(
        Tables(spark, data_dir).landed_files.where("feed = 'inventory'"),
        f"{work_dir}/landing",
    )
    scan = snapshots.scan_files(
        json_files.read_bodies(spark, f"{work_dir}/landing", may_be_empty=False)
    )
    write_json_lines(scan.rejects, f"{work_dir}/quarantine")
    return scan.rows.drop("file_path").withColumnRenamed("extra_packages", "packages")


def snapshot_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required keys missing from each raw snapshot file, which would fail a strict import."""
    return constraints.find_missing_keys(
        Tables(spark, data_dir).landed_files.where("feed = 'inventory'")
    )


def snapshot_run_health(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Flag empty, partial or outdated runs, which would corrupt the current tables if loaded."""
    tables = Tables(spark, data_dir)
    return run_health.assess_run_health(tables.records, tables.runs, min_coverage)


def relational_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot value that violates a constraint of the relational schema."""
    return constraints.find_constraint_violations(Tables(spark, data_dir).records)


def install_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct install time to UTC, or report why the conversion failed."""
    return install_times.compute_utc_conversions(Tables(spark, data_dir).records)


def install_time_local(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each distinct install time with its time zone dropped, and its UTC offset in hours."""
    return install_times.compute_local_conversions(
        Tables(spark, data_dir).records, strict
    )


def install_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every entry with an unparseable install time, and return counts and samples per run."""
    rejects = install_times.rejected_entries(Tables(spark, data_dir).records)
    return install_times.summarize_rejects(
        write_table(rejects, new_job_path(spark, "install-time-rejects"))
    )


def duplicate_server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return servers with multiple records in a run, and whether those records differ."""
    return duplicates.find_duplicate_servers(Tables(spark, data_dir).records)


def package_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colliding ids that cause distinct rows to be merged in the flat package table."""
    return duplicates.find_id_collisions(Tables(spark, data_dir).records)
