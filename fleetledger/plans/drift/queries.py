"""Entry points that run the drift jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans.drift import report
from fleetledger.plans.sightings import get_current_fleet, deduplicate_per_run
from fleetledger.scratch import new_job_path, materialize
from fleetledger.sinks.files import write_json_lines
from fleetledger.sources.drift_exports import read_exports
from fleetledger.sources.tables import Tables


def package_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's versions across the current fleet, with their shares and a drift flag."""
    return report.build_report_from_fleet(
        get_current_fleet(Tables(spark, data_dir).records)
    )


def drift_bucket_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's nested package and version counts as JSON exports, and return them."""
    buckets = materialize(
        report.build_drift_buckets(deduplicate_per_run(Tables(spark, data_dir).records))
    )
    report.write_exports(buckets, new_job_path(spark, "drift-exports"))
    return buckets


def drift_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON exports of package and version counts to the drift CSV, and return its rows."""
    work_dir = new_job_path(spark, "drift-report")
    write_json_lines(Tables(spark, data_dir).drift_exports, f"{work_dir}/landing")
    report_df = materialize(
        report.build_report_from_exports(read_exports(spark, f"{work_dir}/landing"))
    )
    report.write_report(report_df, f"{work_dir}/csv")
    return report_df.select("export_id", *report.REPORT_COLUMNS)
