"""Build the drift report from exported counts or directly from the fleet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.text import percentage
from fleetledger.operators.joins import with_group_aggregates
from fleetledger.plans.sightings import explode_entries
from fleetledger.sinks.files import write_csv, write_json_lines

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "package",
    "version",
    "server_count",
    "pct_of_package",
    "total_versions_seen",
    "drift_flag",
)
EXPORT_ORDER = ("export_id", "package_place", "version_place")


def build_report_from_exports(exports: DataFrame) -> DataFrame:
    """Return one report row per version bucket of each export, with its position in the export.

    Percentages are relative to the package bucket's own count, since an export may omit rare versions.
    """
    packages = exports.select(
        "export_id", F.posexplode("buckets").alias("package_place", "bucket")
    ).selectExpr(
        "*",
        "bucket.key AS package",
        "bucket.doc_count AS package_total",
        "array_size(bucket.versions.buckets) AS total_versions_seen",
    )
    version_buckets = packages.select(
        "*", F.posexplode("bucket.versions.buckets").alias("version_place", "counted")
    )
    versions = version_buckets.selectExpr(
        "*", "counted.key AS version", "counted.doc_count AS server_count"
    )
    return _with_drift_metrics(versions).select(*EXPORT_ORDER, *REPORT_COLUMNS)


def write_report(report: DataFrame, path: str, with_export_id: bool = True) -> int:
    """Write the output of :func:`build_report_from_exports` as CSV in export order, and return the row count."""
    columns = ["export_id", *REPORT_COLUMNS] if with_export_id else REPORT_COLUMNS
    row_count = write_csv(report, path, columns, EXPORT_ORDER)
    log.info("wrote %d drift rows to %s", row_count, path)
    return row_count


def build_report_from_fleet(fleet: DataFrame) -> DataFrame:
    """Return one report row per package and version. Rows with a null version count towards the package total."""
    versions = with_group_aggregates(
        _count_versions(fleet),
        ["package"],
        F.sum("server_count").alias("package_total"),
        F.count_if("has_version").cast("int").alias("total_versions_seen"),
    )
    return _with_drift_metrics(versions.where("has_version")).select(*REPORT_COLUMNS)


def build_drift_buckets(sightings: DataFrame) -> DataFrame:
    """Return one row per run and package, with its ``doc_count`` and its ``versions`` by descending count."""
    sort_key = F.struct((-F.col("server_count")).alias("negated"), "version")
    packages = (
        _count_versions(sightings, "run_id")
        .groupBy("run_id", "package")
        .agg(
            F.sum("server_count").alias("doc_count"),
            F.sort_array(F.collect_list(F.when(F.col("has_version"), sort_key))).alias(
                "versions"
            ),
        )
    )
    versions = F.transform(
        "versions",
        lambda v: F.struct(
            v["version"].alias("key"), (-v["negated"]).alias("doc_count")
        ),
    )
    return packages.withColumn("versions", versions)


def write_exports(buckets: DataFrame, path: str) -> None:
    """Write each run's buckets as an export in the partition directory ``export_id=<run>``.

    Each package is a separate document, so no task has to hold a whole run in memory. The report does
    not depend on how an export's buckets are split across documents.
    """
    bucket = F.struct(
        F.col("package").alias("key"),
        "doc_count",
        F.struct(F.col("versions").alias("buckets")).alias("versions"),
    )
    documents = buckets.select(
        F.col("run_id").alias("export_id"), F.array(bucket).alias("buckets")
    )
    write_json_lines(documents, path, folder_per="export_id")


def _count_versions(sightings: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct (server, build) pairs per package and version.

    ``has_version`` is an aggregate so that filters on it are not pushed below the shuffle, which lets
    all consumers of these counts reuse the same exchange.
    """
    builds = (
        explode_entries(sightings, [*group_cols, "uuid"])
        .drop("position")
        .where("package IS NOT NULL")
        .distinct()
    )
    return builds.groupBy(*group_cols, "package", "version").agg(
        F.count("*").alias("server_count"),
        (F.count("version") > 0).alias("has_version"),
    )


def _with_drift_metrics(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            "pct_of_package": percentage(F.col("server_count"), F.col("package_total")),
            "drift_flag": F.when(F.col("total_versions_seen") > 1, "YES").otherwise(
                "NO"
            ),
        }
    )
