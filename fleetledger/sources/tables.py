"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory under a common folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetledger import schemas


def _table(name: str, schema: str) -> property:
    def read(self: Tables) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    return property(read)


@dataclass(frozen=True)
class Tables:
    """Expose each input table in ``folder`` as a DataFrame property."""

    spark: SparkSession
    folder: str

    runs = _table("snapshot_runs", schemas.SNAPSHOT_RUNS)
    records = _table("server_snapshots", schemas.SERVER_SNAPSHOTS)
    landed_files = _table("landed_files", schemas.LANDED_FILES)
    drift_exports = _table("drift_exports", schemas.DRIFT_EXPORTS)
    db_servers = _table("db_servers", schemas.DB_SERVERS)
    db_packages = _table("db_packages", schemas.DB_PACKAGES)
    db_package_versions = _table("db_package_versions", schemas.DB_PACKAGE_VERSIONS)
    db_server_packages = _table("db_server_packages", schemas.DB_SERVER_PACKAGES)
    projects = _table("projects", schemas.PROJECTS)
    project_requests = _table("project_requests", schemas.PROJECT_REQUESTS)
    merge_requests = _table("merge_requests", schemas.MERGE_REQUESTS)
    approvals = _table("mr_approvals", schemas.MR_APPROVALS)
    advisories = _table("advisories", schemas.ADVISORIES)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(ArrayType(struct_type))))
        .limit(0)
    )
