"""Entry points that run the current-fleet reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans.fleet import conformity, overview, patching
from fleetledger.plans.runs import latest_start_time_column
from fleetledger.plans.sightings import get_current_fleet
from fleetledger.sources.tables import Tables


def fleet_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count servers and packages by group, owner, service level, managed flag and architecture."""
    return overview.build_dashboard(_load_fleet(spark, data_dir))


def weekly_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs per week, owner, email and service level, based on currently installed packages."""
    return overview.count_installs_per_week(_load_fleet(spark, data_dir))


def servers_with_package_version(
    spark: SparkSession,
    data_dir: str,
    package: str = "libvexcrypt",
    version: str | None = "3.0.9",
) -> DataFrame:
    """Return the servers that run a given package version, such as a vulnerable one, with owner contact details."""
    return overview.find_servers_with_package(
        _load_fleet(spark, data_dir), package, version
    )


def top_packages_per_owner(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each owner's most widely installed packages."""
    return overview.top_packages(_load_fleet(spark, data_dir), count)


def outdated_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages on each server that are older than the latest build in the fleet."""
    return patching.find_outdated_slots(_load_fleet(spark, data_dir))


def owner_patch_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each owner's packages that are at the fleet's latest build, per service level."""
    return patching.compute_patch_compliance(_load_fleet(spark, data_dir))


def untested_production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that run in production but on no test, acceptance or development server."""
    return patching.find_untested_production_versions(_load_fleet(spark, data_dir))


def server_patch_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each server's last install, ranked within its group."""
    return patching.compute_patch_age(
        _load_fleet(spark, data_dir),
        latest_start_time_column(Tables(spark, data_dir).runs),
    )


def group_baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servers that lack a package common in their group, or have one that is rare in it."""
    return conformity.find_baseline_deviations(_load_fleet(spark, data_dir))


def identical_build_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers with identical sets of builds, to distinguish standard images from one-offs."""
    return conformity.group_identical_servers(_load_fleet(spark, data_dir))


def _load_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_fleet(Tables(spark, data_dir).records)
