"""The tables of the relational inventory and their denormalised read views."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators.joins import lookup
from fleetledger.sinks.store import Store
from fleetledger.sources.tables import Tables, empty_table


class Inventory(NamedTuple):
    """The four relational inventory tables. The field names are also their table names in a store."""

    servers: DataFrame
    packages: DataFrame
    package_versions: DataFrame
    server_packages: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> Inventory:
        return cls(
            tables.db_servers,
            tables.db_packages,
            tables.db_package_versions,
            tables.db_server_packages,
        )

    @classmethod
    def from_store(cls, store: Store) -> Inventory:
        return cls(*(store.read(name) for name in cls._fields))

    @classmethod
    def empty(cls, spark: SparkSession) -> Inventory:
        table_schemas = (
            schemas.DB_SERVERS,
            schemas.DB_PACKAGES,
            schemas.DB_PACKAGE_VERSIONS,
            schemas.DB_SERVER_PACKAGES,
        )
        return cls(*(empty_table(spark, schema) for schema in table_schemas))


def denormalize_builds(packages: DataFrame, package_versions: DataFrame) -> DataFrame:
    """Join each build to its name as ``package``, keeping both ids. Builds with no matching package are dropped."""
    return package_versions.join(
        packages.withColumnRenamed("name", "package"), "package_id"
    )


def denormalize_links(inventory: Inventory) -> DataFrame:
    """Join each link to its build's columns. Links with no matching build or package are dropped."""
    builds = denormalize_builds(inventory.packages, inventory.package_versions)
    return lookup(inventory.server_packages, builds, ["package_version_id"])


def build_star_view(inventory: Inventory) -> DataFrame:
    """Return one denormalised row per known server and installed build."""
    return lookup(
        denormalize_links(inventory), inventory.servers, ["server_id"]
    ).select(
        "server_id",
        "package_version_id",
        "hostname",
        "server_group",
        "owner",
        "lifecycle_status",
        "inventory_status",
        *schemas.BUILD,
        "install_time",
    )


def build_nested_documents(inventory: Inventory) -> DataFrame:
    """Return one row per server with its builds as a sorted array, in the document schema used by a search index."""
    entry = F.struct(
        F.col("package").alias("name"),
        "version",
        "release",
        "arch",
        F.col("install_time").alias("installtime"),
    )
    package_lists = (
        denormalize_links(inventory)
        .groupBy("server_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("packages"))
    )
    return inventory.servers.join(package_lists, "server_id", "left").select(
        F.col("server_id").alias("uuid"),
        "hostname",
        "server_group",
        "owner",
        "email",
        "managed",
        "lifecycle_status",
        F.coalesce("packages", F.array()).alias("packages"),
    )
