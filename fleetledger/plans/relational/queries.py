"""Query entry points for the relational import and its views. Each reads a directory of input tables.

The ``db_`` tables hold the inventory state before the first run. They are read-only: queries that
modify them write to a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.plans.relational import dimensions, model, run_log
from fleetledger.plans.relational.importer import create_tables, import_runs
from fleetledger.plans.relational.integrity import check_integrity
from fleetledger.plans.relational.model import Inventory
from fleetledger.plans.relational.reconcile import reconcile_inventory
from fleetledger.plans.relational.retirement import (
    GRACE_DAYS,
    LINK_ARCHIVE,
    retire_missing_servers,
)
from fleetledger.plans.sightings import explode_entries, filter_latest_run
from fleetledger.schemas import BUILD
from fleetledger.scratch import new_job_path, materialize
from fleetledger.sinks.files import write_json_lines
from fleetledger.sinks.store import Store
from fleetledger.sources import snapshots
from fleetledger.sources.tables import Tables


def relational_import_servers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Import all runs and return the server table, with servers that stopped reporting marked as missing."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_job_path(spark, "server-import"))
    create_tables(store, servers=tables.db_servers)
    import_runs(store, tables.records, tables.runs, strict=strict, with_packages=False)
    return store.read("servers")


def relational_import_packages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Import JSON snapshots into all five tables and return the builds installed on each server."""
    tables = Tables(spark, data_dir)
    job_dir = new_job_path(spark, "relational-import")
    snapshots.write_runs_as_json_lines(tables.records, f"{job_dir}/landing")
    scan = snapshots.scan_runs(spark, f"{job_dir}/landing")
    store = Store(spark, f"{job_dir}/store")
    create_tables(store, **Inventory.from_tables(tables)._asdict())
    import_runs(store, scan.rows, tables.runs, rejects=scan.rejects, strict=strict)
    return model.denormalize_links(Inventory.from_store(store)).select(
        "server_id", *BUILD, "install_time"
    )


def relational_decommission(
    spark: SparkSession, data_dir: str, days: int = GRACE_DAYS
) -> DataFrame:
    """Retire servers missing for more than ``days``, archive their links and return link counts per server."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_job_path(spark, "decommission"))
    create_tables(
        store, servers=tables.db_servers, server_packages=tables.db_server_packages
    )
    before = tables.db_servers.selectExpr(
        "server_id", "inventory_status AS status_before"
    )
    retire_missing_servers(store, days)
    servers = store.read("servers").join(before, "server_id")
    for table_name, count_col in (
        ("server_packages", "kept"),
        (LINK_ARCHIVE, "archived"),
    ):
        link_counts = (
            store.read(table_name)
            .groupBy("server_id")
            .agg(F.count("*").alias(count_col))
        )
        servers = servers.join(link_counts, "server_id", "left")
    return servers.selectExpr(
        "server_id",
        "hostname",
        "inventory_status",
        "last_seen",
        "NOT inventory_status <=> status_before AS newly_retired",
        "zeroifnull(kept) AS links_kept",
        "zeroifnull(archived) AS links_archived",
    )


def package_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new package names from the snapshots and return the dimension, using the lowest id for duplicate names."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_job_path(spark, "package-names"))
    create_tables(store, packages=tables.db_packages)
    dimensions.append_package_names(
        store, explode_entries(tables.records, [], ["package"])
    )
    package_names = (
        store.read("packages")
        .groupBy("name")
        .agg(F.min("package_id").alias("package_id"))
    )
    return _flag_new_rows(package_names, tables.db_packages, "package_id")


def package_version_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new, complete builds from the snapshots and return the package version dimension."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_job_path(spark, "package-builds"))
    create_tables(
        store, packages=tables.db_packages, package_versions=tables.db_package_versions
    )
    dimensions.add_builds(
        store,
        materialize(explode_entries(tables.records, []).select(*BUILD).distinct()),
    )
    builds = model.denormalize_builds(
        store.read("packages"), store.read("package_versions")
    )
    projected = builds.select(*BUILD, "package_id", "package_version_id")
    return _flag_new_rows(projected, tables.db_package_versions, "package_version_id")


def inventory_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the start and completion of every run and return the run log."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_job_path(spark, "run-log"))
    run_log.log_run_starts(store, tables.runs)
    run_log.finish_runs(store, tables.runs, tables.records)
    return run_log.get_run_log_table(store).read()


def relational_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored inventory denormalized to one row per server and installed build."""
    return model.build_star_view(Inventory.from_tables(Tables(spark, data_dir)))


def nested_inventory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored inventory as one JSON document per server, and return the documents."""
    documents = materialize(
        model.build_nested_documents(Inventory.from_tables(Tables(spark, data_dir)))
    )
    write_json_lines(
        documents.withColumnRenamed("server_group", "group"),
        new_job_path(spark, "inventory-export"),
    )
    return documents


def relational_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each key, foreign key and value constraint of the relational schema."""
    return check_integrity(Inventory.from_tables(Tables(spark, data_dir)))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored inventory with the latest snapshot, per server."""
    tables = Tables(spark, data_dir)
    return reconcile_inventory(
        Inventory.from_tables(tables), filter_latest_run(tables.records)
    )


def _flag_new_rows(updated: DataFrame, before: DataFrame, id_column: str) -> DataFrame:
    previous_max_id = before.agg(F.max(id_column)).scalar()
    return updated.withColumn(
        "is_new", F.coalesce(F.col(id_column) > previous_max_id, F.lit(True))
    )
