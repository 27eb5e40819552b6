"""Loading of the package name and build dimensions. Both are append-only, with stable surrogate keys."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import find_new_keys, with_surrogate_keys
from fleetledger.plans.relational.model import denormalize_builds
from fleetledger.schemas import BUILD
from fleetledger.sinks.store import Store
from fleetledger.sources.tables import empty_table

_MAX_IDS_MARK = "greatest ids"


def append_package_names(store: Store, df: DataFrame) -> int:
    """Append new non-null values of the ``package`` column and return the number added."""
    names = df.select(F.col("package").alias("name")).dropna()
    with store.transaction():
        return _append_with_surrogate_keys(
            store,
            "packages",
            find_new_keys(store.read("packages"), names, ["name"]),
            "package_id",
        )


def add_builds(store: Store, builds: DataFrame) -> int:
    """Append new builds and their package names, skipping builds with a null field. Return the number of builds added."""
    valid_builds = builds.select(*BUILD).dropna()
    with store.transaction():
        append_package_names(store, valid_builds)
        packages = store.read("packages")
        new_builds = find_new_keys(
            denormalize_builds(packages, store.read("package_versions")),
            valid_builds,
            BUILD,
        )
        package_ids = packages.groupBy(F.col("name").alias("package")).agg(
            F.min("package_id").alias("package_id")
        )
        return _append_with_surrogate_keys(
            store,
            "package_versions",
            lookup(new_builds, package_ids, ["package"]),
            "package_version_id",
        )


def get_package_version_ids(store: Store) -> DataFrame:
    """Return one ``package_version_id`` per stored build, using the lowest if a legacy table has duplicates."""
    builds = denormalize_builds(store.read("packages"), store.read("package_versions"))
    return builds.groupBy(*BUILD).agg(
        F.min("package_version_id").alias("package_version_id")
    )


def _append_with_surrogate_keys(
    store: Store, table: str, df: DataFrame, id_column: str
) -> int:
    """Append ``df`` with new surrogate keys and return the row count.

    The maximum ids are saved as a high-water mark, so only a store's first import has to scan its tables for them.
    """
    max_ids = store.mark(_MAX_IDS_MARK) or _get_max_ids(store)
    observation = Observation()
    new_rows = with_surrogate_keys(df, id_column, max_ids[id_column]).select(
        *store.read(table).columns
    )
    row_count = store.append(
        table, new_rows.observe(observation, F.max(id_column).alias(id_column))
    )
    store.set_mark(_MAX_IDS_MARK, max_ids | observation.get if row_count else max_ids)
    return row_count


def _get_max_ids(store: Store) -> dict[str, int]:
    """Return the maximum ids in use, including dangling foreign keys so that new rows cannot inherit orphaned links."""
    table_names = [
        name
        for name in ("packages", "package_versions", "server_packages")
        if name in store.tables()
    ]
    empty_ids = empty_table(store.spark, "package_id bigint, package_version_id bigint")
    all_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(store.read, table_names),
        empty_ids,
    )
    return (
        all_rows.agg(
            *(F.zeroifnull(F.max(column)).alias(column) for column in empty_ids.columns)
        )
        .first()
        .asDict()
    )
