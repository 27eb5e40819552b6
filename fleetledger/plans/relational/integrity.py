"""Integrity constraint checks for the inventory, needed because Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import is_uuid
from fleetledger.plans.quality.constraints import ENTRY_MAX_LENGTHS, SERVER_MAX_LENGTHS
from fleetledger.plans.relational.model import Inventory

STATUSES = ("ACTIVE", "MISSING", "DECOMMISSIONED")

UNIQUE_KEYS = (
    ("servers", ["server_id"]),
    ("packages", ["package_id"]),
    ("packages", ["name"]),
    ("package_versions", ["package_version_id"]),
    ("package_versions", ["package_id", "version", "release", "arch"]),
    ("server_packages", ["server_id", "package_version_id"]),
)
FOREIGN_KEYS = (
    ("package_versions", "package_id", "packages"),
    ("server_packages", "server_id", "servers"),
    ("server_packages", "package_version_id", "package_versions"),
)
REQUIRED_COLUMNS = {
    "servers": ("server_id", "hostname", "inventory_status"),
    "packages": ("package_id", "name"),
    "package_versions": (
        "package_version_id",
        "package_id",
        "version",
        "release",
        "arch",
    ),
    "server_packages": ("server_id", "package_version_id"),
}
MAX_LENGTHS = {
    **SERVER_MAX_LENGTHS,
    **ENTRY_MAX_LENGTHS,
    "lifecycle_status": SERVER_MAX_LENGTHS["sl"],
}


def check_integrity(
    inventory: Inventory, run_log: DataFrame | None = None
) -> DataFrame:
    """Return one row per rule with its table name and its ``rows_checked`` and ``violations`` counts.

    If ``run_log`` is given, each server's last run must exist in it. As in SQL, a null foreign key is not a violation.
    """
    tables = inventory._asdict()
    results = [
        _check_row_rules(table_name, df, _build_row_rules(table_name, df.columns))
        for table_name, df in tables.items()
    ]
    for table_name, key_columns in UNIQUE_KEYS:
        results.append(
            _summarize_violations(
                table_name,
                f"unique {', '.join(key_columns)}",
                _count_by_key(tables[table_name], key_columns),
                F.col("count") > 1,
            )
        )

    foreign_keys = list(FOREIGN_KEYS)
    if run_log is not None:
        tables["inventory_runs"] = run_log.withColumnRenamed(
            "run_id", "last_inventory_run"
        )
        foreign_keys.append(("servers", "last_inventory_run", "inventory_runs"))
    for table_name, column, parent_table in foreign_keys:
        parent_keys = (
            tables[parent_table]
            .select(column)
            .distinct()
            .withColumn("found", F.lit(True))
        )
        joined = _count_by_key(tables[table_name], [column]).join(
            parent_keys, column, "left"
        )
        results.append(
            _summarize_violations(
                table_name,
                f"{column} in {parent_table}",
                joined,
                F.isnotnull(column) & F.isnull("found"),
            )
        )
    return reduce(DataFrame.union, results)


def _build_row_rules(table_name: str, columns: Sequence[str]) -> dict[str, Column]:
    """Map the name of each row-level rule to its violation condition."""
    rules = {
        f"{column} not null": F.isnull(column)
        for column in REQUIRED_COLUMNS[table_name]
    }
    for column in filter(MAX_LENGTHS.__contains__, columns):
        rules[f"{column} within {MAX_LENGTHS[column]} characters"] = (
            F.length(column) > MAX_LENGTHS[column]
        )
    if table_name == "servers":
        rules["known status"] = ~F.col("inventory_status").isin(*STATUSES)
        rules["uuid format"] = ~is_uuid(F.col("server_id"))
    return rules


def _check_row_rules(
    table_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all of a table's row-level rules in a single scan."""
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *(F.count_if(rules[rule]).alias(rule) for rule in rules),
    )
    unpivoted = counts.unpivot("rows_checked", list(rules), "rule", "violations")
    return unpivoted.select(
        F.lit(table_name).alias("table_name"), "rule", "rows_checked", "violations"
    )


def _count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count rows per key. Pre-aggregating means that even a build installed on every server is checked only once."""
    return df.groupBy(*key_columns).count()


def _summarize_violations(
    table_name: str, rule: str, key_counts: DataFrame, is_violation: Column
) -> DataFrame:
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(is_violation, F.col("count"))), F.lit(0)).alias(
            "violations"
        ),
    )
