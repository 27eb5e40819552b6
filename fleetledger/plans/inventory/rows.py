"""Transform snapshot records into server, package and rollup rows, and compute their row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.install_time import (
    WARNING_REASONS,
    ZONE_OFFSETS,
    reject_reason,
    utc_time,
)
from fleetledger.functions.servers import package_count, package_doc_id, server_doc_id
from fleetledger.plans.sightings import explode_entries
from fleetledger.schemas import BUILD, OWNERSHIP, SERVER

ZoneOffsets = Mapping[str, int]

PARSED_COUNT_COLUMNS = ("servers", "package_rows", "rollup_buckets", "time_warnings")


def server_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Return one row per record, with its ``package_count`` and nested ``packages``. Install times are in UTC."""
    packages = F.transform(
        F.coalesce("extra_packages", F.array()),
        lambda entry: F.struct(
            *(
                entry[field].alias(field)
                for field in ("name", "version", "release", "arch")
            ),
            utc_time(entry["installtime"], zones).alias("installtime"),
        ),
    )
    return records.select(
        *keep,
        *SERVER,
        package_count().alias("package_count"),
        packages.alias("packages"),
    )


def keyed_server_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Return :func:`server_rows` with ``doc_id``, the upsert key of the server table."""
    return server_rows(
        records.withColumn("doc_id", server_doc_id()), ["doc_id", *keep], zones
    )


def package_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Return one denormalized row per package entry, with its server's fields and the install time in UTC."""
    exploded = explode_entries(records, [*keep, *SERVER], [*BUILD, "installtime"])
    return exploded.withColumn(
        "installtime", evaluate_once(utc_time(F.col("installtime"), zones))
    )


def keyed_package_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Return :func:`package_rows` with ``doc_id``, the upsert key of the package table."""
    return package_rows(records, keep, zones).select(
        package_doc_id().alias("doc_id"), "*"
    )


def rollup_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Count records, package entries and distinct package names per ``keep`` columns and ownership bucket.

    The result is small, so it is rebalanced by ``keep``. Otherwise every task would write a file for every run.
    """
    return rollup_from_name_counts(name_counts(records, keep), keep).hint(
        "rebalance", *keep
    )


def warning_rows(
    records: DataFrame, keep: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Return the package entries whose install time indicates a faulty agent, with the raw ``text`` and ``reason``."""
    exploded = explode_entries(
        records, [*keep, "uuid"], ["installtime"]
    ).withColumnRenamed("installtime", "text")
    return exploded.withColumn("reason", reject_reason(F.col("text"), zones)).where(
        F.col("reason").isin(*WARNING_REASONS)
    )


def name_counts(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pre-aggregate the rollup into additive ``servers`` and ``entries`` counts per bucket and package name.

    A server is counted under its first entry only. Grouping by name first mitigates skew by
    spreading a bucket that holds much of the fleet over many tasks.
    """
    exploded = explode_entries(records, [*keep, *OWNERSHIP], ["package"], outer=True)
    return exploded.groupBy(*keep, *OWNERSHIP, "package").agg(
        F.count_if(F.coalesce("position", F.lit(1)) == 1).alias("servers"),
        F.count("position").alias("entries"),
    )


def rollup_from_name_counts(counts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Aggregate one row per bucket and package name into the final rollup. Null counts as one distinct name."""
    return counts.groupBy(*keep, *OWNERSHIP).agg(
        F.sum("servers").alias("server_count"),
        F.sum("entries").alias("package_count"),
        F.count_if(F.col("entries") > 0).alias("unique_package_count"),
    )


def count_parsed_rows(
    records: DataFrame, group_columns: Sequence[str], zones: ZoneOffsets = ZONE_OFFSETS
) -> DataFrame:
    """Compute ``PARSED_COUNT_COLUMNS`` per run or file: server, package and rollup rows, and install time warnings."""
    invalid_times = F.filter(
        "extra_packages.installtime",
        lambda text: reject_reason(text, zones).isin(*WARNING_REASONS),
    )
    buckets = records.groupBy(*group_columns, *OWNERSHIP).agg(
        F.count("*").alias("servers"),
        F.sum(package_count()).alias("package_rows"),
        F.sum(F.coalesce(F.array_size(invalid_times), F.lit(0))).alias("time_warnings"),
    )
    return buckets.groupBy(*group_columns).agg(
        F.sum("servers").alias("servers"),
        F.sum("package_rows").alias("package_rows"),
        F.count("*").alias("rollup_buckets"),
        F.sum("time_warnings").alias("time_warnings"),
    )
