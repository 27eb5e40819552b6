"""Baseline deviations and identical configurations among the servers of the current fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import package_list
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.plans.sightings import get_package_name_sets
from fleetledger.schemas import BUILD
from fleetledger.scratch import materialize


def find_baseline_deviations(
    fleet: DataFrame,
    min_group_size: int = 5,
    common_percent: int = 80,
    rare_percent: int = 5,
) -> DataFrame:
    """Return each server's deviations from its group: ``missing`` common packages and installed ``rare`` ones."""
    servers = materialize(
        get_package_name_sets(fleet, "server_group").where("server_group IS NOT NULL")
    )
    installed = servers.select(
        "uuid", "server_group", F.explode("names").alias("package")
    )
    group_sizes = servers.groupBy("server_group").agg(
        F.count("*").alias("group_servers")
    )
    package_counts = lookup(
        installed.groupBy("server_group", "package").agg(F.count("*").alias("holders")),
        group_sizes.where(F.col("group_servers") >= min_group_size),
        ["server_group"],
    )
    scaled_count = F.col("holders") * 100
    group_size = F.col("group_servers")
    deviation = F.when(scaled_count >= group_size * common_percent, "missing").when(
        scaled_count <= group_size * rare_percent, "rare"
    )
    flagged_packages = materialize(
        package_counts.withColumn("deviation", deviation).where("deviation IS NOT NULL")
    )

    # Safe to collect: most servers in a group have each of these, so the list is about as long as one server's.
    common_packages = flagged_packages.where("deviation = 'missing'")
    baselines = common_packages.groupBy("server_group").agg(
        F.collect_list("package").alias("common")
    )
    missing = lookup(servers, baselines, ["server_group"]).select(
        "uuid",
        "server_group",
        F.explode(F.array_except("common", "names")).alias("package"),
    )
    candidates = missing.withColumn("deviation", F.lit("missing")).union(
        installed.withColumn("deviation", F.lit("rare"))
    )
    return lookup(
        candidates, flagged_packages, ["server_group", "package", "deviation"]
    ).select("uuid", "package", "server_group", "deviation", "holders", "group_servers")


def group_identical_servers(fleet: DataFrame) -> DataFrame:
    """Return each server's distinct build count, and the representative and size of the group with identical builds.

    Build sets are compared by SHA-256 digest, so only 32 bytes per server are shuffled instead of the full list.
    """
    serialized_builds = F.transform(
        package_list(*BUILD), lambda build: F.to_json(build)
    )
    builds = F.sort_array(F.array_distinct(F.coalesce(serialized_builds, F.array())))
    servers = materialize(
        fleet.withColumn("builds", builds).select(
            "uuid",
            F.unhex(F.sha2(F.array_join("builds", ""), 256)).alias("digest"),
            F.size("builds").alias("builds"),
        )
    )
    aggregates = F.min("uuid").alias("representative"), F.count("*").alias("group_size")
    return with_group_aggregates(servers, ["digest"], *aggregates).select(
        "uuid", "representative", "group_size", "builds"
    )
