"""Dashboard counts and searches over the current fleet (one row per server)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.dates import week_start
from fleetledger.functions.install_time import utc_time
from fleetledger.functions.servers import package_list
from fleetledger.operators.keyed import latest_per_key, top_n_per_key
from fleetledger.plans.sightings import explode_entries, get_package_name_sets
from fleetledger.schemas import BUILD

SERVER_DIMENSIONS = ("server_group", "owner", "sl", "managed")


def build_dashboard(fleet: DataFrame) -> DataFrame:
    """Count servers, package rows and distinct package names per dimension value, plus a ``total`` row.

    A server is counted on its first package row, and for ``arch`` on its first row of each
    architecture. That leaves only one distinct count, so all dimensions share one aggregation.
    """
    server_cols = ["uuid", *SERVER_DIMENSIONS]
    position = F.col("position")
    builds = (
        explode_entries(fleet, server_cols, outer=True)
        .groupBy(*server_cols, *BUILD)
        .agg(F.min(position).alias("position"))
    )
    builds = builds.withColumn(
        "first_of_arch",
        position == F.min(position).over(Window.partitionBy("uuid", "arch")),
    )
    is_first_server_row = F.coalesce(position, F.lit(1)) == 1
    facets = F.array(
        _facet_struct("total", F.lit(None), is_first_server_row),
        *(
            _facet_struct(dimension, F.col(dimension), is_first_server_row)
            for dimension in SERVER_DIMENSIONS
        ),
        _facet_struct("arch", F.col("arch"), F.col("first_of_arch")),
    )
    facts = builds.select("package", position, F.inline(facets)).where(
        "dimension != 'arch' OR position IS NOT NULL"
    )
    total_placeholder = fleet.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("dimension")
    )
    return (
        facts.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("dimension", "value")
        .agg(
            F.count_if("counts_server").alias("servers"),
            F.count(position).alias("package_rows"),
            F.count_distinct("package").alias("package_names"),
        )
    )


def count_installs_per_week(
    fleet: DataFrame, group_cols: Sequence[str] = ("owner", "email", "sl")
) -> DataFrame:
    """Count installs and distinct servers per UTC week. A server's duplicate builds keep only their last entry."""
    builds = latest_per_key(
        explode_entries(fleet, ["uuid", *group_cols], [*BUILD, "installtime"]),
        ["uuid", *BUILD],
        ["position"],
    )
    week = week_start(utc_time(F.col("installtime"))).alias("week_start")
    per_server = (
        builds.groupBy("uuid", week, *group_cols)
        .count()
        .where("week_start IS NOT NULL")
    )
    return per_server.groupBy("week_start", *group_cols).agg(
        F.sum("count").alias("installs"), F.count("*").alias("servers")
    )


def find_servers_with_package(
    fleet: DataFrame, package: str, version: str | None = None
) -> DataFrame:
    """Return the servers with an entry that matches ``package`` and, if given, also ``version``."""

    def is_match(entry: Column) -> Column:
        name_matches = entry["name"] == package
        return (
            name_matches
            if version is None
            else name_matches & (entry["version"] == version)
        )

    with_matches = fleet.withColumn(
        "found", F.filter(package_list("name", "version", "release"), is_match)
    )
    return with_matches.where(F.array_size("found") > 0).select(
        "uuid",
        "naam",
        "owner",
        "email",
        "sl",
        F.array_size("found").alias("matches"),
        F.sort_array(F.array_distinct(F.array_compact("found.release"))).alias(
            "releases"
        ),
    )


def top_packages(fleet: DataFrame, count: int = 10) -> DataFrame:
    """Return each owner's ``count`` most widely installed packages, with the share of its servers that has each."""
    # Append a null sentinel to every server's names. Its row counts the owner's servers and always ranks first.
    installed = get_package_name_sets(fleet, "owner").select(
        "owner", F.explode(F.array_append("names", None)).alias("package")
    )
    package_counts = installed.groupBy("owner", "package").agg(
        F.count("*").alias("servers")
    )
    top_counts = top_n_per_key(
        package_counts,
        ["owner"],
        [F.desc("servers"), F.asc_nulls_first("package")],
        count + 1,
    )
    share = F.col("servers") / F.max("servers").over(Window.partitionBy("owner"))
    ranked = top_counts.select(
        "owner",
        (F.col("rank") - 1).alias("rank"),
        "package",
        "servers",
        share.alias("share"),
    )
    return ranked.where("package IS NOT NULL")


def _facet_struct(dimension: str, value: Column, counts_server: Column) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"),
        value.cast("string").alias("value"),
        counts_server.alias("counts_server"),
    )
