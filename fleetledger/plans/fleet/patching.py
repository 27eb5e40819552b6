"""Patch status of the current fleet. A *slot* is one package and architecture on one server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.dates import MICROS_PER_DAY, micros_between
from fleetledger.functions.install_time import utc_time
from fleetledger.functions.versions import build_sort_key
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.operators.ordered import sort_groups
from fleetledger.plans.sightings import explode_entries
from fleetledger.schemas import BUILD
from fleetledger.scratch import materialize

SLOT_KEY = ("package", "arch")
PRODUCTION_LEVEL = "prod"
STAGING_LEVELS = ("test", "acc", "dev")


def rank_builds(entries: DataFrame) -> DataFrame:
    """Return each build without null fields, with the number of newer builds of its package and arch (``builds_behind``).

    Versions are compared once per distinct build rather than per server. The result is materialized
    so that Spark knows how small it is and can join it without shuffling the entries.
    """
    builds = entries.select(*BUILD).distinct().dropna()
    with_sort_key = builds.withColumn(
        "newness", build_sort_key(F.col("version"), F.col("release"))
    )
    ranked = (
        sort_groups(with_sort_key, SLOT_KEY, ["newness"])
        .with_row_number("place", group_size="builds")
        .rows()
    )
    return materialize(ranked.selectExpr(*BUILD, "builds - place AS builds_behind"))


def find_outdated_slots(fleet: DataFrame) -> DataFrame:
    """Return the slots whose latest build is older than the fleet's latest for that package and arch."""
    entries = explode_entries(fleet, ["uuid"])
    builds = rank_builds(entries)
    latest_builds = builds.where("builds_behind = 0").selectExpr(
        *SLOT_KEY, "version AS newest_version", "release AS newest_release"
    )
    slots = (
        lookup(entries, builds, BUILD)
        .groupBy("uuid", *SLOT_KEY)
        .agg(F.min("builds_behind").alias("builds_behind"))
    )
    outdated = lookup(
        slots.where("builds_behind > 0"), builds, [*SLOT_KEY, "builds_behind"]
    )
    return lookup(outdated, latest_builds, SLOT_KEY).select(
        "uuid",
        *SLOT_KEY,
        "version",
        "release",
        "newest_version",
        "newest_release",
        "builds_behind",
    )


def compute_patch_compliance(fleet: DataFrame) -> DataFrame:
    """Return the number of fully patched servers and the share of up-to-date slots per owner and service level."""
    server_cols = ["uuid", "owner", "sl"]
    entries = explode_entries(fleet, server_cols, outer=True)
    ranked_entries = lookup(entries, rank_builds(entries), BUILD, "left")
    slots = ranked_entries.groupBy(*server_cols, *SLOT_KEY).agg(
        F.min("builds_behind").alias("behind")
    )
    servers = slots.groupBy(*server_cols).agg(
        F.count("behind").alias("slots"),
        F.count_if(F.col("behind") > 0).alias("outdated_slots"),
    )
    totals = servers.groupBy("owner", "sl").agg(
        F.count("*").alias("servers"),
        F.count_if(F.col("outdated_slots") == 0).alias("current_servers"),
        F.sum("slots").alias("slots"),
        F.sum("outdated_slots").alias("outdated_slots"),
    )
    return totals.withColumn(
        "compliance", F.expr("try_divide(slots - outdated_slots, slots)")
    )


def find_untested_production_versions(fleet: DataFrame) -> DataFrame:
    """Return the versions that an owner runs in production but on none of its staging servers."""
    service_level = F.lower(F.trim("sl"))
    servers = fleet.where(
        F.col("owner").isNotNull()
        & service_level.isin(PRODUCTION_LEVEL, *STAGING_LEVELS)
    )
    entries = explode_entries(
        servers,
        ["uuid", "owner", (service_level == PRODUCTION_LEVEL).alias("in_production")],
        ["package", "version"],
    )
    versions = (
        entries.drop("position")
        .dropna()
        .distinct()
        .groupBy("owner", "package", "version")
        .agg(
            F.count_if("in_production").alias("prod_servers"),
            F.bool_or(~F.col("in_production")).alias("staged"),
        )
    )
    staged_versions = F.count_if("staged").alias("staged_versions")
    with_staged_counts = with_group_aggregates(
        materialize(versions), ["owner", "package"], staged_versions
    )
    return with_staged_counts.where("NOT staged").drop("staged")


def compute_patch_age(fleet: DataFrame, now: Column) -> DataFrame:
    """Return each server's last install time, its age in whole days, and its rank in its group, oldest first.

    Timestamps after ``now`` indicate clock skew and are ignored. Ranks are computed from a histogram with
    one row per group and age, which avoids sorting a whole group in a single task.
    """
    server_cols = ["uuid", "server_group", "owner"]
    entries = explode_entries(
        fleet, server_cols, ["installtime"], outer=True
    ).withColumn("time", utc_time(F.col("installtime")))
    valid_time = F.when(F.col("time") <= now, F.col("time"))
    age_days = F.floor(
        micros_between(F.col("last_install"), now) / MICROS_PER_DAY
    ).cast("int")
    last_installs = entries.groupBy(*server_cols).agg(
        F.max(valid_time).alias("last_install")
    )
    ages = materialize(last_installs.withColumn("age_days", age_days))

    running_count = F.sum("count").over(
        Window.partitionBy("server_group").orderBy(F.desc("age_days"))
    )
    histogram = (
        ages.where("age_days IS NOT NULL").groupBy("server_group", "age_days").count()
    )
    ranks = histogram.withColumn("group_rank", running_count - F.col("count") + 1).drop(
        "count"
    )
    return lookup(ages, ranks, ["server_group", "age_days"], "left")
