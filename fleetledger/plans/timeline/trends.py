"""Fleet-wide daily time series, keyed by snapshot date rather than load date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.servers import package_count
from fleetledger.operators.joins import build_key_filter, with_group_aggregates
from fleetledger.plans.runs import build_sequence_index
from fleetledger.plans.sightings import (
    daily_sightings,
    explode_entries,
    filter_non_null_uuid,
)
from fleetledger.scratch import materialize


def compute_group_trend(
    records: DataFrame, runs: DataFrame, days: int = 90
) -> DataFrame:
    """Count servers and packages per group and day over the last ``days``, with the change in server count.

    The run ID filter is pushed down to the scan, so older history is not read.
    """
    recent_runs = runs.where(
        F.col("snapshot_date")
        >= F.date_sub(runs.agg(F.max("snapshot_date")).scalar(), days)
    )
    recent_records = build_key_filter(recent_runs.select("run_id"))(records)
    daily_counts = (
        daily_sightings(
            recent_records.withColumn("packages", package_count()), recent_runs
        )
        .groupBy("snapshot_date", "server_group")
        .agg(
            F.count("*").alias("servers"),
            F.count_if("managed").alias("managed_servers"),
            F.sum("packages").alias("packages"),
        )
    )
    prev_server_count = F.lag("servers").over(
        Window.partitionBy("server_group").orderBy("snapshot_date")
    )
    return daily_counts.withColumn(
        "server_change", F.col("servers") - prev_server_count
    )


def compute_churn(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the servers per day that are ``present``, ``first_seen``, ``returned`` after a gap, or ``gone``."""
    server_dates = (
        filter_non_null_uuid(records)
        .join(runs, "run_id")
        .select("uuid", "snapshot_date")
    )
    last_present = F.lag("snapshot_date").over(
        Window.partitionBy("uuid").orderBy("snapshot_date")
    )
    transitions = (
        server_dates.distinct()
        .withColumn("last_present", last_present)
        .groupBy("snapshot_date", "last_present")
        .count()
    )
    transitions = materialize(transitions)

    # Count every present server as gone on the next snapshot date, then subtract the retained ones.
    indexed_transitions = transitions.join(
        build_sequence_index(transitions, "snapshot_date"), "snapshot_date"
    )
    same_day_counts = indexed_transitions.selectExpr(
        "snapshot_date",
        "count AS present",
        "IF(last_present IS NULL, count, 0) AS first_seen",
        "IF(last_present < previous, count, 0) AS returned",
        "IF(last_present = previous, -count, 0) AS gone",
    )
    next_day_counts = indexed_transitions.where("following IS NOT NULL").selectExpr(
        "following AS snapshot_date", "count AS gone"
    )
    by_date = same_day_counts.unionByName(
        next_day_counts, allowMissingColumns=True
    ).groupBy("snapshot_date")
    return by_date.agg(
        *(F.sum(metric).alias(metric) for metric in same_day_counts.columns[1:])
    )


def compute_version_adoption(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each version's daily share of its package's servers, its age, and the date it first reached 50%.

    A server with several versions of a package counts once in the denominator, under the version that sorts first.
    """
    server_package_key = ["uuid", "snapshot_date", "package"]
    entries = explode_entries(
        daily_sightings(records, runs),
        ["uuid", "snapshot_date"],
        ["package", "version"],
    ).dropna()
    prev_version = F.lag("version").over(
        Window.partitionBy(*server_package_key).orderBy("version")
    )
    version_counts = (
        entries.withColumn("earlier", prev_version)
        .where("NOT version <=> earlier")
        .groupBy("snapshot_date", "package", "version")
        .agg(
            F.count("*").alias("servers"),
            F.count_if(F.col("earlier").isNull()).alias("counted_here"),
        )
    )
    package_total = F.sum("counted_here").alias("holders")
    counts_with_totals = with_group_aggregates(
        materialize(version_counts), ["snapshot_date", "package"], package_total
    )
    snapshot_date = F.col("snapshot_date")
    version_window = Window.partitionBy("package", "version")
    return counts_with_totals.select(
        snapshot_date,
        "package",
        "version",
        "servers",
        F.expr("servers / holders").alias("share"),
        F.datediff(snapshot_date, F.min(snapshot_date).over(version_window)).alias(
            "days_since_first"
        ),
        F.min(F.when(F.expr("servers * 2 >= holders"), snapshot_date))
        .over(version_window)
        .alias("majority_date"),
    )


def forecast_growth(
    records: DataFrame, runs: DataFrame, days_ahead: int = 90
) -> DataFrame:
    """Fit a least-squares trend to each group's server count and forecast ``days_ahead`` past the latest snapshot.

    Days on which a group has no servers count as 0. They add nothing to the group's sums, so no
    cross join of groups and days is needed. The sums are integers, so a constant series has a slope of exactly 0.
    """
    daily_counts = materialize(
        daily_sightings(records, runs).groupBy("snapshot_date", "server_group").count()
    )
    epoch_day = F.unix_date("snapshot_date").cast("long")
    dates = daily_counts.select("snapshot_date").distinct()
    n, sum_x, sum_xx, last_day = (
        dates.agg(
            F.count("*"),
            F.sum(epoch_day),
            F.sum(epoch_day * epoch_day),
            F.max(epoch_day),
        )
        .fillna(0)
        .first()
    )

    server_count = F.col("count")
    slope = F.try_divide(
        F.sum((epoch_day * n - sum_x) * server_count), F.lit(n * sum_xx - sum_x**2)
    )
    forecast = F.try_divide(
        F.sum(server_count) + slope * ((last_day + days_ahead) * n - sum_x), F.lit(n)
    )
    return daily_counts.groupBy("server_group").agg(
        F.sum(F.when(epoch_day == last_day, server_count).otherwise(0)).alias(
            "latest_servers"
        ),
        _snap_to_zero(slope).alias("servers_per_day"),
        _snap_to_zero(forecast).alias("forecast_servers"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
