"""Score servers as outliers within their group and report the main cause, to prioritize security checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from fleetledger.functions.install_time import utc_time
from fleetledger.functions.servers import package_list, package_names
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.scratch import materialize

SIGNALS = ("rare_packages", "rare_versions", "patch_delay", "patch_frequency")

# Lower bound on a group's standard deviation (signals are on a log scale), so that a tiny
# difference in a low-variance group does not produce a huge z-score.
MIN_STDDEV = 0.25

_GROUP_PACKAGE_KEY = ("server_group", "package")


def compute_anomaly_scores(fleet: DataFrame, now: Column) -> DataFrame:
    """Compute four signals per server as z-scores within its group, and their combined ``score``.

    * ``rare_packages``: surprisal of its package names within the group.
    * ``rare_versions``: surprisal of its versions among the group's servers that have each package.
    * ``patch_delay``: how far the time since its last install is above the group mean.
    * ``patch_frequency``: how far its number of install days is from the group mean, in either direction.

    ``score`` is the L2 norm of the signals, ``main_signal`` is the largest one (null if none is positive),
    and ``rarest_package`` is the package to investigate first. A signal without data is 0.
    """
    metrics = materialize(_compute_server_metrics(fleet, now))
    means = [F.avg(signal).alias(f"{signal}_mean") for signal in SIGNALS]
    stddevs = [F.stddev_pop(signal).alias(f"{signal}_spread") for signal in SIGNALS]
    z_scores = with_group_aggregates(
        metrics, ["server_group"], *means, *stddevs
    ).select(
        "uuid",
        "server_group",
        "owner",
        *(_signal_z_score(signal).alias(signal) for signal in SIGNALS),
        "rarest_package",
    )
    score = F.round(F.sqrt(sum(F.pow(signal, 2) for signal in SIGNALS)), 4)
    top_signal = F.greatest(
        *(
            F.struct(F.col(signal).alias("value"), F.lit(signal).alias("name"))
            for signal in SIGNALS
        )
    )
    return z_scores.withColumns(
        {
            "score": score,
            "main_signal": F.when(top_signal["value"] > 0, top_signal["name"]),
        }
    )


def _compute_server_metrics(fleet: DataFrame, now: Column) -> DataFrame:
    install_times = F.transform(
        F.array_distinct("extra_packages.installtime"),
        lambda raw_time: utc_time(raw_time),
    )
    fleet_with_times = fleet.withColumn("now", now).withColumn(
        "times", F.filter(install_times, lambda ts: ts <= F.col("now"))
    )
    servers = materialize(
        fleet_with_times.select(
            "uuid",
            "server_group",
            "owner",
            F.log1p(
                micros_between(F.array_max("times"), F.col("now")) / MICROS_PER_DAY
            ).alias("patch_delay"),
            F.log(F.array_size(F.array_distinct(F.transform("times", utc_date)))).alias(
                "patch_frequency"
            ),
            package_names().alias("names"),
            package_list("package", "version").alias("listed"),
        )
    )
    patch_metrics = servers.drop("names", "listed")
    return patch_metrics.join(_compute_package_surprisal(servers), "uuid", "left").join(
        _compute_version_surprisal(servers), "uuid", "left"
    )


def _compute_package_surprisal(servers: DataFrame) -> DataFrame:
    """Compute each server's log-scaled total package surprisal from package frequencies in its group."""
    packages = servers.select(
        "uuid", "server_group", F.explode("names").alias("package")
    )
    group_sizes = servers.groupBy("server_group").agg(F.count("*").alias("servers"))
    counts = lookup(
        packages.groupBy(*_GROUP_PACKAGE_KEY).count(), group_sizes, ["server_group"]
    )
    scored_packages = lookup(
        packages,
        materialize(
            counts.selectExpr(*_GROUP_PACKAGE_KEY, "ln(servers / count) AS surprise")
        ),
        _GROUP_PACKAGE_KEY,
    )
    return scored_packages.groupBy("uuid").agg(
        F.log1p(F.sum("surprise")).alias("rare_packages"),
        F.max(F.struct("surprise", "package"))["package"].alias("rarest_package"),
    )


def _compute_version_surprisal(servers: DataFrame) -> DataFrame:
    """Compute each server's mean version surprisal from each package's version frequencies in its group."""
    version_key = [*_GROUP_PACKAGE_KEY, "version"]
    versions = servers.select("uuid", "server_group", F.inline("listed")).dropna(
        subset=["package", "version"]
    )
    counts = with_group_aggregates(
        versions.groupBy(*version_key).count(),
        _GROUP_PACKAGE_KEY,
        F.sum("count").alias("total"),
    )
    surprisal = materialize(
        counts.selectExpr(*version_key, "ln(total / count) AS surprise")
    )
    return (
        lookup(versions, surprisal, version_key)
        .groupBy("uuid")
        .agg(F.avg("surprise").alias("rare_versions"))
    )


def _signal_z_score(signal: str) -> Column:
    z_score = (F.col(signal) - F.col(f"{signal}_mean")) / F.greatest(
        f"{signal}_spread", F.lit(MIN_STDDEV)
    )
    return F.round(
        F.greatest(
            F.abs(z_score) if signal == "patch_frequency" else z_score, F.lit(0.0)
        ),
        4,
    )
