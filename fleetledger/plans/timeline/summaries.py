"""Statistics over the full package history, computed from small, mergeable sketches and partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.dates import MICROS_PER_DAY, micros_between
from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.install_time import utc_time
from fleetledger.plans.sightings import explode_entries, filter_non_null_uuid
from fleetledger.schemas import BUILD
from fleetledger.scratch import materialize

# A sketch has 2^14 registers: at most 16 kB, with a standard error below 1%.
HLL_LG_CONFIG_K = 14
SKETCH_COLUMNS = ("servers", "builds", "server_builds")

# The relative rank error of a quantile is at most 1/2000.
QUANTILE_ACCURACY = 2000
AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_run_sketches(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of servers, builds and server-build pairs per run and server group."""
    entries = explode_entries(
        filter_non_null_uuid(records), ["run_id", "server_group", "uuid"], outer=True
    )
    is_entry = F.col("position").isNotNull()
    hash_cols = {
        "servers": F.when(
            F.coalesce("position", F.lit(1)) == 1, _null_safe_hash("uuid")
        ),
        "builds": F.when(is_entry, _null_safe_hash(*BUILD)),
        "server_builds": F.when(is_entry, _null_safe_hash("uuid", *BUILD)),
    }
    sketches = (
        entries.withColumns(hash_cols)
        .groupBy("run_id", "server_group")
        .agg(
            *(
                F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name)
                for name in SKETCH_COLUMNS
            )
        )
    )
    return sketches.join(runs.select("run_id", "snapshot_date"), "run_id")


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct counts per server group, by month and overall (period ``all``)."""
    month = F.substring(F.col("snapshot_date").cast("string"), 1, 7)
    return (
        sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("period", "server_group")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in SKETCH_COLUMNS
            )
        )
    )


def estimate_install_age_quantiles(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate quantiles of installed package age, in days, per run and service level."""
    entries = explode_entries(
        records.join(runs, "run_id"), ["run_id", "sl", "started_at"], ["installtime"]
    )
    age_days = (
        micros_between(utc_time(F.col("installtime")), F.col("started_at"))
        / MICROS_PER_DAY
    )
    ages = entries.withColumn("age", evaluate_once(age_days)).where("age >= 0")
    summary = ages.groupBy("run_id", "sl").agg(
        F.count("*").alias("entries"),
        F.percentile_approx(
            "age", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(AGE_QUANTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def find_common_builds(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the builds that account for at least ``min_share`` of all package entries.

    The counts are exact: each task's partial aggregate is bounded by the size of the build catalogue,
    and is cheaper to maintain than a frequent-items sketch.
    """
    counts = materialize(
        explode_entries(records, []).groupBy(*BUILD).agg(F.count("*").alias("entries"))
    )
    return counts.where(
        F.col("entries") >= counts.agg(F.sum("entries")).scalar() * min_share
    )


def _null_safe_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))
