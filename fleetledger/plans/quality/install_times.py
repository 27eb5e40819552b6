"""Data quality checks for parsing package install times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import install_time
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.plans.quarantine import MAX_ERROR_SAMPLES
from fleetledger.plans.sightings import explode_entries


def compute_utc_conversions(records: DataFrame) -> DataFrame:
    """Return each distinct install time string with its entry count and its UTC time or reject reason."""
    raw_install_time = F.col("installtime")
    return _count_install_time_strings(records).withColumns(
        {
            "utc_time": install_time.utc_time(raw_install_time),
            "reason": install_time.reject_reason(raw_install_time),
        }
    )


def compute_local_conversions(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each distinct install time string as the relational import does, and add its UTC offset in hours."""
    raw_install_time = F.col("installtime")
    statuses = _count_install_time_strings(records).select(
        raw_install_time,
        install_time.local_time_status(raw_install_time).alias("status"),
    )
    return statuses.withColumns(
        {
            "local_time": install_time.local_time(raw_install_time, strict),
            "shift_hours": F.when(
                F.col("status") == "ok", install_time.zone_offset(raw_install_time)
            ),
        }
    )


def rejected_entries(records: DataFrame) -> DataFrame:
    """Return every entry whose install time cannot be converted to UTC, with the ``reason``."""
    entries = explode_entries(records, ["run_id", "record_id", "uuid"], ["installtime"])
    return entries.withColumn(
        "reason", install_time.reject_reason(F.col("installtime"))
    ).where("reason IS NOT NULL")


def summarize_rejects(
    rejects: DataFrame, max_samples: int = MAX_ERROR_SAMPLES
) -> DataFrame:
    """Count affected entries and servers per run and reason, with the first ``max_samples`` install time strings."""
    key_columns = ["run_id", "reason"]
    order_by = ["record_id", "position"]
    counts = rejects.groupBy(*key_columns).agg(
        F.count("*").alias("entries"), F.count_distinct("uuid").alias("servers")
    )
    ranked_sample = F.struct("rank", F.coalesce("installtime", F.lit("")).alias("text"))
    samples = (
        top_n_per_key(rejects, key_columns, order_by, max_samples)
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list(ranked_sample))["text"].alias("first_texts"))
    )
    is_warning = F.col("reason").isin(*install_time.WARNING_REASONS)
    return counts.join(samples, key_columns).select(
        *key_columns, is_warning.alias("warned"), "entries", "servers", "first_texts"
    )


def _count_install_time_strings(records: DataFrame) -> DataFrame:
    return (
        explode_entries(records, [], ["installtime"])
        .groupBy("installtime")
        .agg(F.count("*").alias("entries"))
    )
