"""Per-server history: reporting gaps, hostname and ownership changes, and patch sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.install_time import utc_time
from fleetledger.functions.servers import hostname
from fleetledger.operators.joins import lookup
from fleetledger.plans.runs import build_sequence_index
from fleetledger.plans.sightings import (
    explode_entries,
    filter_non_null_uuid,
    deduplicate_per_run,
)
from fleetledger.schemas import BUILD, OWNERSHIP
from fleetledger.scratch import materialize


def find_absence_intervals(records: DataFrame) -> DataFrame:
    """Return each interval of consecutive runs a known server missed, and the run it returned in, if any.

    Intervals are derived from the gap after each observation, which avoids joining servers to the runs they missed.
    """
    run_index = build_sequence_index(records, "run_id")
    observations = (
        deduplicate_per_run(records)
        .select("uuid", "run_id", "owner")
        .join(run_index, "run_id")
    )
    next_observation = F.lead(F.struct("run_id", "previous", "place")).over(
        Window.partitionBy("uuid").orderBy("run_id")
    )
    gaps = observations.withColumn("back", next_observation).selectExpr(
        "uuid",
        "following AS first_missed_run",
        "coalesce(back.previous, final) AS last_missed_run",
        "CAST(coalesce(back.place - place - 1, later) AS BIGINT) AS runs_missed",
        "back.run_id AS returned_run",
        "owner",
    )
    return gaps.where("runs_missed > 0")


def build_attribute_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per server, with a new ``revision`` whenever hostname or ownership changes."""
    server_window = Window.partitionBy("uuid").orderBy("run_id")
    attributes = F.col("attributes")
    observations = deduplicate_per_run(records).select(
        "uuid",
        "run_id",
        F.struct(hostname().alias("hostname"), *OWNERSHIP).alias("attributes"),
    )
    revisions = observations.withColumn(
        "same", attributes.eqNullSafe(F.lag(attributes).over(server_window))
    ).where("NOT same")
    return revisions.select(
        "uuid",
        F.row_number().over(server_window).alias("revision"),
        F.col("run_id").alias("from_run"),
        F.lead("run_id").over(server_window).alias("to_run"),
        "attributes.*",
    )


def sessionize_installs(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each server's installs across all snapshots, splitting at gaps longer than ``gap_minutes``.

    Installs in the same ``gap_minutes`` time bucket always share a session, so the window runs over
    buckets. The number of buckets per server is bounded, however many records share its uuid.
    """
    gap_seconds = gap_minutes * 60
    entries = explode_entries(
        filter_non_null_uuid(records).select("uuid", "extra_packages").distinct(),
        ["uuid"],
        [*BUILD, "installtime"],
    )
    epoch_seconds = F.unix_seconds(utc_time(F.col("installtime")))
    installs = materialize(
        entries.select("uuid", *BUILD, epoch_seconds.alias("second")).distinct()
    )
    bucketed_installs = installs.where("second IS NOT NULL").withColumn(
        "slot", F.floor(F.col("second") / gap_seconds)
    )

    server_window = Window.partitionBy("uuid").orderBy("slot")
    bucket_bounds = bucketed_installs.groupBy("uuid", "slot").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    gap_flags = bucket_bounds.withColumn(
        "after_pause", F.col("first") - F.lag("last").over(server_window) > gap_seconds
    )
    sessions = gap_flags.select(
        "uuid", "slot", F.count_if("after_pause").over(server_window).alias("session")
    )
    return (
        lookup(bucketed_installs, sessions, ["uuid", "slot"])
        .groupBy("uuid", "session")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("session_start"),
            F.timestamp_seconds(F.max("second")).alias("session_end"),
            F.count("*").alias("installs"),
            F.count_distinct("package").alias("packages"),
        )
        .drop("session")
    )
