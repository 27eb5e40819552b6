"""Reconciliation of the stored inventory against a fleet snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import latest_per_key
from fleetledger.plans.relational.model import Inventory, denormalize_links
from fleetledger.plans.sightings import explode_entries, filter_non_null_uuid
from fleetledger.schemas import BUILD


def reconcile_inventory(inventory: Inventory, snapshot: DataFrame) -> DataFrame:
    """Return one row per server in either source, with its presence, owner change flag and build match counts."""
    reported = latest_per_key(
        filter_non_null_uuid(snapshot).withColumn("server_id", F.lower("uuid")),
        ["server_id"],
        ["record_id"],
    )
    stored_builds = lookup(
        denormalize_links(inventory), inventory.servers, ["server_id"], "left_semi"
    )
    all_builds = stored_builds.select(
        "server_id", *BUILD, F.lit(True).alias("stored")
    ).union(
        explode_entries(reported, ["server_id"]).select(
            "server_id", *BUILD, F.lit(False)
        )
    )
    build_presence = all_builds.groupBy("server_id", *BUILD).agg(
        F.bool_or("stored").alias("stored"),
        F.bool_or(~F.col("stored")).alias("reported"),
    )
    build_counts = build_presence.groupBy("server_id").agg(
        F.count_if(F.col("stored") & F.col("reported")).alias("builds_same"),
        F.count_if(~F.col("reported")).alias("builds_stored_only"),
        F.count_if(~F.col("stored")).alias("builds_reported_only"),
    )

    reported_owners = reported.select(
        "server_id", "record_id", F.col("owner").alias("reported_owner")
    )
    servers = inventory.servers.join(reported_owners, "server_id", "full")
    is_stored = F.col("inventory_status").isNotNull()
    is_reported = F.col("record_id").isNotNull()
    return servers.join(build_counts, "server_id", "left").select(
        "server_id",
        F.when(~is_reported, "stored_only")
        .when(~is_stored, "reported_only")
        .otherwise("both")
        .alias("presence"),
        "inventory_status",
        F.when(
            is_stored & is_reported, ~F.col("owner").eqNullSafe(F.col("reported_owner"))
        ).alias("owner_changed"),
        *(
            F.coalesce(count_col, F.lit(0)).alias(count_col)
            for count_col in build_counts.columns[1:]
        ),
    )
