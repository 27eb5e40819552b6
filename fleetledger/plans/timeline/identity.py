"""Entity resolution for servers across hostname and uuid changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.servers import hostname
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.scratch import materialize


def find_identity_clusters(records: DataFrame) -> DataFrame:
    """Assign each lowercased uuid to a ``cluster`` of uuids connected by shared hostnames.

    Each uuid is linked to the minimum uuid for its hostname (the anchor) instead of pairwise, so a default
    hostname shared by much of the fleet adds only one edge per uuid.
    """
    normalized = records.select(
        F.lower("uuid").alias("uuid"), F.lower(hostname()).alias("host")
    )
    uuid_host_pairs = materialize(normalized.where("uuid != ''").distinct())
    pairs_with_host = uuid_host_pairs.where("host != ''")
    anchors = pairs_with_host.groupBy("host").agg(F.min("uuid").alias("anchor"))
    components = connected_components(
        lookup(pairs_with_host, anchors, ["host"]).selectExpr(
            "uuid AS source", "anchor AS target"
        )
    )

    # Attribute each hostname to its anchor uuid so that it is counted only once.
    host_counts = uuid_host_pairs.selectExpr("uuid", "0 AS hosts").union(
        anchors.selectExpr("anchor", "1")
    )
    members = (
        host_counts.groupBy("uuid")
        .agg(F.sum("hosts").alias("hosts"))
        .join(components.withColumnRenamed("node", "uuid"), "uuid", "left")
        .select("uuid", F.coalesce("component", "uuid").alias("cluster"), "hosts")
    )
    size_aggs = F.count("*").alias("uuids"), F.sum("hosts").alias("hostnames")
    return with_group_aggregates(members, ["cluster"], *size_aggs).drop("hosts")
