"""Server role inference, using package names as the only features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.k_means import cluster_sets
from fleetledger.operators.naive_bayes import predict_leave_one_out
from fleetledger.operators.similarity import find_nearest_sets
from fleetledger.plans.sightings import get_package_name_sets
from fleetledger.scratch import materialize


def find_nearest_peers(
    fleet: DataFrame, min_similarity: float = 0.7, tolerance: float = 0.1
) -> DataFrame:
    """Find each server's approximate nearest neighbour by package set.

    The peer's similarity is at least ``min_similarity`` and within ``tolerance`` of the best match.
    A server whose best match is below ``min_similarity + tolerance`` may be omitted.
    """
    package_sets = materialize(get_package_name_sets(fleet).toDF("id", "items")).where(
        "size(items) > 0"
    )
    return find_nearest_sets(package_sets, min_similarity, tolerance).toDF(
        "uuid", "peer_uuid", "similarity"
    )


def cluster_server_roles(fleet: DataFrame, num_clusters: int = 24) -> DataFrame:
    """Run k-means on servers with at least one package, returning each one's cluster and distance to the centroid.

    Identical package sets are deduplicated before clustering and weighted by their server count.
    """
    servers = materialize(get_package_name_sets(fleet).toDF("uuid", "items")).where(
        "size(items) > 0"
    )
    weighted_sets = materialize(
        servers.groupBy("items").agg(
            F.min("uuid").alias("id"), F.count("*").alias("weight")
        )
    )
    return lookup(servers, cluster_sets(weighted_sets, num_clusters), ["items"]).drop(
        *weighted_sets.columns
    )


def predict_groups(fleet: DataFrame) -> DataFrame:
    """Return a leave-one-out ``predicted_group`` for each server, holding out its own ``server_group`` label."""
    servers = materialize(get_package_name_sets(fleet, "server_group"))
    predictions = predict_leave_one_out(servers.toDF("id", "label", "items"))
    return servers.drop("names").join(
        predictions.toDF("uuid", "predicted_group", "confidence"), "uuid", "left"
    )


def compute_group_accuracy(predictions: DataFrame) -> float | None:
    """Return the held-out prediction accuracy over servers with a non-null ``server_group``."""
    is_correct = F.col("predicted_group").eqNullSafe(F.col("server_group")).cast("int")
    return (
        predictions.where("server_group IS NOT NULL").agg(F.avg(is_correct)).first()[0]
    )
