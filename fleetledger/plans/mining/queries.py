"""Entry points for the fleet-mining jobs, which read a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans.mining import anomalies, bundles, roles
from fleetledger.plans.runs import latest_start_time_column
from fleetledger.plans.sightings import get_current_fleet
from fleetledger.scratch import materialize
from fleetledger.sources.tables import Tables

log = logging.getLogger(__name__)


def package_cooccurrence(
    spark: SparkSession, data_dir: str, min_servers: int = 5
) -> DataFrame:
    """Return pairs of packages that are frequently installed together, with their lift."""
    return bundles.find_frequent_pairs(
        _load_current_fleet(spark, data_dir), min_servers
    )


def package_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent sets of two to four packages as candidates for standard images."""
    return bundles.find_frequent_itemsets(_load_current_fleet(spark, data_dir))


def server_nearest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a peer with similar packages for each server, as a candidate for testing or consolidation."""
    return roles.find_nearest_peers(_load_current_fleet(spark, data_dir))


def server_role_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 24
) -> DataFrame:
    """Infer server roles by clustering the fleet on package names."""
    return roles.cluster_server_roles(_load_current_fleet(spark, data_dir), clusters)


def server_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a group for every server and log the held-out accuracy."""
    predictions = materialize(
        roles.predict_groups(_load_current_fleet(spark, data_dir))
    )
    log.info(
        "held-out accuracy of the group model: %s",
        roles.compute_group_accuracy(predictions),
    )
    return predictions


def server_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each server's packages, versions and patch cadence are within its group."""
    return anomalies.compute_anomaly_scores(
        _load_current_fleet(spark, data_dir),
        latest_start_time_column(Tables(spark, data_dir).runs),
    )


def _load_current_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_fleet(Tables(spark, data_dir).records)
