"""k-means clustering of item sets, treating each set as a sparse binary vector.

A centroid is represented by the number of sets in its cluster that contain each item. These counts stay in a
DataFrame, so no feature hashing is needed and the vocabulary does not have to fit on one machine. All sums
are over integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize, materialize_with_metrics

# Number of sets sampled per cluster as candidates for the initial centroids.
_SEED_CANDIDATES_PER_CLUSTER = 20


def cluster_sets(
    sets: DataFrame, num_clusters: int, tolerance: float = 1e-3
) -> DataFrame:
    """Cluster ``sets`` (id, items, weight), which must be distinct, non-empty and materialized.

    Adds the zero-based ``cluster``, its total weight (``cluster_size``) and the ``squared_distance`` to its centroid.
    Lloyd's algorithm runs until the relative decrease in the sum of those distances is at most ``tolerance``.
    """
    total_squared_norm = (
        sets.agg(F.sum(F.col("weight") * F.size("items"))).first()[0] or 0
    )
    seed_ids = F.lit(_select_initial_centroids(sets, num_clusters)).cast(
        f"array<{dict(sets.dtypes)['id']}>"
    )
    assigned = sets.withColumn(
        "cluster", (F.array_position(seed_ids, F.col("id")) - 1).cast("int")
    ).where("cluster >= 0")
    item_counts, sizes, sq_norms = _compute_centroids(assigned, num_clusters)
    cost = float("inf")
    while True:
        distances = _with_centroid_distances(sets, item_counts, sizes, sq_norms)
        nearest = F.array_position("distances", F.array_min("distances")) - 1
        assigned = materialize(
            distances.select(*sets.columns, nearest.cast("int").alias("cluster"))
        )
        item_counts, sizes, sq_norms = _compute_centroids(assigned, num_clusters)
        prev_cost = cost
        cost = total_squared_norm - sum(
            sq_norm / size
            for size, sq_norm in zip(sizes, sq_norms, strict=True)
            if size
        )
        if prev_cost - cost <= tolerance * abs(cost):
            break
    cluster_arrays = {
        "cluster_size": F.lit(sizes).cast("array<long>"),
        "squared_distance": F.col("distances"),
    }
    with_distances = _with_centroid_distances(assigned, item_counts, sizes, sq_norms)
    return with_distances.withColumns(
        {name: values[F.col("cluster")] for name, values in cluster_arrays.items()}
    ).drop("distances")


def _select_initial_centroids(sets: DataFrame, num_clusters: int) -> list:
    """Return the ids of the initial centroids, chosen greedily from a weighted sample to minimize its cost."""
    sample_key = -F.log(
        (F.shiftrightunsigned(F.xxhash64("items"), 12) + 1) / 2.0**52
    ) / F.col("weight")
    candidates = sets.orderBy(sample_key, "id").take(
        _SEED_CANDIDATES_PER_CLUSTER * num_clusters
    )
    item_sets = [frozenset(row["items"]) for row in candidates]
    pairwise_costs = np.array([[len(a ^ b) for b in item_sets] for a in item_sets]) * [
        row.weight for row in candidates
    ]
    seed_ids = []
    min_costs = np.full(len(candidates), np.inf)
    while len(seed_ids) < min(num_clusters, len(candidates)):
        best_idx = np.minimum(pairwise_costs, min_costs).sum(axis=1).argmin()
        seed_ids.append(candidates[best_idx].id)
        min_costs = np.minimum(pairwise_costs[best_idx], min_costs)
    return seed_ids


def _compute_centroids(
    assigned: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int], list[float]]:
    """Return each item's count per cluster (``holders``), the cluster sizes and each cluster's sum of squared counts."""

    def per_cluster_array(sql_template: str) -> str:
        return f"array({', '.join(sql_template.format(cluster) for cluster in range(num_clusters))})"

    # Append a null sentinel item to every set, so that its counts are the cluster sizes.
    exploded = assigned.select(
        "cluster", "weight", F.explode(F.array_append("items", None)).alias("item")
    )
    item_counts, metrics = materialize_with_metrics(
        exploded.groupBy("item").agg(
            F.expr(per_cluster_array("sum(IF(cluster = {}, weight, 0))")).alias(
                "holders"
            )
        ),
        sizes=F.expr(
            per_cluster_array("zeroifnull(sum(IF(item IS NULL, holders[{}], 0)))")
        ),
        squares=F.expr(
            per_cluster_array(
                "zeroifnull(sum(IF(item IS NULL, 0, holders[{0}] * 1BD * holders[{0}])))"
            )
        ),
    )
    return item_counts, metrics["sizes"], list(map(float, metrics["squares"]))


def _with_centroid_distances(
    sets: DataFrame, item_counts: DataFrame, sizes: list[int], sq_norms: list[float]
) -> DataFrame:
    """Add each set's squared ``distances`` to all centroids, with null for empty clusters."""
    distance_exprs = [
        (
            f"greatest(count(*) - 2 * sum(zeroifnull(holders[{cluster}])) / {size} + {sq_norm / size**2:.17e}, 0D)"
            if size
            else "double(NULL)"
        )
        for cluster, (size, sq_norm) in enumerate(zip(sizes, sq_norms, strict=True))
    ]
    set_items = lookup(
        sets.select("id", F.explode("items").alias("item")),
        item_counts,
        ["item"],
        "left",
    )
    return sets.join(
        set_items.groupBy("id").agg(
            F.expr(f"array({', '.join(distance_exprs)}) AS distances")
        ),
        "id",
    )
