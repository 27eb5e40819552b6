"""Connected components and PageRank using iterative joins. Each pass is materialized to shared storage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.scratch import materialize, materialize_with_metrics

# PageRank extrapolates after each pass, and runs only a few steps per job to keep query plans small.
_STEPS_PER_PASS = 10
_STEPS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (source, target) to the smallest node in its ``component``.

    That smallest node has no row of its own. Alternating the large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) converges in few passes
    even for long chains, and never collects a node's adjacency list in one place.
    """
    links = materialize(
        edges.where("source != target")
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("other"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links.withColumnRenamed("other", "component")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(links.selectExpr("other AS node", "node AS other"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_aggregates(
        links, ["node"], F.least("node", F.min("other")).alias("smallest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(links))
        .where("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(
        F.col("other") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("other"))
    return (
        _with_min_neighbour(links)
        .select(relinked_node.alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return node_stats.where("degree > 1 AND least < node").isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank (node, score) of ``edges`` (source, target, weight).

    Dangling nodes distribute their score uniformly, which only rescales the solution of
    ``x = 1 + damping * incoming``. That simpler system is therefore iterated and then normalized to sum to 1.
    Its steps need no global aggregate, so several can run in one job. If a step changes no ``x`` by more
    than ``tolerance``, the relative error of every ``x`` has the same bound.
    """
    with_totals = with_group_aggregates(
        edges, ["source"], F.sum("weight").alias("total")
    )
    transitions = with_totals.select(
        "source", "target", (F.col("weight") / F.col("total") * damping).alias("share")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    # A self-loop with a null share keeps each node in the result and carries its score history forward.
    links = materialize(
        transitions.unionByName(
            nodes.withColumn("target", F.col("source")), allowMissingColumns=True
        )
    )

    scores = links.where("share IS NULL").select(
        "source", F.lit(1 / (1 - damping)).alias("x")
    )
    should_extrapolate = True
    previous_delta = float("inf")
    while True:
        scores, delta, gram = _run_power_iterations(links, scores)
        if delta <= tolerance:
            return scores.select(
                "source", F.col("x") / scores.agg(F.sum("x")).scalar()
            ).toDF("node", "score")
        # Plain power iteration always converges, so fall back to it permanently if extrapolation stalls.
        should_extrapolate = should_extrapolate and delta < previous_delta / 2
        previous_delta = delta
        if should_extrapolate:
            scores = scores.withColumn("x", _extrapolate_scores(gram))


def _run_power_iterations(
    links: DataFrame, scores: DataFrame
) -> tuple[DataFrame, float, np.ndarray]:
    """Run one pass of power iteration.

    Returns each node's score ``x`` with its history (``trail``), the largest absolute delta of the last
    step, and the Gram matrix of the per-step deltas.
    """
    new_score = 1 + F.coalesce(F.sum(F.col("x") * F.col("share")), F.lit(0))
    history = F.array_append(
        F.max(F.when(F.isnull("share"), F.col("trail"))), new_score
    )
    node = F.col("target").alias("source")
    aggregates = [new_score.alias("x"), history.alias("trail")]

    scores = scores.select("source", "x", F.array("x").alias("trail"))
    for step in range(_STEPS_PER_PASS):
        if step and step % _STEPS_PER_JOB == 0:
            scores = materialize(scores)
        # Without the merge hint, Spark would broadcast all scores through the driver at every step.
        scores = (
            lookup(links, scores.hint("merge"), ["source"], "left")
            .groupBy(node)
            .agg(*aggregates)
        )

    delta_exprs = [
        f"trail[{step + 1}] - trail[{step}] AS move_{step}"
        for step in range(_STEPS_PER_PASS)
    ]
    row_idx, col_idx = np.triu_indices(_STEPS_PER_PASS)
    dot_products = ", ".join(
        f"sum(move_{i} * move_{j})" for i, j in zip(row_idx, col_idx, strict=True)
    )
    scores, metrics = materialize_with_metrics(
        scores.selectExpr("*", *delta_exprs),
        move=F.max(F.abs(f"move_{_STEPS_PER_PASS - 1}")),
        products=F.expr(f"array({dot_products})"),
    )
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = metrics["products"]
    return scores, metrics["move"] or 0.0, gram


def _extrapolate_scores(gram: np.ndarray) -> Column:
    """Return the weighted mean of a pass's iterates that minimizes the residual (reduced rank extrapolation)."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram * np.outer(scale, scale) + 1e-13 * np.eye(len(gram)), scale
        )
        * scale
    )
    terms = [
        f"{weight:.17e} * trail[{step}]"
        for step, weight in enumerate(weights / weights.sum(), start=1)
    ]
    return F.expr(" + ".join(terms))
