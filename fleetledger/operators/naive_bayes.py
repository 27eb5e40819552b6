"""Naive Bayes classification of item sets with leave-one-out prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize

# Log-probabilities are summed as fixed-point integers, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1e9


def predict_leave_one_out(sets: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Predict a label for each of ``sets`` (id, label, items), training on the rows that have a ``label``.

    Returns (id, predicted, confidence), omitting rows with no other training example to learn from.
    The multinomial model consists only of counts, so holding out an example is a subtraction and one
    pass is equivalent to leave-one-out cross-validation. The counts stay in a DataFrame, so the
    vocabulary does not have to fit on one machine. The model has one row per item with its counts
    for all labels, and sets with identical items and label are scored only once.
    """
    unique_sets = materialize(
        sets.groupBy("items", "label").agg(
            F.min("id").alias("kind"), F.count("*").alias("copies")
        )
    )
    exploded = unique_sets.select(
        "kind", "label", "copies", F.explode("items").alias("item")
    )
    item_counts = materialize(
        exploded.groupBy("item", "label").agg(F.sum("copies").alias("holders"))
    )
    label_totals = (
        unique_sets.where("label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.sum("copies").alias("examples"),
            F.sum(F.col("copies") * F.size("items")).alias("items"),
        )
    )
    candidates = materialize(
        label_totals.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("candidates")
        )
    ).scalar()
    vocab_size = max(item_counts.agg(F.count_distinct("item")).first()[0], 1)

    def held_out_count(candidate: Column) -> Column:
        return candidate["label"].eqNullSafe(F.col("label")).cast("int")

    def base_score(candidate: Column) -> Column:
        size = F.size("items")
        n_examples = candidate["examples"] - held_out_count(candidate)
        n_items = candidate["items"] - held_out_count(candidate) * size
        return _to_fixed_point(
            F.log(n_examples) - size * F.log(n_items + vocab_size * smoothing)
        )

    def add_item_evidence(scores: Column, label_counts: Column) -> Column:
        evidence = F.zip_with(
            "candidates",
            label_counts,
            lambda candidate, n: F.log1p((n - held_out_count(candidate)) / smoothing),
        )
        return F.zip_with(
            scores, evidence, lambda score, term: score + _to_fixed_point(term)
        )

    counts_by_label = F.map_from_entries(F.collect_list(F.struct("label", "holders")))
    sparse_counts = (
        item_counts.where("label IS NOT NULL")
        .groupBy("item")
        .agg(counts_by_label.alias("by_label"))
    )
    model = sparse_counts.withColumn("candidates", candidates).selectExpr(
        "item",
        "transform(candidates, one -> zeroifnull(try_element_at(by_label, one.label))) AS holders",
    )
    counts_per_set = (
        lookup(exploded, model, ["item"], "left")
        .groupBy("kind")
        .agg(F.collect_list("holders").alias("holders"))
    )
    scores = F.aggregate(
        F.coalesce("holders", F.array()),
        F.transform("candidates", base_score),
        add_item_evidence,
    )
    scored = (
        unique_sets.join(counts_per_set, "kind", "left")
        .withColumn("candidates", candidates)
        .withColumn("scores", scores)
    )
    return lookup(sets, _select_most_likely_label(scored), ["items", "label"]).select(
        "id", "predicted", "confidence"
    )


def _to_fixed_point(log_probability: Column) -> Column:
    return (log_probability * _FIXED_POINT_SCALE).cast("long")


def _select_most_likely_label(scored: DataFrame) -> DataFrame:
    """Select the highest-scoring label, taking the first on ties. Labels with no other example have a null score."""
    normalizer = f"aggregate(scores, 0D, (total, score) -> total + zeroifnull(exp((score - best) / {_FIXED_POINT_SCALE}D)))"
    with_best_score = scored.withColumn(
        "best", evaluate_once(F.array_max("scores"))
    ).where("best IS NOT NULL")
    predicted = "candidates[int(array_position(scores, best)) - 1].label"
    return with_best_score.selectExpr(
        "items", "label", f"{predicted} AS predicted", f"1 / {normalizer} AS confidence"
    )
