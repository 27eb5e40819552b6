"""Resample sources to target mixture weights using whole copies and Pareto order sampling.

Each source is assigned a target word count and is repeated in full as many times as fits within that target.
The remainder is a fixed-size sample with unequal probabilities (Rosen, "On sampling with probability
proportional to size", 1997): documents are ranked by random odds divided by inclusion odds and selected in
rank order. The sample size is measured in words, so a target is missed by at most half a document.

Only ids and sizes are shuffled. They are aggregated into a sampling plan with one row per source, from which
each document's copy count is computed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import WORD_PATTERN
from fleetledger.llm.frames import (
    left_join_as_struct,
    document_key,
    or_empty,
    unused_column_name,
)
from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import numbered, sort_groups
from fleetledger.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame of (source, source_size).
WeightFunction = Callable[[DataFrame], DataFrame]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = numbered(
            sources.withColumn("unnamed", F.isnull("source")),
            [],
            ["unnamed", "source"],
            "place",
        )
        return ranked_df.withColumn(
            "weight",
            F.lit(list(weights))[((F.col("place") - 1) % len(weights)).cast("int")],
        )

    return assign_weights


def weights_from_table(weights_df: DataFrame) -> WeightFunction:
    """Look up weights in a table of (source, weight). Sources missing from the table are excluded from the mix."""
    totals_df = weights_df.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: lookup(sources, totals_df, ["source"], "left")


def binary_digits(size: Column) -> Column:
    """Use the bit length of ``size`` as importance, so an article is sampled about twice as often as a fragment."""
    return F.length(F.bin(size))


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. A budget of ``volume`` times the corpus word count is split across sources by weight.

    Each source is capped at ``max_copies`` times its own word count, and the excess is redistributed among
    the others. Within a source, inclusion probabilities are proportional to ``importance``, a positive
    function of document size.
    """

    weigh: WeightFunction
    volume: float = 1.5
    max_copies: int = 2
    importance: Callable[[Column], Column] = binary_digits
    seed: int = 0


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies`` for each row.

    A null source is treated as its own group. Null and empty texts have size 0 and are never selected. The random
    draw depends only on id, text and seed, so results are deterministic regardless of partitioning, and duplicate
    rows are sampled together as one document of their combined size. Empty input produces empty output.
    """
    attrs_df = materialize(
        documents.select(_sampling_attributes(config).alias("lot"), "doc_id").select(
            "lot.*", "doc_id"
        )
    )
    joined_df = left_join_as_struct(
        attrs_df, F.col("source"), _build_sampling_plan(attrs_df, config), "plan"
    )
    copies = _copy_count(F.struct(*attrs_df.columns), F.col("plan"), config).alias(
        "copies"
    )
    return joined_df.select(
        "doc_id", "source", "size", "plan.source_size", "plan.target", copies
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, output_col: str = "copy"
) -> DataFrame:
    """Repeat each row by its :func:`allocate_copies` count, numbering the copies from 1 in ``output_col``."""
    plan_col = unused_column_name(documents, f"{output_col}_plan")
    attrs_df = materialize(
        documents.select(_sampling_attributes(config).alias("lot")).select("lot.*")
    )
    joined_df = left_join_as_struct(
        documents, F.col("source"), _build_sampling_plan(attrs_df, config), plan_col
    )
    copy_numbers = F.slice(
        F.sequence(F.lit(1), F.lit(config.max_copies)),
        1,
        _copy_count(_sampling_attributes(config), F.col(plan_col), config),
    )
    return joined_df.withColumn(output_col, F.explode(copy_numbers)).drop(plan_col)


def _sampling_attributes(config: MixConfig) -> Column:
    """Return a struct of the document attributes needed for sampling: source, size and random odds."""
    size = F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    random_draw = (
        F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(config.seed)), 12) + 0.5
    )
    return F.struct(
        "source", size.alias("size"), (2.0**52 / random_draw - 1).alias("odds")
    )


def _sampling_rank(attrs: Column, scale: Column, config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if nothing is sampled."""
    probability = F.least(scale * config.importance(attrs["size"]), F.lit(1.0))
    return F.try_divide(attrs["odds"] * (1 - probability), probability)


def _copy_count(attrs: Column, plan: Column, config: MixConfig) -> Column:
    is_sampled = F.coalesce(
        _sampling_rank(attrs, plan["scale"], config) <= plan["last_rank"], F.lit(False)
    )
    return (
        (plan["whole_copies"] + is_sampled.cast("int"))
        * F.least(attrs["size"], F.lit(1))
    ).cast("int")


def _build_sampling_plan(attrs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, ``whole_copies``, probability ``scale`` and rank cutoff (``last_rank``)."""
    strata = attrs_df.groupBy(
        "source", config.importance(F.col("size")).alias("importance")
    ).agg(F.sum("size").alias("cap"))
    strata, metrics = materialize_with_metrics(strata, words=F.sum("cap"))
    sources = materialize(
        strata.groupBy("source").agg(F.sum("cap").alias("source_size"))
    )
    targets = materialize(
        _compute_source_targets(
            sources, (metrics["words"] or 0) * config.volume, config
        )
    )

    # Scale probabilities, capped at 1, so that the expected word count equals the remainder (``rest``).
    budgets_df = lookup(
        strata, targets.selectExpr("source", "rest AS amount"), ["source"], "left"
    )
    scales = _compute_water_fill_level(
        budgets_df.withColumn("weight", F.col("importance") * F.col("cap")), ["source"]
    )
    plans = materialize(
        lookup(targets, scales, ["source"], "left").withColumn(
            "scale", F.zeroifnull("level")
        )
    )

    rank = _sampling_rank(F.struct(*attrs_df.columns), F.col("scale"), config).alias(
        "rank"
    )
    eligible_df = lookup(attrs_df, plans.where("rest > 0"), ["source"])
    ranked_df = eligible_df.groupBy("source", "rest", rank).agg(
        F.sum("size").alias("size")
    )
    cumulative_df = (
        sort_groups(ranked_df, ["source"], ["rank"])
        .with_running_total("through", F.col("size"))
        .rows()
    )
    cutoffs_df = (
        cumulative_df.where("through - size / 2 <= rest")
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    columns = ["source", "source_size", "target", "whole_copies", "scale", "last_rank"]
    return materialize(lookup(plans, cutoffs_df, ["source"], "left").select(*columns))


def _compute_source_targets(
    sources: DataFrame, word_budget: float, config: MixConfig
) -> DataFrame:
    weight = F.greatest("weight", F.lit(0)).alias("weight")
    cap = (F.col("source_size") * config.max_copies).alias("cap")
    weighted_df = materialize(
        config.weigh(sources).select(
            "source", "source_size", weight, cap, F.lit(word_budget).alias("amount")
        )
    )
    level = _compute_water_fill_level(weighted_df, []).first()["level"] or 0.0
    return (
        weighted_df.withColumn(
            "target", F.least(F.col("weight") * level, F.col("cap")).cast("double")
        )
        .withColumn(
            "whole_copies", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn(
            "rest", F.col("target") - F.col("whole_copies") * F.col("source_size")
        )
    )


def _compute_water_fill_level(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each group's ``level`` at which ``min(level * weight, cap)`` sums to ``amount``, or all rows are capped.

    Rows reach their caps in order of ``cap / weight``. Each row gives a candidate level by assuming that only the
    preceding rows are capped. A wrong assumption underestimates the level, so the maximum candidate is correct.
    """
    grouped = df.where("weight > 0").groupBy(
        *group_cols, "amount", (F.col("cap") / F.col("weight")).alias("full_at")
    )
    totals_df = (
        sort_groups(
            grouped.agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight")),
            group_cols,
            ["full_at"],
        )
        .with_running_total("caps", F.col("cap"))
        .with_running_total("weights", F.col("weight"), total="all_weights")
        .rows()
    )
    return totals_df.groupBy(*group_cols).agg(
        F.expr("max((amount - caps + cap) / (all_weights - weights + weight)) AS level")
    )
