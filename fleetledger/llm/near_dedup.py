"""Cluster near-duplicate documents using BagMinHash LSH banding and exact verification.

Two texts are linked if the weighted Jaccard similarity of their shingle multisets reaches a threshold,
and a duplicate class is a connected component of those links. Buckets are neither capped nor expanded
into all of their pairs:

1. Exact duplicates are collapsed into one *node*.
2. Each member of an LSH bucket is compared only with the bucket's most central member. This resolves
   a group of near duplicates of any size with about one comparison per member.
3. A bucket that still contains several classes, e.g. because of shared boilerplate, falls back to an
   exact similarity join. Its members are paired only if they share one of their rarest shingles and have enough
   shingles left to reach the threshold (prefix filtering, after Xiao et al., "Efficient Similarity Joins
   for Near Duplicate Detection", 2008).
4. Pages generated from one template have no rare shingles. Nodes that share a frequent shingle are therefore paired
   in random blocks of increasing size. By the time the blocks are large, most nodes are in one class and can be skipped.

In every step, parity sketches prune nearly all pairs below the threshold before their texts are joined in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.bag_minhash import (
    ShingleBags,
    compute_band_hashes,
    least_difference,
    weighted_jaccard,
)
from fleetledger.llm.batches import apply_text_kernel
from fleetledger.llm.frames import (
    left_join_as_struct,
    or_empty,
    releasing_shuffles,
    unused_column_name,
)
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Initial block size in nodes per shingle, its growth factor per iteration, and the target nodes per salted join key.
_FIRST_BLOCK, _BLOCK_GROWTH, _TILE = 64, 32, 1024

_HOLDING = ("node", "size", "shingle", "remaining")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no bucket with probability ``(1 - threshold ** band_width) ** bands``:
    one in twenty million for the defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4


def with_duplicate_class(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    name: str = "duplicates",
) -> DataFrame:
    """Add a struct with ``class_id`` (the smallest ``doc_id`` in the row's class) and ``class_size`` (its row count).

    Texts shorter than one shingle match only texts with the same words. Null, empty and blank texts
    form one class. Classes are assigned by text, so duplicate rows share a class and rows with a null
    id also get one. ``class_id`` is null if no member has an id.
    """
    return left_join_as_struct(
        documents,
        _text_digest(),
        _find_duplicate_classes(documents, similarity).drop("stays"),
        name,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class of :func:`with_duplicate_class`, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by content.
    """
    digest_col = unused_column_name(documents, "digest")
    rank_col = unused_column_name(documents, "rank")
    digests_to_drop = (
        _find_duplicate_classes(documents, similarity)
        .where("NOT stays")
        .select(F.col("digest").alias(digest_col))
    )
    tie_breaker = F.struct("*").dropFields("text").cast("string")
    keyed = documents.withColumns({digest_col: _text_digest(), rank_col: tie_breaker})
    deduplicated = top_n_per_key(
        keyed, [digest_col], [F.asc_nulls_last("doc_id"), rank_col], 1, rank_col
    )
    return deduplicated.join(digests_to_drop, digest_col, "left_anti").drop(
        digest_col, rank_col
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(or_empty("text"), 256))


def _find_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``class_size`` per distinct text. ``stays`` flags each class's representative."""
    with releasing_shuffles(documents.sparkSession):
        nodes = materialize(_build_nodes(documents, similarity))
        candidates = materialize(_find_candidate_nodes(nodes))
        texts = materialize(
            _get_node_texts(
                documents, nodes.join(candidates, "node", "left_semi"), similarity
            )
        )
        members = candidates.select(
            "node", "size", "centrality", F.explode("buckets").alias("bucket")
        )
        centre_pairs = _filter_pairs_by_sketch(
            _pair_with_bucket_centres(members, similarity), texts, similarity
        )
        components = connected_components(_links(centre_pairs, texts, similarity))

        unresolved = materialize(
            _find_unresolved_nodes(_with_component_labels(members, components)).join(
                texts, "node"
            )
        )
        components = _merge_linked_components(unresolved, components, similarity)

        labelled = materialize(
            _with_component_labels(nodes.drop("buckets"), components)
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        with_class_stats = with_group_aggregates(
            labelled, ["label"], representative, F.sum("copies").alias("class_size")
        )
        columns = [
            "digest",
            "first.doc_id AS class_id",
            "class_size",
            "digest = first.digest AS stays",
        ]
        return materialize(with_class_stats.selectExpr(*columns))


def _build_nodes(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. The ``node`` ids are non-deterministic until the result is materialized."""

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        bags = ShingleBags.of(texts, similarity.shingle_words)
        hashes = (
            compute_band_hashes(bags, similarity.bands, similarity.band_width)
            .ravel()
            .view(np.int64)
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, similarity.bands), hashes
        )
        return pa.StructArray.from_arrays([bags.sizes, buckets], ["size", "buckets"])

    sketches = apply_text_kernel(
        compute_sketches, "size long, buckets array<long>", F.col("text")
    )
    return (
        documents.select(
            "doc_id", _text_digest().alias("digest"), sketches.alias("sketch")
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "doc_id",
            "copies",
            "sketch.*",
        )
    )


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets`` with other nodes. ``centrality`` is the total size of those buckets."""
    bucket_entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = bucket_entries.groupBy("bucket").count().where("count > 1")
    return (
        lookup(bucket_entries, shared_buckets, ["bucket"])
        .groupBy("node", "size")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    )


def _get_node_texts(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    deduplicated = top_n_per_key(
        documents.select(_text_digest().alias("digest"), "doc_id", "text"),
        ["digest"],
        ["doc_id"],
        1,
    )
    parity = apply_text_kernel(
        lambda batch: ShingleBags.of(batch, similarity.shingle_words).parities(),
        "binary",
        F.col("text"),
    )
    return deduplicated.join(nodes, "digest").select(
        "node", "size", "text", parity.alias("parity")
    )


def _pair_with_bucket_centres(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    centre = F.min(F.struct(-F.col("centrality"), "size", "node")).alias("centre")
    size_ratio = F.least("size", "centre.size") / F.greatest("size", "centre.size")
    return (
        with_group_aggregates(members, ["bucket"], centre)
        .where(
            (F.col("node") != F.col("centre.node"))
            & (size_ratio >= similarity.threshold)
        )
        .selectExpr("node AS source", "centre.node AS target")
        .distinct()
    )


def _links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` (source, target) whose exact weighted Jaccard similarity reaches the threshold."""

    def compute_jaccard(*batches: pa.Array) -> pa.Array:
        return pa.array(
            weighted_jaccard(
                *(ShingleBags.of(batch, similarity.shingle_words) for batch in batches)
            )
        )

    for endpoint in ("source", "target"):
        pairs = lookup(
            pairs,
            texts.selectExpr(f"node AS {endpoint}", f"text AS {endpoint}_text"),
            [endpoint],
            "left",
        )
    jaccard = apply_text_kernel(
        compute_jaccard, "double", F.col("source_text"), F.col("target_text")
    )
    return pairs.where(jaccard >= similarity.threshold).select("source", "target")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the node's connected component id, or its own id if it has no links."""
    joined = lookup(rows, components, ["node"], "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that still contain an uncompared pair from different classes."""
    is_mixed = (F.min("label") < F.max("label")) & (F.count("*") > 2)
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed.alias("mixed")).where("mixed")
    )
    return (
        lookup(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "label")
        .distinct()
    )


def _merge_linked_components(
    texts: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge ``components`` along every link among ``texts``. A shingle is dropped once its nodes were paired in one block."""
    prefix_shingles = materialize(_select_prefix_shingles(texts, similarity))
    block = _FIRST_BLOCK
    while True:
        holders, metrics = materialize_with_metrics(
            _find_cross_class_shingles(prefix_shingles, similarity),
            crowd=F.max("crowd"),
        )
        if metrics["crowd"]:
            candidates = _generate_block_pairs(holders, block, similarity)
            pairs, n_pairs = materialize_and_count(
                _filter_pairs_by_sketch(candidates, texts, similarity)
            )
            if n_pairs:
                components = connected_components(
                    _links(pairs, texts, similarity).union(components)
                )
        if (metrics["crowd"] or 0) <= block:
            return components
        prefix_shingles = materialize(
            _with_component_labels(
                holders.where(F.col("crowd") > block).select(*_HOLDING), components
            )
        )
        block *= _BLOCK_GROWTH


def _can_reach_threshold(
    overlap: Column, other_size_col: str, similarity: SimilarityConfig
) -> Column:
    return (
        overlap / (F.col("size") + F.col(other_size_col) - overlap)
        >= similarity.threshold
    )


def _find_cross_class_shingles(
    prefix_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows whose shingle spans several classes, with its node count (``crowd``) and ``largest`` class.

    Texts with too much unique content to reach the threshold are pruned here, before any pairs are generated.
    """
    per_class = prefix_shingles.groupBy("shingle", "label").agg(
        F.count("*").alias("holders"), F.min("size").alias("size")
    )
    per_shingle = per_class.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.sum("holders").alias("crowd"),
        F.max(F.struct("holders", "label"))["label"].alias("largest"),
        F.min("size").alias("least_size"),
    )
    cross_class = lookup(prefix_shingles, per_shingle.where("classes > 1"), ["shingle"])
    return cross_class.where(
        _can_reach_threshold(F.col("remaining"), "least_size", similarity)
    )


def _generate_block_pairs(
    holders: DataFrame, block: int, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-class candidate pairs, including every such pair within a block that reaches the threshold.

    The probe side of the join excludes each shingle's largest class, so a large class is never joined with itself.
    """
    n_tiles = F.ceil(F.least("crowd", F.lit(block)) / _TILE)
    with_blocks = holders.withColumn(
        "block", F.pmod(F.xxhash64("node", "shingle"), F.ceil(F.col("crowd") / block))
    )
    probes = with_blocks.where("label != largest").select(
        "shingle",
        "block",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.struct(*_HOLDING, "label").alias("seeker"),
    )
    return (
        with_blocks.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
        .join(probes, ["shingle", "block", "tile"])
        .where("label = largest OR label < seeker.label")
        .where(
            _can_reach_threshold(
                F.least("remaining", "seeker.remaining"), "seeker.size", similarity
            )
        )
        .selectExpr(
            "least(node, seeker.node) AS source",
            "greatest(node, seeker.node) AS target",
        )
        .distinct()
    )


def _filter_pairs_by_sketch(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop the ``pairs`` whose parity sketches prove they are below the threshold. There are no false negatives."""

    def compute_min_difference(*batches: pa.Array) -> pa.Array:
        return pa.array(
            map(
                least_difference,
                *(batch.to_numpy(zero_copy_only=False) for batch in batches),
            ),
            pa.int64(),
        )

    parities = texts.select("node", "size", "parity")
    pairs = lookup(pairs, parities.toDF("source", "size", "parity"), ["source"], "left")
    pairs = lookup(
        pairs, parities.toDF("target", "other_size", "other_parity"), ["target"], "left"
    )
    min_difference = apply_text_kernel(
        compute_min_difference, "long", F.col("parity"), F.col("other_parity")
    )
    max_overlap = (F.col("size") + F.col("other_size") - min_difference) / 2
    return pairs.where(
        _can_reach_threshold(max_overlap, "other_size", similarity)
    ).select("source", "target")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix-filter shingles: those that could be the rarest one it shares with a near duplicate.

    With shingles sorted rarest first, ``remaining`` counts those from the current one on, an upper bound on the overlap.
    Shingles that occur in exactly the same nodes, such as those of one passage, share an id and only the first is emitted.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        bags = ShingleBags.of(batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(bags.bounds, bags.occurrences().view(np.int64))

    node_cols = ["node", "label", "size"]
    postings = texts.select(
        *node_cols,
        F.explode_outer(
            apply_text_kernel(hash_shingles, "array<long>", F.col("text"))
        ).alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("name")
    )
    shared_postings = lookup(postings, shingle_stats.where("count > 1"), ["shingle"])
    per_node = shared_postings.groupBy(*node_cols).agg(
        F.sort_array(F.collect_list(F.struct("count", "name")))["name"].alias("names")
    )
    first_occurrences = F.transform(
        "names", lambda name, i: F.when(~name.eqNullSafe(F.get("names", i - 1)), name)
    )
    return (
        per_node.select(
            *node_cols,
            F.size("names").alias("n_shared"),
            first_occurrences.alias("firsts"),
        )
        .select(
            *node_cols,
            "n_shared",
            F.posexplode_outer("firsts").alias("place", "shingle"),
        )
        .selectExpr(*node_cols, "shingle", "n_shared - place AS remaining")
        .where(
            F.isnotnull("shingle")
            & (F.col("remaining") / F.col("size") >= similarity.threshold)
        )
    )
