"""Find each set's nearest neighbor by Jaccard similarity.

1. Identical sets are deduplicated, so any number of copies costs one row.
2. Distinct sets share an LSH bucket if a band of their MinHash signatures matches, or if they differ by at
   most one item each. Comparing each set with its buckets' representatives gives an initial match, with a
   bounded number of comparisons regardless of bucket size.
3. An exact search finds every peer that improves on the initial match, using prefix and position filtering
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A better initial match
   prunes more candidates. Among sets whose rarest items are common, the join still produces nearly all
   pairs, but only compares a few words of their bit sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.scratch import materialize, materialize_with_metrics

# One entry per band: the number of lowest item hashes that must match. Sets with similarity 0.8 miss every
# band with probability below 1 in 10,000. Deeper bands separate the closest matches in dense clusters.
BAND_DEPTHS = (3, 5, 7, 10) * 8

# Each item flips one bit of its set's sketch. The number of 64-bit words scales with set size to avoid
# saturation, and is capped so that Spark can still generate code for the join.
_ITEMS_PER_WORD = 32
_FEWEST_WORDS = 2
_MOST_WORDS = 40


def find_nearest_sets(
    sets: DataFrame, threshold: float = 0.7, slack: float = 0.0
) -> DataFrame:
    """Find the nearest neighbor of each row in ``sets`` (id, items). Items must be sorted, distinct and non-empty.

    Returns at most one row (id, peer, similarity) per set, with an exact similarity of at least ``threshold``.
    Every set with a peer at ``threshold + slack`` or above gets a match within ``slack`` of its best. Zero
    slack is equivalent to an all-pairs comparison, while positive slack greatly reduces the search space.
    """
    size = F.size("items").cast("double")
    distinct, metrics = materialize_with_metrics(
        sets.groupBy("items").agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        ),
        typical=F.sum(size * size) / F.sum(size),
    )
    words = min(
        max(math.ceil((metrics["typical"] or 0) / _ITEMS_PER_WORD), _FEWEST_WORDS),
        _MOST_WORDS,
    )
    duplicates = lookup(
        sets,
        distinct.where("copies > 1").withColumnRenamed("id", "first_id"),
        ["items"],
    )
    duplicate_matches = duplicates.selectExpr(
        "id", "IF(id = first_id, last_id, first_id) AS peer", "1D AS similarity"
    )
    lsh_matches = materialize(
        _select_best_matches(
            _measured(generate_bucket_candidates(distinct), distinct), threshold
        )
    )
    prefix_matches = _measured(
        _generate_prefix_candidates(
            distinct, lsh_matches, threshold + slack, slack, words
        ),
        distinct,
    )
    return duplicate_matches.union(
        _select_best_matches(lsh_matches.union(prefix_matches), threshold)
    )


def generate_bucket_candidates(distinct: DataFrame) -> DataFrame:
    """Return pairs (id, peer): each member with its bucket's representative, and the latter with the runner-up."""
    hashed = distinct.withColumn(
        "hashes", evaluate_once(F.expr("transform(items, item -> xxhash64(item))"))
    )
    # A set's hash is the XOR of its item hashes, so each leave-one-out hash takes a single operation.
    hashed = hashed.withColumn(
        "whole", evaluate_once(F.expr("aggregate(hashes, 0L, (a, b) -> a ^ b)"))
    )
    min_hashes_sql = (
        "slice(sort_array(transform(hashes, item -> xxhash64(item, band))), 1, depth)"
    )
    bands_sql = (
        f"transform(array{BAND_DEPTHS}, (depth, band) -> xxhash64({min_hashes_sql}))"
    )
    bucket_sql = f"explode(concat(array(whole), transform(hashes, item -> whole ^ item), {bands_sql})) AS bucket"
    members = materialize(
        hashed.selectExpr("id", "size(items) AS size", "copies", bucket_sql)
    )

    representative_id = F.min(F.struct(-F.col("copies"), "size", "id"))["id"]
    representatives = members.groupBy("bucket").agg(
        representative_id.alias("peer"), F.count("*").alias("members")
    )
    pairs = lookup(members, representatives.where("members > 1"), ["bucket"]).where(
        "id != peer"
    )
    runners_up = pairs.groupBy("bucket", "peer").agg(representative_id.alias("id"))
    return (
        pairs.where("copies = 1")
        .select("id", "peer")
        .union(runners_up.select("peer", "id"))
        .distinct()
    )


def _generate_prefix_candidates(
    distinct: DataFrame, matches: DataFrame, threshold: float, slack: float, words: int
) -> DataFrame:
    """Return a superset of the pairs (id, peer) that reach ``threshold`` and improve on ``matches`` by over ``slack``.

    The set sizes and the position of the rarest shared item give an upper bound on the overlap. The bound is
    checked per equivalence class of peers, so a large cluster of equally similar peers generates no pairs.
    The Hamming distance between two sketches is also a lower bound on the number of differing items, which
    prunes most remaining pairs before they are shuffled.
    """

    def can_improve_match(
        max_overlap: Column, peer_size_col: str = "peer_size"
    ) -> Column:
        upper_bound = max_overlap / (F.col("size") + F.col(peer_size_col) - max_overlap)
        return (upper_bound >= threshold) & (upper_bound - slack > F.col("similarity"))

    prefixes = materialize(_select_prefix_items(distinct, threshold, words))
    matched = lookup(
        prefixes.where("copies = 1"), matches.drop("peer"), ["id"], "left"
    ).fillna({"similarity": 0})
    probes = matched.where(can_improve_match(F.col("remaining"), "remaining"))
    peers = prefixes.select(
        "item", *(F.col(name).alias(f"peer_{name}") for name in prefixes.columns)
    )
    peer_class_key = ["item", "peer_size", "peer_remaining"]
    probe_classes = lookup(probes, peers.select(*peer_class_key).distinct(), ["item"])
    candidate_classes = probe_classes.where(
        can_improve_match(F.least("remaining", "peer_remaining"))
    )
    hamming_distance = sum(
        F.expr(f"bit_count(sketch{word} ^ peer_sketch{word})") for word in range(words)
    )
    # Force a sort-merge join: with a broadcast, the few tasks scanning this small table would generate all the pairs.
    pairs = candidate_classes.join(peers.hint("merge"), peer_class_key).where(
        "id != peer_id"
    )
    candidates = pairs.where(
        can_improve_match((F.col("size") + F.col("peer_size") - hamming_distance) / 2)
    )
    return candidates.selectExpr("id", "peer_id AS peer").distinct()


def _select_prefix_items(
    distinct: DataFrame, threshold: float, words: int
) -> DataFrame:
    """Return the items that could be the rarest one a set shares with a peer of similarity ``threshold`` or more.

    ``remaining`` counts the items from that one onward, rarest first, and is an upper bound on the overlap.
    """
    mask_template = f"IF(pmod(shiftright(item, 6), {words}) = {{}}, shiftleft(1L, int(item & 63)), 0L)"
    sketch_exprs = [
        f"aggregate(hashes, 0L, (bits, item) -> bits ^ {mask_template.format(n)}) AS sketch{n}"
        for n in range(words)
    ]
    hashed = distinct.withColumn(
        "hashes", F.expr("transform(items, item -> xxhash64(item))")
    )
    sketched = hashed.selectExpr(
        "id", "copies", "items", "size(items) AS size", *sketch_exprs
    )
    exploded = sketched.withColumn("item", F.explode("items")).drop("items")
    shared_items = with_group_aggregates(
        exploded, ["item"], F.count("*").alias("holders")
    ).where("holders > 1")
    remaining = F.expr(
        "row_number() OVER (PARTITION BY id ORDER BY holders DESC, item)"
    )
    return (
        shared_items.withColumn("remaining", remaining)
        .where(F.col("remaining") / F.col("size") >= threshold)
        .drop("holders")
    )


def _select_best_matches(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    matches = scored_pairs.where(F.col("similarity") >= threshold)
    return top_n_per_key(matches, ["id"], [F.desc("similarity"), "peer"], 1).drop(
        "rank"
    )


def _measured(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    with_items = lookup(
        pairs, distinct.where("copies = 1").select("id", "items"), ["id"]
    )
    with_peer_items = lookup(
        with_items, distinct.selectExpr("id AS peer", "items AS peer_items"), ["peer"]
    )
    overlap = F.size(F.array_intersect("items", "peer_items"))
    similarity = evaluate_once(
        overlap / (F.size("items") + F.size("peer_items") - overlap)
    )
    return with_peer_items.select("id", "peer", similarity.alias("similarity"))
