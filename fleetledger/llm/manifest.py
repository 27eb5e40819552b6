"""Merkle tree manifests: a single root hash covering every row of a dataset, with an inclusion proof per row.

Each row is hashed to a *leaf*. The leaves of a *shard*, such as a language, are sorted by key and hashed in
groups of ``fan_out`` until one *subroot* remains. The subroots, sorted by shard, are combined likewise into the root.

Each tree is split into *blocks* of a few levels, so a task holds only one block at a time regardless of shard
size. The block roots of one *tier* are the input nodes of the next. Roots are computed bottom-up through the tiers.
Proofs are computed top-down, with each block receiving only the proof of its own root.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.filesystem import HadoopFolder
from fleetledger.llm.frames import releasing_shuffles
from fleetledger.llm.midstate_trees import (
    ParentNode,
    recompute_root,
    build_parent_levels,
    build_path_from_proof,
    build_leaf_paths,
    get_root_digest,
)
from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import sort_groups
from fleetledger.scratch import materialize, materialize_with_metrics

_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_METADATA_FILE = "manifest.json"
_LEAF_COLUMNS = ("tree", "key", "digest")


@dataclass(frozen=True)
class ManifestConfig:
    """The columns covered by a manifest and the shape of its Merkle tree.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        key: The column used to sort leaves within a shard and to match rows to leaves.
        shard: The shard column. Each distinct value, cast to string, gets its own subroot.
        fan_out: Maximum number of children per parent node.
        block_levels: Number of tree levels per block. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    shard: str = "lang"
    fan_out: int = 2
    block_levels: int = 10

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fan_out of at least 2, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte count>:<text>``, or as ``-`` if null."""
        texts = [F.col(field).cast("string") for field in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        ]
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if empty), with the tiers of its shard trees and of the top-level tree.

    Each tier has one row per node, with columns ``tree``, ``position``, ``size`` (the number of nodes that
    tree has in the tier) and ``digest``.
    """

    layout: ManifestConfig
    root: str | None
    shard_tiers: Sequence[DataFrame]
    top_tiers: Sequence[DataFrame]

    def save(self, path: str) -> None:
        """Write the manifest to the new folder ``path``. The metadata file (layout and root) is written last."""
        folder = HadoopFolder(self.shard_tiers[0].sparkSession, path)
        trees = {"shard": self.shard_tiers, "top": self.top_tiers}
        for tree, tiers in trees.items():
            for index, tier in enumerate(tiers):
                tier.write.parquet(folder.path(f"{tree}-{index}"))
        tier_counts = {tree: len(tiers) for tree, tiers in trees.items()}
        folder.publish_text(
            _METADATA_FILE,
            json.dumps(
                {"layout": asdict(self.layout), "root": self.root, **tier_counts}
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by :meth:`save`. Check ``root`` against an independent copy before trusting it."""
        folder = HadoopFolder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))

        def read_tiers(tree: str) -> list[DataFrame]:
            return [
                spark.read.parquet(folder.path(f"{tree}-{index}"))
                for index in range(metadata[tree])
            ]

        layout = ManifestConfig(
            **metadata["layout"] | {"fields": tuple(metadata["layout"]["fields"])}
        )
        return cls(layout, metadata["root"], read_tiers("shard"), read_tiers("top"))

    def subroots(self) -> DataFrame:
        return self.shard_tiers[-1].selectExpr("tree AS shard", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return ``key``, ``shard``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        A proof has one (slot, siblings) step per level, from the leaf through its subroot to the root.
        """
        return self._leaf_proofs(self.shard_tiers[0])

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning :meth:`proofs` plus ``folded_root`` and ``verified``.

        ``folded_root`` is the root recomputed from the row of ``df`` with the leaf's key and the leaf's original
        siblings, so a modified row does not cause other rows to fail. If the key is missing, ``folded_root`` is
        null and ``verified`` is false. Each row matches at most one identical leaf, so duplicates must occur as
        often as they did originally. A leaf with no exact match is paired with the unmatched row of the same
        key that has the smallest digest. Key matching is null-safe.
        """
        joined_df = lookup(
            self.shard_tiers[0], self._shortfalls(df), _LEAF_COLUMNS, "left"
        )
        replacement = F.expr("IF(position >= unmatched_from, other, digest)")
        proofs_df = self._leaf_proofs(
            joined_df.withColumn("replacement", replacement).drop(
                "unmatched_from", "other"
            )
        )
        return proofs_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the new or modified rows of ``df``, i.e. those with no matching leaf in the manifest."""
        leaves = self.shard_tiers[0].select(F.col("digest").alias("listed leaf"))
        return df.join(leaves, self.layout.leaf() == leaves["listed leaf"], "left_anti")

    def changes_to(self, newer: Manifest) -> DataFrame:
        """Diff against a ``newer`` manifest, returning each ``key`` that differs and its ``change`` type.

        ``change`` is added, removed or changed. A key that moved shards, or gained or lost a duplicate row, counts as
        changed. Neither dataset is read, and shards with an unchanged subroot are pruned. Key matching is null-safe.
        """
        if newer.layout != self.layout:
            raise ValueError("only manifests of one layout can be compared")

        def get_changed_shard_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
            changed_shards = (
                manifest.subroots()
                .subtract(other.subroots())
                .selectExpr("shard AS tree")
            )
            return lookup(
                manifest.shard_tiers[0], changed_shards, ["tree"], "left_semi"
            )

        deltas_df = (
            get_changed_shard_leaves(self, newer)
            .selectExpr("key", "digest", "-1 AS gain")
            .union(
                get_changed_shard_leaves(newer, self).selectExpr(
                    "key", "digest", "1 AS gain"
                )
            )
        )
        diff_df = (
            deltas_df.groupBy("key", "digest")
            .agg(F.sum("gain").alias("gain"))
            .where("gain != 0")
        )
        changed_keys = materialize(diff_df.select("key").distinct())
        # A duplicate key may also have rows in an unchanged shard.
        old_df, new_df = (
            lookup(side.shard_tiers[0], changed_keys, ["key"], "left_semi")
            for side in (self, newer)
        )
        tagged_df = old_df.selectExpr("key", "'removed' AS change").union(
            new_df.selectExpr("key", "'added'")
        )
        return tagged_df.groupBy("key").agg(
            F.expr("IF(min(change) = max(change), min(change), 'changed') AS change")
        )

    def _shortfalls(self, df: DataFrame) -> DataFrame:
        """Return the leaves with too few matching rows in ``df``, and any replacement row's digest as ``other``.

        Identical leaves are adjacent, so the unmatched ones are those at or after position ``unmatched_from``.
        """
        actual_df = _hash_leaves(df, self.layout).selectExpr("*", "NULL AS position")
        counts_df = (
            actual_df.union(self.shard_tiers[0].select(*_LEAF_COLUMNS, "position"))
            .groupBy(*_LEAF_COLUMNS)
            .agg(
                F.sum(F.expr("IF(position IS NULL, 1, -1)")).alias("surplus"),
                F.max("position").alias("last"),
            )
        )
        with releasing_shuffles(df.sparkSession):
            diff_df = materialize(counts_df.where("surplus != 0"))
        extra_df = (
            diff_df.where("surplus > 0")
            .groupBy("key")
            .agg(F.min("digest").alias("other"))
        )
        missing_df = diff_df.where("surplus < 0").selectExpr(
            *_LEAF_COLUMNS, "last + 1 + surplus AS unmatched_from"
        )
        return lookup(missing_df, extra_df, ["key"], "left")

    def _leaf_proofs(self, leaves: DataFrame) -> DataFrame:
        empty_proof = F.array().cast(_PROOF_SCHEMA).alias("proof")
        subroot_proofs = _propagate_proofs(
            self.top_tiers[:-1],
            self.top_tiers[-1].select("*", empty_proof),
            self.layout,
        )
        root_proofs = subroot_proofs.selectExpr(
            "shard AS tree", "0L AS position", "proof"
        )
        # Join the subroots before adding proofs, while the rows are still small.
        joined_df = lookup(
            leaves, self.subroots().withColumnRenamed("shard", "tree"), ["tree"], "left"
        )
        return _propagate_proofs(
            [joined_df, *self.shard_tiers[1:-1]], root_proofs, self.layout
        ).select(
            "key",
            F.col("tree").alias("shard"),
            "position",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *(["folded_root"] if "replacement" in leaves.columns else []),
        )


def build_manifest(
    df: DataFrame, layout: ManifestConfig = ManifestConfig()
) -> Manifest:
    """Build a Merkle manifest of ``df``. Texts of any length are hashed in full, and only digests are shuffled.

    Null and the empty string hash differently. Null shards and keys sort first, and shards sort by their UTF-8
    bytes. Ties on the key are broken by leaf digest, and each duplicate row gets its own leaf. Columns not
    named in the layout are ignored. Empty input produces a manifest with no leaves and no root.
    """
    with releasing_shuffles(df.sparkSession):
        # Identical leaves are interchangeable, so a non-deterministic id is enough to spread them across tasks.
        leaves = materialize(
            _hash_leaves(df, layout).withColumn("copy", F.monotonically_increasing_id())
        )
        shard_tiers = _build_tiers(
            _with_positions(leaves, ["key", "digest", "copy"]).drop("copy"), layout
        )
        subroots = shard_tiers[-1].selectExpr("'' AS tree", "tree AS shard", "digest")
        top_tiers = _build_tiers(_with_positions(subroots, ["shard"]), layout)
    root_row = top_tiers[-1].first()
    return Manifest(layout, root_row and root_row.digest, shard_tiers, top_tiers)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its inclusion proof, so rows can be verified without the manifest."""

    def hash_parent(child: Column, step: Column) -> Column:
        return F.sha2(
            F.array_join(F.array_insert(step["siblings"], step["slot"] + 1, child), ""),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def _hash_leaves(df: DataFrame, layout: ManifestConfig) -> DataFrame:
    return df.select(
        F.col(layout.shard).cast("string"), layout.key, layout.leaf()
    ).toDF(*_LEAF_COLUMNS)


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered_df = (
        sort_groups(nodes, ["tree"], order_by)
        .with_row_number("position", "size")
        .rows()
    )
    return numbered_df.withColumn("position", F.col("position") - 1)


def _with_block_ids(tier: DataFrame, layout: ManifestConfig) -> DataFrame:
    return tier.withColumn("block", F.expr(f"position DIV {layout.block_size}"))


def _hash_block(
    block: pa.Table, layout: ManifestConfig
) -> tuple[list[bytes], list[list[ParentNode]]]:
    """Return a block's input digests and the parent levels above them. The block must be sorted by position."""
    digests = block["digest"].cast(pa.large_binary()).to_pylist()
    is_whole_tree = block["size"][0].as_py() == len(block)
    return digests, build_parent_levels(
        digests, layout.fan_out, 0 if is_whole_tree else layout.block_levels
    )


def _build_tiers(nodes: DataFrame, layout: ManifestConfig) -> list[DataFrame]:
    """Build the tiers from ``nodes`` up to the roots. A tree that reaches its root early passes through unchanged."""

    def compute_block_root(block: pa.Table) -> pa.Table:
        digest = get_root_digest(*_hash_block(block.sort_by("position"), layout))
        return (
            block.select(["tree", "block", "size"])
            .slice(0, 1)
            .append_column("digest", [[digest.decode()]])
        )

    bottom_tier, metrics = materialize_with_metrics(nodes, largest=F.max("size"))
    tiers = [bottom_tier]
    while len(tiers) == 1 or layout.block_size ** (len(tiers) - 1) < (
        metrics["largest"] or 0
    ):
        blocks = _with_block_ids(
            tiers[-1].select("tree", "position", "size", "digest"), layout
        ).groupBy("tree", "block")
        block_roots = blocks.applyInArrow(
            compute_block_root, "tree string, block long, size long, digest string"
        )
        size_expr = f"(size - 1) DIV {layout.block_size} + 1 AS size"
        tiers.append(
            materialize(
                block_roots.selectExpr("tree", "block AS position", size_expr, "digest")
            )
        )
    return tiers


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs_df: DataFrame, layout: ManifestConfig
) -> DataFrame:
    """Propagate the proofs of the highest tier's block roots down, returning the lowest tier with its ``proof``."""
    for tier in reversed(tiers):
        proofs_df = _with_proofs(
            tier,
            proofs_df.selectExpr("tree AS top_tree", "position AS top", "proof"),
            layout,
        )
    return proofs_df


def _with_proofs(
    tier: DataFrame, root_proofs: DataFrame, layout: ManifestConfig
) -> DataFrame:
    """Add each node's ``proof`` and ``folded_root``. The latter is null unless the tier has a ``replacement`` column."""
    added_fields = StructType.fromDDL(f"proof {_PROOF_SCHEMA}, folded_root string")
    has_replacement = "replacement" in tier.columns
    proof_field, root_field = to_arrow_schema(added_fields)

    def build_block_proofs(block: pa.Table, root_proof: pa.Table) -> pa.Table:
        block = block.sort_by("position").drop_columns("block")
        digests, levels = _hash_block(block, layout)
        steps = [
            (step["slot"], [*map(str.encode, step["siblings"])])
            for step in root_proof["proof"][0].as_py()
        ]
        paths = build_leaf_paths(
            levels, build_path_from_proof(get_root_digest(digests, levels), steps)
        )
        proofs = pa.array(
            [[parent.steps[slot] for parent, slot in path] for path in paths],
            proof_field.type,
        )
        replacements = (
            block["replacement"].cast(pa.large_binary()).to_pylist()
            if has_replacement
            else [None] * len(block)
        )
        roots = [
            leaf and recompute_root(leaf, path)
            for leaf, path in zip(replacements, paths, strict=True)
        ]
        return block.append_column(proof_field, proofs).append_column(
            root_field, pa.array(roots, root_field.type)
        )

    cogrouped = (
        _with_block_ids(tier, layout)
        .groupBy("tree", "block")
        .cogroup(root_proofs.groupBy("top_tree", "top"))
    )
    return cogrouped.applyInArrow(
        build_block_proofs, StructType([*tier.schema, *added_fields])
    )
