"""Build a trie of shared conversation prefixes and compute the savings from storing or caching each prefix once.

Each distinct prefix of turns is a *node*, and the root is the empty prefix. A node's *members* are the
conversations that start with it. Conversations are sorted as sequences of turn fingerprints, so no text is
shuffled, and a hot prefix shared by a third of them is spread over many tasks. Each task merges its own range as
described in :mod:`fleetledger.llm.prefix_forests`. This finalizes all nodes except the few at the range boundaries,
and the resulting contracted forests are sorted and merged across the boundaries in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.frames import or_empty, releasing_shuffles
from fleetledger.llm.prefix_forests import (
    FINGERPRINT_BYTES,
    SIZE_BYTES,
    Branch,
    Component,
    contract_components,
)
from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize, materialize_with_metrics

_COUNTS_SCHEMA = "conv_id: long, n_convs: long, n_children: long, n_leaves: long"
_FOREST_SCHEMA = (
    f"branch struct<node: binary, parent: binary, depth: long, {_COUNTS_SCHEMA}, saved_bytes: array<long>>,"
    f" component struct<path: binary, {_COUNTS_SCHEMA}, saved_bytes: long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A path-compressed trie.

    Attributes:
        branches: One row per node that is the root, has several children or ends a conversation. See :class:`Branch`.
        endings: The terminal ``node`` of each ``conv_id``.
    """

    branches: DataFrame
    endings: DataFrame

    def nodes(self, details: DataFrame | None = None) -> DataFrame:
        """Expand the trie to one row per node, keyed by ``depth`` and the node's smallest member, ``conv_id``.

        ``parent_conv_id`` is the parent's smallest member, or null for the root. ``n_convs`` counts members
        and ``n_children`` counts children. Over the subtree, including the node itself, ``n_leaves`` counts leaves
        and ``saved_bytes`` sums the UTF-8 size of each node's last turn, once for every member but the first.
        ``node`` matches :attr:`endings`, and is null for intermediate nodes on a compressed path.

        Most rows have a null ``node``, so joining on it would skew them into one task. Instead, pass a table with one
        row per ``node`` as ``details``: its other columns are added, and are null for unmatched nodes.
        """
        parents = self.branches.where("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        joined = lookup(self.branches, parents, ["parent"], "left").withColumn(
            "steps", F.size("saved_bytes")
        )
        detail_cols = []
        if details is not None:
            joined, detail_cols = (
                joined.join(details, "node", "left"),
                details.drop("node").columns,
            )
        return joined.select(
            "*", F.posexplode("saved_bytes").alias("step", "saved")
        ).selectExpr(
            "conv_id",
            "depth - steps + step + 1 AS depth",
            "IF(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "IF(step = steps - 1, n_children, 1L) AS n_children",
            "n_leaves",
            "saved AS saved_bytes",
            *(
                f"IF(step = steps - 1, `{column}`, NULL) AS `{column}`"
                for column in ("node", *detail_cols)
            ),
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, stretch: int = 20_000
) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text). Each task merges chunks of ``stretch`` conversations.

    Turns are equal if their role and full text match, treating null as empty. They are ordered by ``turn``, nulls
    first, with ties broken deterministically by content. Duplicate rows count as separate turns. Ids in
    ``conversations`` that have no turns end at the root. Rows with a null ``conv_id`` form one conversation,
    which is a node's smallest member only if it is the only member. Other columns are ignored, and an input with
    no conversations produces no nodes. Each conversation must fit in one row, at 20 bytes per turn.
    """
    with releasing_shuffles(turns.sparkSession):
        paths = materialize(_build_paths(turns, conversations))
        components = paths.selectExpr(
            "*",
            "1L AS n_convs",
            "0L AS n_children",
            "0L AS n_leaves",
            "0L AS saved_bytes",
        )
        n_pending, forests = None, []
        while n_pending is None or n_pending > stretch:
            partition_args = (
                [] if n_pending is None else [math.ceil(n_pending / stretch)]
            )
            partitioned = _merge_duplicate_paths(components).repartitionByRange(
                *partition_args, "path"
            )
            forest, metrics = materialize_with_metrics(
                _contract_ranges(partitioned, stretch), components=F.count("component")
            )
            forests.append(forest)
            # Chains of conversations that each extend the previous one do not halve per pass, so they need larger chunks.
            if n_pending is not None and 2 * metrics["components"] > n_pending:
                stretch *= 2
            n_pending, components = metrics["components"], forest.where(
                "component IS NOT NULL"
            ).select("component.*")
        forests.append(materialize(_contract_ranges(components.coalesce(1), None)))
    branches = (
        reduce(DataFrame.union, forests).where("branch IS NOT NULL").select("branch.*")
    )
    return PrefixTrie(
        branches, paths.select("conv_id", F.unhex(F.sha2("path", 256)).alias("node"))
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role = or_empty("role")
    text = or_empty("text")
    conv_id = F.col("conv_id").cast("long")
    content = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    size_hex = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    encoded = F.unhex(
        F.concat(F.substring(F.sha2(content, 256), 1, 2 * FINGERPRINT_BYTES), size_hex)
    )
    encoded_turns = turns.select(
        conv_id, F.struct("turn", encoded.alias("encoded")).alias("step")
    )
    if conversations is not None:
        encoded_turns = encoded_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_turns = F.sort_array(F.collect_list("step"))["encoded"]
    path = F.unhex(
        F.array_join(F.transform(sorted_turns, lambda turn: F.hex(turn)), "")
    )
    return encoded_turns.groupBy("conv_id").agg(path.alias("path"))


def _merge_duplicate_paths(components: DataFrame) -> DataFrame:
    """Pre-aggregate components by path, so that duplicates collapse into one row before the sort."""
    sums = [F.sum(field).alias(field) for field in Component._fields[2:]]
    return components.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums)


def _contract_ranges(partitioned: DataFrame, stretch: int | None) -> DataFrame:
    """Contract each range partition in chunks of ``stretch`` components. If it is None, finalize the only partition."""
    schema = StructType.fromDDL(_FOREST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        components = (
            Component(**row) for batch in batches for row in batch.to_pylist()
        )
        while chunk := list(islice(components, stretch)):
            results = contract_components(chunk, complete=stretch is None)
            rows = [
                {"branch" if isinstance(result, Branch) else "component": result}
                for result in results
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return partitioned.sortWithinPartitions("path").mapInArrow(
        contract_partition, schema
    )
