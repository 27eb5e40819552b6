"""Skew-tolerant joins from facts to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.scratch import materialize


def lookup(
    facts: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key_cols`` with null-safe equality, keeping the key columns of ``facts``.

    No broadcast is forced. Spark broadcasts ``lookup_df`` only if its size is under
    ``spark.sql.autoBroadcastJoinThreshold``; above that, adaptive query execution splits skewed
    partitions across tasks. It can do so only when both sides come directly from a shuffle, which
    is never true of a plain join to an aggregate on the same key. The null-safe comparison gives
    each side its own shuffle, so skew join optimization always applies.

    An inner lookup is planned as a left join and a filter. Size estimates ignore how much an
    explode multiplies rows, and in an inner join Spark might pick ``facts`` as the side to broadcast.
    """
    key_aliases = {column: f"_lookup_{column}" for column in key_cols}
    join_condition = " AND ".join(
        f"`{left}` <=> `{right}`" for left, right in key_aliases.items()
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if how != "inner":
        return facts.join(lookup_df, F.expr(join_condition), how).drop(
            *key_aliases.values()
        )
    joined = facts.join(
        lookup_df.selectExpr("*", "true AS _found"), F.expr(join_condition), "left"
    )
    return joined.where(f"_found <=> ({join_condition})").drop(
        "_found", *key_aliases.values()
    )


def packed_lookup(
    facts: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a few small columns to wide facts with a left :func:`lookup`. ``key_cols`` must end in a non-null sequential id.

    ``lookup_df`` is packed into one row of arrays per block of 256 ids. At a few bytes per key it stays under
    Spark's broadcast threshold for millions of keys, which avoids shuffling the facts up to that size.
    """
    (*group_cols, id_col), value_cols = key_cols, [
        column for column in lookup_df.columns if column not in key_cols
    ]
    block = F.shiftright(id_col, 8).alias("_block")
    offset = F.col(id_col).bitwiseAND(255).cast("short")
    blocks = lookup_df.groupBy(*group_cols, block).agg(
        F.collect_list(F.struct(offset.alias("_places"), *value_cols)).alias("_rows")
    )
    packed = blocks.select(
        *group_cols,
        "_block",
        *(F.col("_rows")[name].alias(name) for name in ("_places", *value_cols)),
    )
    joined = lookup(
        facts.select("*", block), materialize(packed), [*group_cols, "_block"], "left"
    )
    index = F.array_position("_places", offset).cast("int") - 1
    return joined.withColumns({name: F.get(name, index) for name in value_cols}).drop(
        "_block", "_places"
    )


def with_group_aggregates(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, avoiding a window that would process the whole group in one task.

    ``df`` is read twice, so it should be cheap to compute or already materialized.
    """
    return lookup(df, df.groupBy(*key_cols).agg(*aggregates), key_cols, "left")


def build_key_filter(
    keys_df: DataFrame, max_literals: int = 1000
) -> Callable[[DataFrame], DataFrame]:
    """Build a runtime filter that keeps the facts whose key is in ``keys_df``, which has one integer column.

    Apply it before a window or an aggregation to prune rows that a later join would drop. Up to
    ``max_literals`` keys are pushed down to the scan, which can then skip whole partitions and row groups.
    Larger key sets use a semi join. Null keys never match.
    """
    (key_col,), distinct_keys = keys_df.columns, keys_df.dropna().distinct()
    literals = [str(row[0]) for row in distinct_keys.take(max_literals + 1)]
    if len(literals) > max_literals:
        return lambda facts: lookup(facts, distinct_keys, [key_col], "left_semi")
    return lambda facts: facts.where(
        f"`{key_col}` IN ({', '.join(literals)})" if literals else "false"
    )
