"""Mine frequent itemsets up to a maximum size using pattern growth.

MLlib's FP-growth has no size limit, and a few baskets that share hundreds of items have too many
subsets to enumerate. This module applies the same idea (Han et al., "Mining Frequent Patterns
without Candidate Generation", 2000) one size at a time. Items are sorted by ascending frequency, and
each frequent itemset keeps the *suffixes* of the baskets that contain it: the items later in that
order. Suffixes consist of common items, so most are identical and aggregate into one weighted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> list[DataFrame]:
    """Return exactly the itemsets found in at least ``min_count`` baskets, as one DataFrame per size from 1.

    ``baskets`` has a unique ``id`` and ``items``, a sorted array without duplicates. The DataFrame for size
    k has the columns ``item_1`` to ``item_k`` and ``baskets``, the itemset's support count.
    """
    unique_baskets = materialize(
        baskets.groupBy("items").agg(
            F.min("id").alias("basket"), F.count("*").alias("weight")
        )
    )
    basket_items = unique_baskets.select(
        "basket", "weight", F.explode("items").alias("item_1")
    )
    levels = [
        materialize(_count_frequent_itemsets(basket_items, ["item_1"], min_count))
    ]
    items_by_support = F.sort_array(F.collect_list(F.struct("baskets", "item_1")))[
        "item_1"
    ]
    suffixes = (
        lookup(basket_items, levels[0], ["item_1"])
        .groupBy("basket", "weight")
        .agg(items_by_support.alias("rest"))
    )

    for size in range(2, max_size + 1):
        *prefix_cols, last_col = [f"item_{position}" for position in range(1, size + 1)]
        extended = suffixes.select(
            "*", F.posexplode("rest").alias("place", prefix_cols[-1])
        )
        extended = extended.withColumn(
            "rest", F.expr("slice(rest, place + 2, size(rest))")
        ).where("size(rest) > 0")
        if size > 2:
            extended = lookup(extended, levels[-1], prefix_cols, "left_semi")
        suffixes = extended.groupBy(*prefix_cols, "rest").agg(
            F.sum("weight").alias("weight")
        )
        if size < max_size:
            suffixes = materialize(suffixes)
        level = _count_frequent_itemsets(
            suffixes.withColumn(last_col, F.explode("rest")),
            [*prefix_cols, last_col],
            min_count,
        )
        levels.append(materialize(level) if size < max_size else level)
    return levels


def _count_frequent_itemsets(
    weighted_df: DataFrame, item_cols: Sequence[str], min_count: int
) -> DataFrame:
    return (
        weighted_df.groupBy(*item_cols)
        .agg(F.sum("weight").alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )
