"""Frequent itemset mining on packages that are installed together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.itemsets import frequent_itemsets
from fleetledger.operators.joins import lookup
from fleetledger.plans.sightings import get_package_name_sets


def find_frequent_pairs(fleet: DataFrame, min_servers: int = 5) -> DataFrame:
    """Return package name pairs installed on at least ``min_servers`` servers, with their ``lift``."""
    fleet_size = fleet.count()
    singletons, pairs = frequent_itemsets(
        _build_baskets(fleet), min_servers, max_size=2
    )
    pairs = pairs.selectExpr(
        "least(item_1, item_2) AS package_a",
        "greatest(item_1, item_2) AS package_b",
        "baskets AS servers_both",
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            singletons.toDF(f"package_{side}", f"servers_{side}"),
            [f"package_{side}"],
        )
    count_product = F.col("servers_a").cast("double") * F.col("servers_b")
    return pairs.withColumn(
        "lift", F.col("servers_both") * float(fleet_size) / count_product
    )


def find_frequent_itemsets(
    fleet: DataFrame, min_servers: int = 10, min_percent: int = 2, max_size: int = 4
) -> DataFrame:
    """Return sets of two to ``max_size`` package names whose support meets both ``min_servers`` and ``min_percent``."""
    if max_size < 2:
        raise ValueError("a bundle has at least two packages")
    fleet_size = fleet.count()
    min_support_count = max(min_servers, (fleet_size * min_percent + 99) // 100)
    _, *levels = frequent_itemsets(_build_baskets(fleet), min_support_count, max_size)
    itemsets = [
        level.select(
            F.sort_array(F.array(*level.columns[:-1])).alias("packages"), "baskets"
        )
        for level in levels
    ]
    return reduce(DataFrame.union, itemsets).select(
        "packages",
        F.size("packages").alias("size"),
        F.col("baskets").alias("servers"),
        (F.col("baskets") / fleet_size).alias("support"),
    )


def _build_baskets(fleet: DataFrame) -> DataFrame:
    return get_package_name_sets(fleet).toDF("id", "items")
