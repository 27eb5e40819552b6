"""Assign unique, length-limited names on a first-come, first-served basis.

The semantics are sequential: each row, in ``turn`` order, takes its requested name or, on a case-insensitive
collision, the first available of ``name_1``, ``name_2``, ... truncated to fit. The implementation is set-based
and uses queues. All candidates with the same stem and the same number of suffix digits form a *pool* of
slots. Rows that cannot have their requested name queue in order for their one-digit pool, and overflow
into their two-digit pool if it is full, and so on.

The special case is a *holder*: a row whose requested name, such as ``api_2``, matches a slot. It keeps that
slot only if its turn comes before the queue reaches it. Holders that are certain to lose their slot are
queued as well, and the assignment is repeated until no conflicts remain.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.ordered import numbered, sort_groups
from fleetledger.scratch import materialize, materialize_with_metrics


def assign_unique_names(requests: DataFrame, max_length: int) -> DataFrame:
    """Resolve ``requests`` (turn, name) to (turn, name) rows whose names are unique after lowercasing.

    ``turn`` must be unique, and the requested names must be no longer than ``max_length``.
    """
    requests = requests.withColumn("folded", F.lower("name"))
    df = numbered(requests, ["folded"], ["turn"], "claim").selectExpr(
        "turn", "name", "claim > 1 AS waits"
    )
    while True:
        suffixed_dfs, displaced = _assign_suffixes(df, max_length)
        if displaced is None:
            return reduce(
                DataFrame.union, suffixed_dfs, df.where("NOT waits").drop("waits")
            )
        df = materialize(
            df.join(displaced, "turn", "left").selectExpr(
                "turn", "name", "nvl(loses, waits) AS waits"
            )
        )


def _assign_suffixes(
    df: DataFrame, max_length: int
) -> tuple[list[DataFrame], DataFrame | None]:
    """Assign a suffix to every row flagged ``waits``, or return early with the first holders that lose their slots."""
    unchanged = df.where("NOT waits")
    suffixed_dfs = []
    for num_digits in count(1):
        min_suffix = 10 ** (num_digits - 1)
        capacity = 9 * 10 ** (num_digits - 1)
        queues, metrics = materialize_with_metrics(
            _build_suffix_queues(df, num_digits, max_length),
            holders=F.count("held_slot"),
            last_slot=F.max("queued"),
        )
        assigned = queues.withColumnRenamed("queued", "slot")
        if metrics["holders"]:
            flagged, metrics = materialize_with_metrics(
                _flag_slot_conflicts(queues), losers=F.count_if("loses")
            )
            if metrics["losers"]:
                return [], flagged.where("loses").select("turn", "loses")
            assigned, metrics = materialize_with_metrics(
                _assign_free_slots(flagged), last_slot=F.max("slot")
            )

        within_capacity = assigned.where(f"slot <= {capacity}")
        suffixed_dfs.append(
            within_capacity.selectExpr(
                "turn", f"concat(stem, slot + {min_suffix - 1}) AS name"
            )
        )
        if (metrics["last_slot"] or 0) <= capacity:
            return suffixed_dfs, None
        df = unchanged.union(
            assigned.where(f"slot > {capacity}").select(*unchanged.columns)
        )


def _build_suffix_queues(df: DataFrame, num_digits: int, max_length: int) -> DataFrame:
    """Return the queued rows and holders of each pool with a non-empty queue, with the running count ``queued``.

    A holder's ``held_slot`` is 1-based within its pool.
    """
    contenders = df.where(
        F.col("waits") | F.col("name").rlike(rf"_[1-9][0-9]{{{num_digits - 1}}}\z")
    )
    with_pool = contenders.selectExpr(
        "*",
        f"IF(waits, left(name, {max_length - num_digits - 1}) || '_', left(name, length(name) - {num_digits})) AS stem",
        f"IF(waits, NULL, try_cast(right(name, {num_digits}) AS BIGINT) - {10 ** (num_digits - 1) - 1}) AS held_slot",
    ).withColumn("pool", F.lower("stem"))
    sorted_pools = sort_groups(with_pool, ["pool"], ["turn"])
    return (
        sorted_pools.with_running_total("queued", F.expr("int(waits)"), "queue")
        .where("queue > 0")
        .rows()
    )


def _flag_slot_conflicts(queues: DataFrame) -> DataFrame:
    """Count the free slots below each holder (``free_below``) and flag holders certain to lose their slot (``loses``).

    A holder is at risk if more rows queued before its turn than there are free slots below it. It is
    certain to lose if that remains true even when every at-risk holder below it releases its slot. The
    lowest at-risk holder in a pool always loses, so each iteration makes progress.
    """
    is_holder = ~F.col("waits")
    free_below = F.col("held_slot") - F.col("held_so_far")
    at_risk = (is_holder & (F.col("queued") > free_below)).cast("int")
    with_totals = (
        sort_groups(queues, ["pool"], ["held_slot", "turn"])
        .with_running_total("held_so_far", is_holder.cast("int"))
        .with_running_total("threatened_so_far", at_risk)
        .rows()
    )
    loses_slot = F.col("queued") > free_below + F.col("threatened_so_far") - at_risk
    return with_totals.withColumns({"free_below": free_below, "loses": loses_slot})


def _assign_free_slots(flagged: DataFrame) -> DataFrame:
    """Assign the n-th row of each queue to the n-th slot that has no holder."""
    with_sort_key = flagged.selectExpr(
        "*", "IF(waits, queued - 1, free_below) AS free_ahead"
    )
    return numbered(
        with_sort_key, ["pool"], ["free_ahead", "waits", "turn"], "slot"
    ).where("waits")
