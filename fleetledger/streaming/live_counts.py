"""Incrementally maintained count tables that accept arbitrarily late data.

A streaming aggregation cannot retract rows and needs a watermark to evict state. Here each batch is
converted to per-key deltas, which can also retract the contribution of an earlier version of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import latest_per_key
from fleetledger.scratch import materialize, materialize_with_metrics
from fleetledger.session import run_concurrently
from fleetledger.sinks.keyed_table import KeyedTable


def increment_counts(counts_table: KeyedTable, deltas_df: DataFrame) -> None:
    """Add the non-key columns of ``deltas_df`` to the stored counts for each key."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in deltas_df.columns
        if column not in counts_table.key
    ]
    totals_df = deltas_df.groupBy(*counts_table.key).agg(*sum_exprs)
    if counts_table.exists():
        batch_totals_df = materialize(totals_df)
        totals_df = (
            counts_table.read(matching=batch_totals_df.select(*counts_table.key))
            .union(batch_totals_df)
            .groupBy(*counts_table.key)
            .agg(*sum_exprs)
        )
    counts_table.upsert(totals_df)


def update_member_counts(
    members_table: KeyedTable,
    updates_df: DataFrame,
    counts_table: KeyedTable,
    count_col: str,
) -> None:
    """Upsert ``updates_df`` into ``members_table`` and update the member count per group in ``counts_table``.

    A newer version of a member decrements its old group and increments its new one. A group with no
    remaining members keeps a row with a count of 0.
    """
    latest_df = materialize(
        latest_per_key(updates_df, members_table.key, members_table.version)
    )
    stored_df = (
        members_table.read(matching=latest_df.select(*members_table.key))
        if members_table.exists()
        else latest_df.limit(0)
    )
    version = F.struct(*members_table.version)
    previous_df = stored_df.select(
        *members_table.key,
        version.alias("old_version"),
        F.struct(*counts_table.key).alias("old"),
    )
    joined_df = lookup(latest_df, previous_df, members_table.key, "left")
    changed_df = materialize(
        joined_df.where(F.col("old").isNull() | (version > F.col("old_version")))
    )
    increments_df = changed_df.select(*counts_table.key, F.lit(1).alias(count_col))
    decrements_df = changed_df.where("old IS NOT NULL").select("old.*", F.lit(-1))
    with members_table.store.transaction():
        run_concurrently(
            changed_df.sparkSession,
            lambda: members_table.upsert(changed_df.select(*latest_df.columns)),
            lambda: increment_counts(counts_table, increments_df.union(decrements_df)),
        )


def get_earliest_assignments(
    stream_df: DataFrame,
    member_key: Sequence[str],
    order_cols: Sequence[str],
    group_key: Sequence[str],
) -> DataFrame:
    """Deduplicate a stream, emitting only members whose earliest record by ``order_cols`` is in the current batch.

    ``claim`` is that record's ``group_key``. ``first_claim`` is the assignment as of the first batch containing the
    member, or null for new members. Spark's state store holds both, and batches are identified by their timestamp,
    which is stable across replays. Partial aggregation collapses duplicate records before the shuffle.
    """
    batch_time = F.current_timestamp()
    assignment = F.struct(*group_key).alias("claim")
    state_df = (
        stream_df.withColumn("batch", batch_time)
        .groupBy(*member_key)
        .agg(
            F.min(F.struct(*order_cols, "batch", assignment)).alias("earliest"),
            F.min(F.struct("batch", *order_cols, assignment)).alias("first"),
            F.max("batch").alias("last_batch"),
        )
    )
    validated_time = F.when(
        F.col("last_batch") > batch_time, F.raise_error("the clock has gone back")
    ).otherwise(batch_time)
    return state_df.where(F.col("earliest.batch") == validated_time).select(
        *member_key,
        "earliest.claim",
        F.when(F.col("first.batch") < batch_time, F.col("first.claim")).alias(
            "first_claim"
        ),
    )


def update_assignment_counts(
    assignments_df: DataFrame,
    counts_table: KeyedTable,
    count_col: str,
    reassigned_table: KeyedTable,
) -> None:
    """Apply a batch from :func:`get_earliest_assignments` to ``counts_table``, retracting superseded assignments.

    A known member's previous assignment is its ``first_claim``, unless a late record has already reassigned it.
    Those few members are tracked in ``reassigned_table``.
    """
    assignments_df, metrics = materialize_with_metrics(
        assignments_df, late=F.count("first_claim")
    )
    deltas_df = assignments_df.where("first_claim IS NULL").select(
        "claim.*", F.lit(1).alias(count_col)
    )
    with counts_table.store.transaction():
        if metrics["late"]:
            late_df = assignments_df.where("first_claim IS NOT NULL")
            stored_df = (
                reassigned_table.read(matching=late_df.select(*reassigned_table.key))
                if reassigned_table.exists()
                else late_df.limit(0)
            )
            joined_df = lookup(
                late_df,
                stored_df.select(*reassigned_table.key, F.col("claim").alias("old")),
                reassigned_table.key,
                "left",
            )
            changed_df = materialize(
                joined_df.withColumn("old", F.coalesce("old", "first_claim")).where(
                    "old != claim"
                )
            )
            reassigned_table.upsert(changed_df.select(*reassigned_table.key, "claim"))
            deltas_df = deltas_df.union(changed_df.select("claim.*", F.lit(1))).union(
                changed_df.select("old.*", F.lit(-1))
            )
        increment_counts(counts_table, deltas_df)
