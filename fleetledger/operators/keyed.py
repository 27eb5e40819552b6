"""Keyed updates as pure functions that combine existing and incoming rows into the new table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup

Columns = Sequence[str | Column]

# Number of independent, interleaved sequences used to generate surrogate keys.
NUM_ID_SEQUENCES = 1024


def top_n_per_key(
    df: DataFrame, key_cols: Columns, order_by: Columns, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit that also runs before the shuffle. Each
    task therefore shuffles at most ``n`` rows per key, however many rows a hot key has.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key_cols: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Null is treated as a regular key."""
    return top_n_per_key(
        df, key_cols, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def upsert(
    existing: DataFrame, incoming: DataFrame, key_cols: Columns, order_by: Columns = ()
) -> DataFrame:
    """Insert or replace rows by key, in a single shuffle.

    Incoming rows take precedence over existing ones, and incoming duplicates resolve to the highest ``order_by``
    values. ``order_by`` may use columns that only ``incoming`` has; the result has the columns of ``existing``.
    """
    combined = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    return latest_per_key(combined, key_cols, ["_incoming", *order_by]).select(
        *existing.columns
    )


def find_new_keys(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming keys missing from ``existing``, as needed for an insert-if-absent."""
    return (
        incoming.select(*key_cols)
        .distinct()
        .join(existing, list(key_cols), "left_anti")
    )


def replace_child_rows(
    existing: DataFrame, incoming: DataFrame, parents: DataFrame, key_col: str
) -> DataFrame:
    """Replace the child rows of ``parents`` with their incoming rows, even if there are none. Keep all other rows."""
    return lookup(
        existing, parents.select(key_col), [key_col], "left_anti"
    ).unionByName(incoming)


def with_surrogate_keys(keys_df: DataFrame, id_col: str, above: int) -> DataFrame:
    """Assign a unique id greater than ``above`` to each row of ``keys_df``, whose rows must be distinct.

    Rows are hashed to one of many sequences and numbered within it, which avoids a single-partition
    window and keeps the ids deterministic across task retries. The ids are not consecutive.
    """
    sequence = F.pmod(F.xxhash64(*keys_df.columns), F.lit(NUM_ID_SEQUENCES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(sequence).orderBy(*keys_df.columns))
        .cast("long")
    )
    return keys_df.withColumn(
        id_col, (row_number - 1) * NUM_ID_SEQUENCES + sequence + 1 + above
    )
