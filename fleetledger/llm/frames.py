"""DataFrame helpers for joining results back to input rows without column name collisions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are duplicated or null.

    Rows with the same id and text share a key, and therefore a result.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left-join ``lookup_df`` on its first column equalling ``key``, adding its other columns as the struct ``name``.

    The join is null-safe, and unmatched rows get a null struct. As in
    :func:`fleetledger.operators.joins.lookup`, Spark broadcasts ``lookup_df`` only if it is small enough,
    and otherwise splits skewed partitions across multiple tasks.
    """
    left_key = unused_column_name(df, f"{name}_own_key")
    right_key = unused_column_name(df, f"{name}_other_key")
    key_col, *value_cols = lookup_df.columns
    right_df = lookup_df.select(
        F.col(key_col).alias(right_key), F.struct(*value_cols).alias(name)
    )
    left_df = df.withColumn(left_key, key).drop(name)
    return left_df.join(
        right_df, F.col(left_key).eqNullSafe(F.col(right_key)), "left"
    ).drop(left_key, right_key)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the block, so Spark deletes a job's shuffle files as soon as it ends.

    Use this for steps that write their result to a table, after which their shuffle files are never read.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
