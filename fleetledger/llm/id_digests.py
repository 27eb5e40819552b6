"""Compute a SHA-256 digest of each group's sorted ids, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ids that differ only in this many low-order bits are serialised into the same chunk.
_ID_RANGE_BITS = 16
_GROUPS_PER_BATCH = 10_000


def compute_id_list_digests(
    df: DataFrame, key: str, id_column: str, output_column: str = "digest"
) -> DataFrame:
    """For each ``key``, compute the hex SHA-256 of its distinct non-null integer ids, ascending and comma-separated.

    A group's ids are sorted and serialised in parallel, one chunk per id range. Only the hashing is
    sequential: it streams over the chunks in order, so the full list is never held in memory.
    """
    ids = F.col(id_column).cast("long")
    serialised_ids = F.array_join(
        F.sort_array(F.collect_set(ids)).cast("array<string>"), ","
    ).cast("binary")
    chunks = df.groupBy(key, F.shiftright(ids, _ID_RANGE_BITS).alias("piece")).agg(
        serialised_ids.alias("spelled")
    )
    schema = StructType([chunks.schema[key]]).add(output_column, "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key_value, group_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        ):
            hasher = hashlib.sha256()
            for index, chunk in enumerate(
                filter(None, map(itemgetter("spelled"), group_rows))
            ):
                hasher.update(b"," + chunk if index else chunk)
            yield {key: key_value, output_column: hasher.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        chunks.repartition(key)
        .sortWithinPartitions(key, "piece")
        .drop("piece")
        .mapInArrow(iter_digest_batches, schema)
    )
