"""Assemble the WARC records of each web transaction into one row, regardless of where in the archives they are stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.frames import left_join_as_struct
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.scratch import materialize_and_count

# Record types that hold the fetched content. Each such record defines one capture.
_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
_ARCHIVE_ORDER_COLUMNS = ["archive", "position"]


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``records`` from :func:`read_records` into one row per capture, with ``capture_id`` and the nested records.

    ``response`` is the capture record: a response, revisit or resource. ``requests`` lists the requests in
    archive order and ``metadata`` the metadata records by id; both may be empty. A request or metadata
    record belongs to a capture if either lists the other in ``concurrent_to``, or, transitively, if it
    lists a record that belongs to the capture.

    A capture record that is stored twice produces two rows; other records are deduplicated. Records that
    belong to no capture are dropped. The nested records have all columns of ``records``, which is scanned
    several times and so should be materialized first.
    """
    record_struct = F.struct("*")
    capture_records = records.where(F.col("record_type").isin(*_CAPTURE_RECORD_TYPES))
    related_records = records.where("record_type IN ('request', 'metadata')")

    nested = related_records.select(
        "record_id", *_ARCHIVE_ORDER_COLUMNS, record_struct.alias("record")
    )
    matched = lookup(
        _map_records_to_captures(capture_records, related_records),
        top_n_per_key(nested, ["record_id"], _ARCHIVE_ORDER_COLUMNS, 1),
        ["record_id"],
    )
    is_request = F.col("record.record_type") == "request"
    requests = F.sort_array(
        F.collect_list(F.when(is_request, F.struct(*_ARCHIVE_ORDER_COLUMNS, "record")))
    )
    related_by_capture = matched.groupBy("capture_id").agg(
        requests["record"].alias("requests"),
        F.sort_array(F.collect_list(F.when(~is_request, F.col("record")))).alias(
            "metadata"
        ),
    )
    captures = capture_records.select(
        F.col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("requests", "metadata")
    }
    return lookup(captures, related_by_capture, ["capture_id"], "left").withColumns(
        non_null_arrays
    )


def resolve_revisits(captures: DataFrame, *columns: Column) -> DataFrame:
    """Add a struct ``original`` holding the given ``columns`` of the capture that each revisit refers to.

    It is null for other captures, and when the original is missing from the archives. ``captures`` is scanned twice.
    """
    originals = captures.where("response.record_type != 'revisit'")
    unique_originals = top_n_per_key(
        originals,
        ["capture_id"],
        [f"response.{column}" for column in _ARCHIVE_ORDER_COLUMNS],
        1,
    )
    # Give captures without a reference their own non-matching join key, since null keys would all skew into one task.
    join_key = F.coalesce("response.refers_to", F.concat(F.lit("not "), "capture_id"))
    return left_join_as_struct(
        captures, join_key, unique_originals.select("capture_id", *columns), "original"
    )


def _map_records_to_captures(
    capture_records: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Return the distinct (record_id, capture_id) pairs that link records to the captures they belong to."""
    seed_id = F.explode(F.array_prepend("concurrent_to", F.col("record_id")))
    edges = related_records.select(
        F.col("record_id").alias("naming"),
        F.explode("concurrent_to").alias("record_id"),
    )

    def find_referrers(pairs: DataFrame) -> DataFrame:
        return lookup(edges, pairs, ["record_id"]).selectExpr(
            "naming AS record_id", "capture_id"
        )

    visited = frontier = capture_records.select(
        seed_id.alias("named"), "record_id"
    ).toDF("record_id", "capture_id")
    while True:
        # Only new pairs are expanded, so the traversal terminates even when the references form a cycle.
        frontier, count = materialize_and_count(
            find_referrers(frontier).subtract(visited)
        )
        if not count:
            return visited.where("record_id != capture_id").distinct()
        visited = visited.union(frontier)
