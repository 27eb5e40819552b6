"""Parallel reader for files that each contain one JSON array of objects. Task count scales with file size.

1. Spark's text reader splits a file at any opening brace, regardless of context. Each task stores its split as
   blocks, along with the quote and depth summary described in :mod:`fleetledger.sources.json_blocks`.
2. A prefix scan over one row per split computes each split's initial state: whether it is inside a string, its
   nesting depth, and the number of preceding elements. This identifies the braces that start array elements.
3. The text between a block's first and last element start forms a chunk that is parsed locally as its own
   array. Only elements that span block boundaries are shuffled for reassembly.

A file is valid if and only if all of its chunks are valid.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize, materialize_and_count
from fleetledger.sources.json_blocks import BLOCK_SCHEMA, outlined_blocks
from fleetledger.sources.json_files import MALFORMED, Scan, normalize_file_uri

TOO_LARGE = "element too large"

# File name patterns for non-splittable (one task per file) and splittable compression codecs.
_STREAMED = r"(?i)\.(gz|gzip|deflate|lz4|snappy|zst|zstd)\z"
_SPLITTABLE = r"(?i)\.bz2\z"
_COMPRESSED_PATTERN = f"{_STREAMED}|{_SPLITTABLE}"

# Keep row groups small, or Parquet would buffer (on write) and decode (on read) thousands of blocks at once.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "16"}

# Parses the ``body`` column into one row per object, keeping the given columns. See ``json_files.parse_arrays``.
Parser = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class ArrayLimits:
    """Limits on how much text is held in memory at once. They do not affect the rows of an accepted file.

    Attributes:
        block_bytes: Approximate amount of text parsed at a time.
        element_bytes: Maximum element size. An element must fit in one task, so a file with a larger one is rejected.
        reject_bytes: Maximum text kept for a rejected file. Longer text is truncated; use the path to see the rest.
    """

    block_bytes: int = 2**20
    element_bytes: int = 2**27
    reject_bytes: int = 2**20


def scan_arrays(
    paths: str | list[str],
    files_df: DataFrame,
    parser: Parser,
    exclude_pattern: str,
    count_columns: Mapping[str, Column],
    limits: ArrayLimits = ArrayLimits(),
) -> Scan:
    """Read the files under ``paths`` listed in ``files_df``. File names matching ``exclude_pattern`` are never opened.

    Rows are the output of ``parser``, with the columns of ``files_df`` and the 1-based ``position`` in the file. A
    file that is not a single valid array of objects produces no rows and one reject, with the file's columns, the
    ``reason``, its ``text``, and the ``count_columns`` (counts over ``text``) summed across the whole file. A
    compressed file that cannot be fully decompressed is rejected with its readable portion, but a corrupt bzip2
    file may fail the job.
    """
    blocks_df = _with_block_positions(
        _read_blocks(files_df.sparkSession, paths, exclude_pattern, limits)
    )
    file_status_df = materialize(
        files_df.join(
            _validate_file_structure(blocks_df, limits), "file_path", "left"
        ).fillna({"sound": False})
    )
    chunks_df = _build_array_chunks(
        lookup(
            blocks_df,
            file_status_df.where("sound").select(*files_df.columns),
            ["file_path"],
        ),
        files_df.columns,
    )
    parsed_df = parser(chunks_df, [*files_df.columns, "before", "through"])
    numbered_df = parsed_df.withColumn("position", F.col("before") + F.col("position"))
    objects_df = materialize(
        numbered_df.where("position IS NULL OR position <= through").drop(
            "before", "through", "text"
        )
    )

    errors_df = file_status_df.where("NOT sound").unionByName(
        objects_df.where("position IS NULL"), allowMissingColumns=True
    )
    invalid_files_df, invalid_count = materialize_and_count(
        errors_df.select(*files_df.columns, "reason").fillna(MALFORMED).distinct()
    )
    if invalid_count:
        objects_df = lookup(objects_df, invalid_files_df, ["file_path"], "left_anti")
    rejects_df = _build_rejects(
        blocks_df,
        invalid_files_df if invalid_count else invalid_files_df.limit(0),
        count_columns,
        limits,
    )
    return Scan(
        objects_df.drop("reason"),
        materialize(rejects_df) if invalid_count else rejects_df,
    )


def _read_blocks(
    spark: SparkSession,
    paths: str | list[str],
    exclude_pattern: str,
    limits: ArrayLimits,
) -> DataFrame:
    def read_fragments(file_filter: Column, options: Mapping[str, int]) -> DataFrame:
        reader = spark.read.schema("text string").options(**options)
        text_df = reader.text(paths, lineSep="{", recursiveFileLookup=True).where(
            file_filter & ~file_name.rlike(exclude_pattern)
        )
        metadata_exprs = [
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
        ]
        return text_df.selectExpr(*metadata_exprs, "binary('{' || text) AS text")

    file_name = F.col("_metadata.file_name")
    block_schema = StructType.fromDDL(BLOCK_SCHEMA)
    # The reader silently skips fragments over this limit, which can only be detected by checking the file size.
    max_length_options = {
        "mapreduce.input.linerecordreader.line.maxlength": limits.element_bytes + 1
    }
    # A truncated stream loses its closing bracket and is rejected, but a truncated split could go undetected.
    fragments_df = (
        read_fragments(~file_name.rlike(_COMPRESSED_PATTERN), max_length_options)
        .union(read_fragments(file_name.rlike(_STREAMED), {"ignoreCorruptFiles": True}))
        .union(
            read_fragments(file_name.rlike(_SPLITTABLE), {"ignoreCorruptFiles": False})
        )
    )
    build_blocks = partial(
        outlined_blocks,
        layout=to_arrow_schema(block_schema),
        block_bytes=limits.block_bytes,
    )
    blocks_df = fragments_df.mapInArrow(build_blocks, block_schema).withColumn(
        "file_path", normalize_file_uri(F.col("file_path"))
    )
    return materialize(blocks_df, compression="zstd", **_SMALL_ROW_GROUP_OPTIONS)


def _with_block_positions(blocks_df: DataFrame) -> DataFrame:
    """Add each block's file ``offset`` and the number of elements that start ``before`` it and within it."""
    scan_state = F.col("outlines")[F.col("began_inside")]
    element_state = F.when(F.col("depth_before") + scan_state["level"] == 1, scan_state)
    return lookup(
        blocks_df, materialize(_compute_split_states(blocks_df)), ["file_path", "split"]
    ).select(
        "file_path",
        "balanced",
        "elements",
        "text",
        "bytes",
        (F.col("bytes_before") + F.col("offset")).alias("offset"),
        (F.col("elements_before") + F.zeroifnull(element_state["before"])).alias(
            "before"
        ),
        F.zeroifnull(element_state["starts"]).alias("starts"),
        *(
            F.coalesce(element_state[boundary], "bytes").alias(boundary)
            for boundary in ("first", "last")
        ),
    )


def _compute_split_states(blocks_df: DataFrame) -> DataFrame:
    """Run a prefix scan to compute each split's initial state and whether its file is complete and balanced."""
    running_window = Window.partitionBy("file_path").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(running_window) - F.col(column)

    def sum_over_file(column: str) -> Column:
        return F.sum(column).over(file_window)

    splits_df = blocks_df.groupBy("file_path", "file_size", "split").agg(
        F.sum("bytes").alias("bytes"),
        F.max("quotes").alias("quotes"),
        F.max_by("outlines", F.col("offset") + F.col("bytes")).alias("outlines"),
    )
    states_df = (
        splits_df.withColumn("began_inside", (sum_preceding("quotes") % 2).cast("int"))
        .withColumn("outline", F.col("outlines")[F.col("began_inside")])
        .withColumn("depth_before", sum_preceding("outline.depth"))
        .withColumn("level", F.col("depth_before") + F.col("outline.level"))
        .withColumn(
            "starts", F.expr("IF(level = 1, outline.before + outline.starts, 0)")
        )
    )
    is_fully_read = (sum_over_file("bytes") == F.col("file_size")) | F.col(
        "file_path"
    ).rlike(_COMPRESSED_PATTERN)
    is_balanced = (
        (sum_over_file("quotes") % 2 == 0)
        & (sum_over_file("outline.depth") == 0)
        & (F.min("level").over(file_window) >= 1)
    )
    return states_df.select(
        "file_path",
        "split",
        "began_inside",
        "depth_before",
        sum_preceding("bytes").alias("bytes_before"),
        sum_preceding("starts").alias("elements_before"),
        sum_over_file("starts").alias("elements"),
        (is_fully_read & is_balanced).alias("balanced"),
    )


def _extract_boundary_fragments(blocks_df: DataFrame) -> DataFrame:
    """Return each block's head and tail, tagged with the ``element`` they belong to. Element 0 is the array's opening."""
    head = "struct(before AS element, 0 AS start, first AS size)"
    tail = "struct(before + starts AS element, last AS start, bytes - last AS size)"
    return blocks_df.selectExpr("*", f"inline(array({head}, {tail}))").withColumns(
        {
            "offset": F.expr("offset + start"),
            "text": F.expr("substring(text, start + 1, size)"),
        }
    )


def _validate_file_structure(blocks_df: DataFrame, limits: ArrayLimits) -> DataFrame:
    """Flag files as ``sound`` if they pass the balance and element size checks, before any text is reassembled."""
    element_sizes_df = (
        _extract_boundary_fragments(blocks_df.where("balanced"))
        .groupBy("file_path", "element")
        .agg(F.sum("size").alias("size"))
    )
    is_within_limit = F.max("size") <= limits.element_bytes
    return element_sizes_df.groupBy("file_path").agg(
        is_within_limit.alias("sound"),
        F.when(~is_within_limit, TOO_LARGE).alias("reason"),
    )


def _build_array_chunks(blocks_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build a JSON array ``body`` for each chunk of elements, from ``before`` (exclusive) to ``through`` (inclusive).

    A chunk keeps its trailing comma, followed by an empty object as a placeholder for the next element. The
    parser therefore validates every byte of the file in its original context.
    """
    interior_expr = "string(substring(text, first + 1, last - first))"
    interior_df = blocks_df.where("starts > 1").selectExpr(
        *keep, "elements", "before", "before + starts - 1", interior_expr
    )
    boundary_groups = _extract_boundary_fragments(blocks_df).groupBy(
        *keep, "elements", F.expr("greatest(element - 1, 0)"), "element"
    )
    chunks_df = interior_df.union(
        boundary_groups.agg(_concat_by_offset(F.col("text")))
    ).toDF(*keep, "elements", "before", "through", "text")
    body_expr = (
        "IF(through > 0, '[', '') || text || IF(through < elements, '{}]', '') AS body"
    )
    return chunks_df.selectExpr(*keep, "before", "through", body_expr)


def _build_rejects(
    blocks_df: DataFrame,
    invalid_files_df: DataFrame,
    count_columns: Mapping[str, Column],
    limits: ArrayLimits,
) -> DataFrame:
    remaining_bytes = limits.reject_bytes - F.col("offset")
    invalid_blocks_df = lookup(
        blocks_df, invalid_files_df, ["file_path"], "left_semi"
    ).withColumns(
        {
            "quoted": F.when(
                remaining_bytes > 0, F.substring("text", 1, remaining_bytes.cast("int"))
            ),
            "text": F.col("text").cast("string"),
        }
    )
    truncated_text = F.make_valid_utf8(_concat_by_offset(F.col("quoted"))).alias("text")
    summaries_df = invalid_blocks_df.groupBy("file_path").agg(
        truncated_text,
        *(F.sum(count).alias(name) for name, count in count_columns.items()),
    )
    rejects_df = invalid_files_df.join(summaries_df, "file_path", "left").fillna(
        {"text": "", **dict.fromkeys(count_columns, 0)}
    )
    return rejects_df.select(*invalid_files_df.columns, "text", *count_columns)


def _concat_by_offset(text: Column) -> Column:
    """Return an aggregate that concatenates a group's non-null ``text`` values in ``offset`` order."""
    parts = F.collect_list(
        F.when(text.isNotNull(), F.struct("offset", text.cast("string").alias("text")))
    )
    return F.array_join(F.sort_array(parts)["text"], "")
