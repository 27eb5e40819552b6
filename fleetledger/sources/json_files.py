"""Readers for landed JSON in two formats: one document per line (JSON Lines) and one document per file.

Each whole-file document is parsed by a single task, which suits feeds made up of many small files, such
as one per site or per result page. Use :mod:`fleetledger.sources.json_arrays` for arrays of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.filesystem import list_scan_files
from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_array_with_sentinel,
    extract_validated_objects,
)
from fleetledger.scratch import materialize
from fleetledger.sinks.files import make_text_writer, get_write_parallelism

MALFORMED = "malformed"
FILE_COLUMNS = ("file_id", "file_path")


class Scan(NamedTuple):
    """Result of reading a feed: typed ``rows``, and ``rejects`` with the source, reason and text of invalid input."""

    rows: DataFrame
    rejects: DataFrame


def scan_lines(
    spark: SparkSession, path: str, schema: str, required: Sequence[str]
) -> Scan:
    """Read JSON Lines and materialize the result so that downstream jobs do not parse it again.

    Lines that do not match ``schema`` or are missing a ``required`` value are rejected. Rejects have the
    ``required`` columns plus ``file_path``, ``reason`` and ``text``.
    """
    lines_df = (
        spark.read.schema(f"{schema}, _corrupt_record string")
        .options(**STRICT_JSON_OPTIONS)
        .json(path)
    )
    columns = [column for column in lines_df.columns if column != "_corrupt_record"]
    reason = _reject_reason(F.col("_corrupt_record").isNotNull(), required)
    text = F.coalesce("_corrupt_record", F.to_json(F.struct(*columns)))
    reject_details = F.struct(
        F.col("_metadata.file_path"), reason.alias("reason"), text.alias("text")
    )
    parsed_df = materialize(
        lines_df.select(
            *columns, F.when(reason.isNotNull(), reject_details).alias("problem")
        )
    )
    return Scan(
        rows=parsed_df.where("problem.reason IS NULL").drop("problem"),
        rejects=parsed_df.where("problem.reason IS NOT NULL").select(
            *required, "problem.*"
        ),
    )


def write_body_files(files_df: DataFrame, path: str) -> None:
    """Write each row's ``body`` to a separate file under ``shard=<n>/file_id=<id>/``.

    Sharding keeps directories small and lets readers list files with one task per shard
    rather than one per file.
    """
    num_partitions = get_write_parallelism(files_df)
    shard = F.pmod(F.xxhash64("file_id"), F.lit(8 * num_partitions))
    bodies_df = files_df.select(shard.alias("shard"), "file_id", "body").repartition(
        num_partitions, "shard"
    )
    make_text_writer(bodies_df).partitionBy("shard", "file_id").text(path)


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List ``file_path``, ``size`` and ``modified`` (null for empty files) under ``paths`` without opening any file."""
    scan_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
    )
    metadata_df = scan_df.select(
        source_path(),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )
    return (
        get_scan_file_paths(scan_df)
        .join(metadata_df.coalesce(get_write_parallelism(scan_df)), "file_path", "left")
        .fillna({"size": 0})
    )


def get_scan_file_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of a scan, normalized to match :func:`source_path`."""
    return list_scan_files(scan_df).select(normalize_file_uri(F.col("file_path")))


def read_bodies(
    spark: SparkSession, paths: str | list[str], may_be_empty: bool = True
) -> DataFrame:
    """Read each file under ``paths`` into one row of (file_id, file_path, body).

    ``file_id`` is parsed from the parent ``file_id=<id>`` directory, or null if there is none. Spark
    skips zero-byte files, so they are added from the file listing when ``may_be_empty`` is set.
    """
    scan_df = spark.read.schema("body string").text(
        paths, wholetext=True, recursiveFileLookup=True
    )
    files_df = scan_df.select(source_path(), "body")
    if may_be_empty:
        files_df = files_df.union(
            get_scan_file_paths(scan_df)
            .join(files_df, "file_path", "left_anti")
            .withColumn("body", F.lit(""))
        )
    file_id = F.regexp_extract("file_path", r"/file_id=(-?[0-9]+)/[^/]*\z", 1).try_cast(
        "long"
    )
    return files_df.select(file_id.alias("file_id"), "*")


def wrap_lines_as_arrays(lines_df: DataFrame) -> DataFrame:
    """Wrap each ``body`` of a text scan in a single-element array so that lines can use the whole-file parser.

    Drops blank lines. Adds ``file_path`` and ``line``, a sort key that preserves line order however the file is split.
    """
    line_key = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    wrapped_body = F.concat(F.lit("["), "body", F.lit("]"))
    non_blank_df = lines_df.where(F.col("body").rlike(r"\S"))
    return non_blank_df.withColumns(
        {"file_path": source_path(), "line": line_key, "body": wrapped_body}
    )


def source_path() -> Column:
    """Return the normalized ``file_path`` of a row's source file."""
    return normalize_file_uri(F.col("_metadata.file_path"))


def explode_array_objects(
    files_df: DataFrame, fields: str | None = None, keep: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Explode each file's array into one row of (``keep``, position, object) per object. Positions are 1-based.

    Objects are structs of ``fields``, or maps if no fields are given. A file whose ``body`` is not a single
    valid JSON array of objects produces one row with a null position and its ``malformed_body``.
    """
    body = F.col("body")
    parsed_df = files_df.withColumn(
        "parsed", evaluate_once(parse_array_with_sentinel(body, fields))
    )
    validated_df = parsed_df.withColumn(
        "objects", extract_validated_objects(F.col("parsed"), body)
    )
    # Compute this before the explode. In the same projection, every exploded row would carry a copy of the whole file.
    validated_df = validated_df.withColumn(
        "malformed_body", F.when(F.isnull("objects"), F.coalesce(body, F.lit("")))
    )
    exploded_df = validated_df.selectExpr(
        *keep, "malformed_body", "posexplode_outer(objects) AS (index, object)"
    )
    return exploded_df.where(
        "index IS NOT NULL OR malformed_body IS NOT NULL"
    ).selectExpr(*keep, "index + 1 AS position", "object", "malformed_body")


def parse_arrays(
    files_df: DataFrame,
    fields: str,
    columns: Sequence[Column],
    required: Sequence[str] = (),
    keep: Sequence[str] = FILE_COLUMNS,
) -> DataFrame:
    """Parse files that each contain a JSON array and select ``columns`` from each ``object``.

    ``reason`` and ``text`` are set on the single row produced by a malformed file, and on objects with
    a null ``required`` column.
    """
    reason = _reject_reason(F.col("position").isNull(), required)
    text = F.when(reason.isNotNull(), F.coalesce("malformed_body", F.to_json("object")))
    typed_df = explode_array_objects(files_df, fields, keep).select("*", *columns)
    return typed_df.withColumns({"reason": reason, "text": text}).drop(
        "object", "malformed_body"
    )


def split_rejects(
    parsed_df: DataFrame, source_columns: Sequence[str] = (*FILE_COLUMNS, "position")
) -> Scan:
    """Split the output of :func:`parse_arrays` into valid rows and rejects, materializing it to parse only once."""
    materialized_df = materialize(parsed_df, compression="zstd")
    return Scan(
        rows=materialized_df.where("reason IS NULL").drop("reason", "text"),
        rejects=materialized_df.where("reason IS NOT NULL").select(
            *source_columns, "reason", "text"
        ),
    )


def normalize_file_uri(uri: Column) -> Column:
    """Normalize a URI without a host to the ``file:/a`` form, since Spark also reports it as ``file:///a``."""
    return F.regexp_replace(uri, r"\A([^:/]+):///", "$1:/").alias("file_path")


def _reject_reason(is_malformed: Column, required: Sequence[str]) -> Column:
    reason = F.when(is_malformed, MALFORMED)
    for column in required:
        reason = reason.when(F.col(column).isNull(), f"no valid {column}")
    return reason
