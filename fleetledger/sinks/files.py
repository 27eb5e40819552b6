"""CSV, JSON and plain Parquet writers. All of them fail if the output path exists rather than overwrite it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from fleetledger.filesystem import HadoopFolder
from fleetledger.session import SHUFFLE_PARTITIONS
from fleetledger.sinks.disk_folders import write_partitioned_text

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default timestamp format truncates to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Text output may be edited by hand. On a local disk Hadoop would write a hidden checksum file for each
# output file, and then fail to read the file after an edit. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` on ``rows`` and return the row count, without a second pass over the data."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def write_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    folder_per: str | None = None,
) -> int:
    """Write ``columns`` as CSV files whose rows are sorted by ``order`` when read in file name order.

    With ``folder_per``, the output is partitioned by that column; a large partition still spans
    multiple files. If ``order`` is empty, the existing row order is preserved. Returns the row count.
    """
    if folder_per:
        if (
            target := HadoopFolder(rows.sparkSession, path).on_disk
        ) and not target.exists():
            return _write_local_csv(rows, target, columns, order, folder_per)
        ordered_df = (
            sort_for_partitioned_write(rows, folder_per, order) if order else rows
        ).select(folder_per, *columns)
    else:
        ordered_df = (rows.orderBy(*order) if order else rows).select(*columns)
    return write_and_count(
        ordered_df,
        lambda df: make_text_writer(df, folder_per).options(**CSV_OPTIONS).csv(path),
    )


def sort_for_partitioned_write(
    rows: DataFrame, folder_per: str, order: Sequence[str]
) -> DataFrame:
    """Sort each output partition by ``order``. Opening files dominates for small ones, so spread them over all tasks."""
    repartitioned_df = rows.repartitionByRange(
        get_write_parallelism(rows), F.hash(folder_per), folder_per, *order
    )
    return repartitioned_df.sortWithinPartitions(folder_per, *order)


def write_json_lines(
    rows: DataFrame, path: str, folder_per: str | None = None, **options: object
) -> None:
    """Write one JSON document per row, including null fields, optionally partitioned by ``folder_per``."""
    make_text_writer(rows, folder_per).options(
        ignoreNullFields="false", **JSON_OPTIONS, **options
    ).json(path)


def make_text_writer(rows: DataFrame, folder_per: str | None = None) -> DataFrameWriter:
    writer = rows.write.options(**_NO_CHECKSUM_OPTIONS)
    return writer.partitionBy(folder_per) if folder_per else writer


def get_write_parallelism(rows: DataFrame) -> int:
    """Return an explicit task count for writing many files, which adaptive execution will not coalesce."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 1),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(rows: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return ``total_size / size_per_task`` rounded up, with :func:`get_write_parallelism` as the minimum."""
    return max(get_write_parallelism(rows), -(-total_size // size_per_task))


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_local_csv(
    rows: DataFrame,
    target: Path,
    columns: Sequence[str],
    order: Sequence[str],
    folder_per: str,
) -> int:
    if order:
        sorted_df = sort_for_partitioned_write(rows, folder_per, order)
    else:
        sorted_df = rows.withColumn(
            "_place", F.monotonically_increasing_id()
        ).sortWithinPartitions(folder_per, "_place")
    header = (
        rows.sparkSession.range(1, numPartitions=1)
        .select(_format_csv_line(*map(F.lit, columns)))
        .first()[0]
    )
    return write_partitioned_text(
        sorted_df,
        target,
        folder_per,
        _format_csv_line(*map(F.col, columns)),
        header,
        ".csv",
    )


def _format_csv_line(*values: Column) -> Column:
    """Format a row the way Spark's CSV writer does. A single-column row containing null produces no output."""
    line = F.concat(F.to_csv(F.struct(*values), CSV_OPTIONS), F.lit("\n"))
    return (
        line if len(values) > 1 else F.when(values[0].isNotNull(), line).otherwise("")
    )
