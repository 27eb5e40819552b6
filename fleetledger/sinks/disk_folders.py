"""Partitioned text output, written by tasks directly to a local or mounted disk.

Without its native library, Hadoop spawns a ``chmod`` process for every directory and file it creates on such a
disk, and the Spark driver then commits the directories one by one. For small files this overhead dominates the
write. The output layout matches Spark's ``partitionBy``, so Spark reads it back as a single table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.filesystem import ManagedFolder

# Match Spark's encoding of partition values in directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(rb"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = b"__HIVE_DEFAULT_PARTITION__"

RecordBatches = Iterator[pa.RecordBatch]


def write_partitioned_text(
    df: DataFrame,
    target: Path,
    partition_col: str,
    text: Column,
    header: str,
    suffix: str,
) -> int:
    """Write each row's ``text`` under ``target/<partition_col>=<value>/`` and return the row count.

    Within a Spark partition, rows with the same value must be contiguous; they form one file that starts with ``header``.
    ``target`` must not exist. It is created atomically once all files are written, and is not created on failure.
    """
    text_df = df.select(
        F.col(partition_col).cast("string").cast("binary"), text.cast("binary")
    ).toDF("value", "text")
    staging_folder = ManagedFolder(df.sparkSession, f"file:{target.parent}", "_draft")
    staging_path = target.with_name(staging_folder.name)
    staging_path.mkdir(parents=True)
    try:
        task_counts = text_df.mapInArrow(
            _make_partition_writer(staging_path, partition_col, header, suffix),
            "rows long",
        ).collect()
        (staging_path / "_SUCCESS").touch()
        if target.exists():
            raise FileExistsError(target)
        staging_path.rename(target)
    except BaseException:
        staging_folder.delete()
        raise
    return sum(task_count.rows for task_count in task_counts)


def _make_partition_writer(
    root: Path, partition_col: str, header: str, suffix: str
) -> Callable[[RecordBatches], RecordBatches]:
    """Return an idempotent task writer: files are named by input position and renamed into place once complete."""

    def escape_path_name(name: bytes) -> str:
        return os.fsdecode(
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: b"%%%02X" % ord(match[0]), name)
        )

    def write_partition(batches: RecordBatches) -> RecordBatches:
        task_context, row_count = TaskContext.get(), 0
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_index, (value, group) in enumerate(groupby(rows, itemgetter(0))):
            # Distinct values can share a directory: null and "", or case variants on a case-insensitive file system.
            file_name = (
                f"part-{task_context.partitionId():05d}-{file_index:07d}{suffix}"
            )
            partition_dir = (
                root
                / f"{escape_path_name(partition_col.encode())}={escape_path_name(value or _HIVE_DEFAULT_PARTITION)}"
            )
            partition_dir.mkdir(exist_ok=True)
            temp_path = (
                partition_dir / f".{file_name}.{task_context.taskAttemptId()}.draft"
            )
            with temp_path.open("xb") as file:
                file.write(header.encode())
                for _, text in group:
                    file.write(text)
                    row_count += 1
            temp_path.replace(partition_dir / file_name)
        yield pa.record_batch([pa.array([row_count], pa.int64())], ["rows"])

    return write_partition
