"""Read an inbox directory as a stream and apply its micro-batches to a store exactly once."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetledger.filesystem import HadoopFolder
from fleetledger.scratch import scratch_scope
from fleetledger.session import (
    SHUFFLE_PARTITIONS,
    auto_shuffle_partitions,
    shuffles_of_at_least,
    tasks_of_at_most,
    unless_configured,
)
from fleetledger.sinks.store import Store

# Number of chunks a backfill splits its input into. The stream is restarted for each chunk.
DELIVERIES = 3

# Compressed input size per task. Package lists need about 30x as much memory once decoded.
_TASK_BYTES = 8 * 2**20

# Effectively disables maxFileAge. By default, Spark skips files over a week older than the newest it has seen.
_NO_AGE_LIMIT = "36500000d"

# The default state store keeps all state on the executor heap. RocksDB keeps it on disk and checkpoints only changes.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep write buffers small: they are allocated off-heap per partition, and large state has many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def make_inbox_reader(
    spark: SparkSession, schema: str | StructType, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader for all new files regardless of modification time, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream.

    Streaming state cannot be repartitioned later. Without ``max_files``, a backlog is therefore processed in
    batches of whole files, capped at twice the task input size per shuffle partition.

    A path containing glob characters fails the stream, because Spark would read the batch's files more than once.
    """
    uri = F.col("_metadata.file_path")
    glob_check = F.assert_true(
        ~uri.rlike(r"\*|%(3F|5[B-D]|7[BD])"),
        F.concat(uri, F.lit(" looks like a pattern")),
    )
    reader = make_inbox_reader(spark, schema, max_files)
    if not max_files:
        with auto_shuffle_partitions(spark):
            reader = reader.option(
                "maxBytesPerTrigger",
                2 * _TASK_BYTES * int(spark.conf.get(SHUFFLE_PARTITIONS)),
            )
    return reader.parquet(path).where(glob_check.isNull())


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input size per task so large batches get more tasks. Start and await the stream inside this context."""
    return tasks_of_at_most(spark, _TASK_BYTES)


def make_triggered_writer(
    stream_df: DataFrame, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if it is unset."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch inside a ``store`` transaction.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with the
    batch's writes, so a committed batch is skipped and a failed one leaves no partial output.
    Scratch tables are cleaned up after each batch.
    """
    batch_id_key = f"{name} batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction():
            last_batch_id = store.mark(batch_id_key)
            if last_batch_id is None or batch_id > last_batch_id:
                process_batch(batch_df)
                store.set_mark(batch_id_key, batch_id)
            elif batch_id == last_batch_id:
                # Upstream stateful operators only commit their state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name} is at batch {batch_id}, but the store at {last_batch_id}"
                )

    with auto_shuffle_partitions(stream_df.sparkSession), unless_configured(
        stream_df.sparkSession, _STATE_ON_DISK
    ):
        return (
            make_triggered_writer(stream_df, store, name, every)
            .outputMode("update")
            .foreachBatch(process_batch_once)
            .start()
        )


def start_timed_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, for streams whose state requires strictly increasing batch timestamps.

    Spark logs a batch's timestamp before running it and reuses it on every replay, so a batch planned while the
    clock is behind would fail permanently. This function therefore raises until the clock has caught up.
    """
    batch_time_key = f"{name} time"
    if (lag_seconds := (store.mark(batch_time_key) or 0) - time.time()) >= 0:
        raise RuntimeError(
            f"the clock is {lag_seconds:.1f} s behind the last batch of {name}; start again after that"
        )

    def record_time_and_process(batch_df: DataFrame) -> None:
        store.set_mark(batch_time_key, time.time())
        process_batch(batch_df)

    return start_foreach_batch(stream_df, store, name, record_time_and_process, every)


class ReplaySource(NamedTuple):
    """A static ``table`` to replay into the ``inbox`` directory, ordered by the integer column ``arrival``."""

    table: DataFrame
    arrival: Column
    inbox: str

    def deliveries(self, count: int) -> list[DataFrame]:
        range_df = self.table.agg(
            F.min(self.arrival).alias("first"), F.max(self.arrival).alias("last")
        )
        first, last = range_df.fillna(0).first()
        boundaries = [first + (last + 1 - first) * i // count for i in range(count + 1)]
        return [
            self.table.where(self.arrival.between(low, high - 1))
            for low, high in pairwise(boundaries)
        ]

    def stream(self) -> DataFrame:
        return read_inbox(self.table.sparkSession, self.inbox, self.table.schema)


def replay_feeds(
    sources: Sequence[ReplaySource],
    start: Callable[..., StreamingQuery],
    deliveries: int = DELIVERIES,
) -> None:
    """Backfill a streaming job. ``start`` takes one stream per source and launches the job.

    Rows are written to each inbox in ``deliveries`` chunks. After each chunk, the job restarts from its
    checkpoint and processes all available input, as a scheduled deployment would. The number of shuffle
    partitions is increased if the chunk size requires it.
    """
    spark = sources[0].table.sparkSession
    write_options = {"parquet.block.size": _TASK_BYTES // 2}
    for chunk_number, chunks in enumerate(
        zip(*(source.deliveries(deliveries) for source in sources), strict=True),
        start=1,
    ):
        for source, chunk_df in zip(sources, chunks, strict=True):
            chunk_df.write.mode("append").options(**write_options).parquet(source.inbox)
        avg_chunk_bytes = (
            sum(
                HadoopFolder(spark, source.inbox).size_in_bytes(".")
                for source in sources
            )
            // chunk_number
        )
        with limit_task_size(spark):
            with shuffles_of_at_least(spark, avg_chunk_bytes // _TASK_BYTES + 1):
                query = start(*(source.stream() for source in sources))
            query.awaitTermination()
