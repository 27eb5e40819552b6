"""Monitor the landing directory: count the total and malformed files that each feed delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.dates import MICROS_PER_HOUR
from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.json_text import (
    parse_array_with_sentinel,
    extract_validated_objects,
)
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store
from fleetledger.streaming.batches import start_foreach_batch
from fleetledger.streaming.live_counts import increment_counts


def feed_health(store: Store) -> KeyedTable:
    return KeyedTable(store, "feed_health", ["feed", "hour"])


def watch_feeds(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`feed_health`: file, object and malformed file counts per feed and UTC hour of receipt.

    Each batch increments the stored counts, so files are counted no matter how late they arrive.
    """
    table = feed_health(store)
    body = F.col("body")
    received_micros = F.unix_micros("received_at")
    parsed_df = files.withColumn(
        "parsed", evaluate_once(parse_array_with_sentinel(body, None))
    )
    counts_df = parsed_df.withColumn(
        "objects", F.array_size(extract_validated_objects(F.col("parsed"), body))
    ).select(
        "feed",
        F.timestamp_micros(
            received_micros - F.pmod(received_micros, F.lit(MICROS_PER_HOUR))
        ).alias("hour"),
        F.lit(1).alias("files"),
        F.isnull("objects").cast("int").alias("malformed"),
        F.zeroifnull("objects").alias("objects"),
    )
    return start_foreach_batch(
        counts_df,
        store,
        table.name,
        lambda batch_df: increment_counts(table, batch_df),
        every,
    )
