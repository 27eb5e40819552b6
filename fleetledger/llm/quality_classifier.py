"""Train a text quality classifier on labelled documents and score a corpus with it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import apply_text_kernel
from fleetledger.llm.byte_network import ByteNetwork, fit
from fleetledger.llm.frames import document_key, or_empty


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to ``labels`` (doc_id, label), where a label is 1 for good and 0 for bad.

    The full text is the only feature. The training set is a deterministic random sample of the labelled
    documents, limited to ``max_examples`` rows and ``max_bytes`` of text. Null labels and null ids are
    ignored, multiple labels for one id are averaged, and duplicate documents count once.
    With no training examples, the network scores every text 0.5.
    """
    targets = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample_key = F.xxhash64(document_key(), F.lit(seed))
    keyed = documents.select(
        "doc_id", sample_key.alias("draw"), or_empty("text").alias("text")
    )
    candidates = (
        keyed.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .distinct()
        .join(targets, "doc_id")
    )

    labels_by_key, remaining_bytes = {}, max_bytes
    for example in candidates.orderBy("draw").take(max_examples):
        if example.bytes <= remaining_bytes:
            labels_by_key[example.draw], remaining_bytes = (
                example.label,
                remaining_bytes - example.bytes,
            )

    sampled_keys = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(labels_by_key), pa.int64())})
    )
    sample = keyed.join(F.broadcast(sampled_keys), "draw", "left_semi").select(
        "draw", F.col("text").cast("binary")
    )
    texts_by_key = dict(sample.distinct().collect())
    return fit(
        [bytes(texts_by_key[key]) for key in labels_by_key],
        np.array(list(labels_by_key.values())),
        seed=seed,
    )


def with_quality_score(
    documents: DataFrame, network: ByteNetwork, name: str = "score"
) -> DataFrame:
    """Add the predicted probability that each row's full ``text`` is good quality, without a shuffle.

    Null text is scored as empty text. Rows are scored independently, so ids, duplicates and other columns
    do not affect the score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(texts.cast(pa.large_binary()).to_pylist())
        )

    return documents.withColumn(
        name, apply_text_kernel(score_batch, "double", or_empty("text"))
    )
