"""Remove substrings that also occur in an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but the subtree under each prefix can be built
independently, so suffixes are first counted by a short prefix. A prefix that occurs in only one document
cannot produce a duplicate, and its text is never shuffled. A prefix with few enough suffixes forms a
group whose subtree is built in a single task. The remaining, oversized groups are split by a longer
prefix, until the prefix spans a full window and is therefore a match in itself.

Hashes only determine which suffixes are grouped together. Duplicates are confirmed by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    apply_text_kernel,
    ragged_indices,
    row_sums,
    iter_batch_slices,
)
from fleetledger.llm.frames import left_join_as_struct, document_key, releasing_shuffles
from fleetledger.llm.spans import bind_once, total_span_length, merge_spans, span
from fleetledger.llm.suffix_trees import select_suffixes, find_repeats
from fleetledger.operators.joins import lookup, with_group_aggregates
from fleetledger.scratch import materialize, materialize_with_metrics

# Prefix length for each successive pass, in sixths of a window.
_PREFIX_LENGTH_SIXTHS = (1, 3, 5, 6)
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_SUFFIX_COLUMNS = ("prefix", "lead", "start", "stretch", "first_byte", "n_bytes")


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 50,
    group_size: int = 4096,
    output_col: str = "repeats",
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Each word is removed with its trailing whitespace; everything else is unchanged. Windows are matched
    against the original input, and repeats within a single document are kept. Adds the struct column
    ``output_col`` with the input's ``n_words``, ``n_removed``, and the maximal duplicate ``spans`` as
    ranges of word indices.

    All rows are preserved. A null text stays null and has no words. Rows with equal ids are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``group_size``, the maximum number of suffixes per subtree, bounds task memory and never affects the result.
    """
    with releasing_shuffles(documents.sparkSession):
        repeats = reduce(
            DataFrame.union,
            _find_repeats_by_prefix_length(documents, window, group_size),
        )
        repeat_span = span(F.col("start").cast("int"), F.col("end").cast("int"))
        merged_spans = materialize(
            repeats.groupBy("key").agg(
                merge_spans(F.collect_set(repeat_span)).alias("spans")
            )
        )

    spans = F.coalesce(F.col(output_col)["spans"], F.array())
    deduplicated = apply_text_kernel(
        _remove_spans, "text binary, n_words long", F.col("text"), spans
    )
    summary = F.struct(
        deduplicated["n_words"].alias("n_words"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
    )
    # Never broadcast the spans: they grow with the corpus and take ten times their stored size in memory.
    joined = left_join_as_struct(
        documents, document_key(), merged_spans.hint("merge"), output_col
    )
    return joined.withColumns(
        {
            "text": F.when(F.isnotnull("text"), deduplicated["text"].cast("string")),
            output_col: summary,
        }
    )


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def _find_repeats_by_prefix_length(
    documents: DataFrame, window: int, group_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of (key, start, end) that together cover every repeated window."""
    zero = F.lit(0).cast("long")
    segments = documents.where("doc_id IS NOT NULL").select(
        document_key().alias("key"), zero.alias("start"), zero.alias("stretch"), "text"
    )
    for prefix_length in sorted(
        {max(window * sixths // 6, 1) for sixths in _PREFIX_LENGTH_SIXTHS}
    ):
        shared_suffixes = _find_shared_suffixes(
            segments, window, prefix_length, group_size
        )
        suffixes, metrics = materialize_with_metrics(
            shared_suffixes, crowded=F.count_if("crowded")
        )
        yield _find_repeats_in_subtrees(suffixes.where("NOT crowded"), window)
        if not metrics["crowded"]:
            return

        # No prefix can split exact copies of a common passage. Emit them as repeats; only the earliest needs another pass.
        oversized = suffixes.where("crowded").withColumn(
            "text", normalise_whitespace(F.col("text").cast("string"))
        )
        with_earliest = materialize(
            with_group_aggregates(
                oversized, ["text"], F.min("key.doc_id").alias("earliest")
            )
        )
        end = F.col("start") + F.col("stretch") + F.size(F.split("text", " "))
        yield with_earliest.where("key.doc_id > earliest").select(
            "key", "start", end.alias("end")
        )
        segments = (
            with_earliest.where("key.doc_id = earliest")
            .select(*segments.columns)
            .distinct()
        )


def _find_shared_suffixes(
    segments: DataFrame, window: int, prefix_length: int, group_size: int
) -> DataFrame:
    """Return the suffixes whose prefix occurs in multiple documents, with their excerpts. ``crowded`` flags oversized groups."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            rows, columns = select_suffixes(chunk["text"], window, prefix_length)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "piece": chunk["start"].take(rows),
                    **columns,
                }
            )

    schema = ", ".join(
        [_KEY_SCHEMA, *(f"{column} long" for column in ("piece", *_SUFFIX_COLUMNS))]
    )
    suffixes = materialize(segments.mapInArrow(extract_suffixes, schema))
    prefix_stats = suffixes.groupBy("prefix").agg(
        (F.min("key.doc_id") < F.max("key.doc_id")).alias("shared"),
        (F.count("*") > group_size).alias("crowded"),
    )
    suffixes_by_segment = materialize(
        lookup(suffixes, prefix_stats.where("shared"), ["prefix"])
        .groupBy(F.struct("key", F.col("piece").alias("start")).alias("piece"))
        .agg(F.collect_set(F.struct(*_SUFFIX_COLUMNS, "crowded")).alias("suffixes"))
    )

    def with_excerpt(text: Column, suffix: Column) -> Column:
        return F.struct(
            *(suffix[column].alias(column) for column in ("prefix", "lead", "crowded")),
            *(
                (suffix[column] + F.col(column)).alias(column)
                for column in ("start", "stretch")
            ),
            F.substring(
                text,
                suffix["first_byte"].cast("int") + 1,
                suffix["n_bytes"].cast("int"),
            ).alias("text"),
        )

    text_bytes = F.col("text").cast("binary")
    excerpts = bind_once(
        text_bytes,
        lambda text: F.transform(
            "wanted.suffixes", lambda suffix: with_excerpt(text, suffix)
        ),
    )
    return left_join_as_struct(
        segments, F.struct("key", "start"), suffixes_by_segment, "wanted"
    ).select("key", F.inline(excerpts))


def _find_repeats_in_subtrees(suffixes: DataFrame, window: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_prefix(batches):
            leads, excerpt_starts, stretches = (
                batch[column].to_numpy() for column in ("lead", "start", "stretch")
            )
            rows, starts, ends = find_repeats(
                batch["text"], leads, batch["key"].field("doc_id").to_numpy(), window
            )
            ends += excerpt_starts[rows] + stretches[rows]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": excerpt_starts[rows] + starts,
                    "end": ends,
                }
            )

    partitioned = suffixes.repartition("prefix").sortWithinPartitions("prefix")
    return partitioned.mapInArrow(
        find_partition_repeats, f"{_KEY_SCHEMA}, start long, end long"
    )


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch prefix-sorted input so that no prefix spans two batches. Small subtrees share a batch and are built together."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        prefixes = batch["prefix"].to_numpy()
        if last_group_start := int(np.searchsorted(prefixes, prefixes[-1])):
            yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    spans_per_row = spans.value_lengths().to_numpy()
    flat_spans = spans.flatten()
    rows, _ = ragged_indices(spans_per_row)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_ends = (
        word_starts[words.bounds[rows] + flat_spans.field(field).to_numpy()]
        for field in ("start", "end")
    )
    byte_ends = np.minimum(byte_ends, words.byte_bounds[rows + 1])

    boundaries = np.concatenate(
        ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    lengths = np.diff(words.byte_bounds) - row_sums(
        byte_ends - byte_starts, counts_to_offsets(spans_per_row)
    )
    remaining_texts = to_binary_array(
        words.data[keep_mask], counts_to_offsets(lengths)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [remaining_texts, words.counts], ["text", "n_words"]
    )
