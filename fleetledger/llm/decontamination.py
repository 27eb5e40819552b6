"""Detect test-set contamination in training text by n-gram overlap, using only Spark built-ins.

The test items' n-grams are broadcast as a hash table, which is probed with every sliding window of every
document during the scan. Matches are verified against the actual words to rule out hash collisions, and
only matches are shuffled. Items often share a prompt, so a match refers to its list of item ids by digest.

For matching, A-Z are lower-cased, and a word is a run of ASCII letters, ASCII digits and non-ASCII
characters. An item shorter than an n-gram is treated as a single n-gram, unless it has no words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.frames import (
    left_join_as_struct,
    document_key,
    or_empty,
    unused_column_name,
)
from fleetledger.llm.spans import (
    bind_once,
    total_span_length,
    span_gaps,
    merge_spans,
    span,
)
from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize, materialize_with_metrics

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for n-gram contamination detection.

    A document is contaminated if matching n-grams of ``gram_words`` words cover at least
    ``min_hit_percent`` of its words. If the n-grams exceed ``broadcast_bytes``, they are hash-partitioned
    into tables of about that size, and the documents are scanned once per table.
    """

    gram_words: int = 13
    min_hit_percent: int = 5
    broadcast_bytes: int = 128 * 2**20


def with_contamination(
    documents: DataFrame,
    test_items: DataFrame,
    matching: DecontaminationConfig = DecontaminationConfig(),
    name: str = "contamination",
) -> DataFrame:
    """Add a struct column describing each document's overlap with ``test_items`` (item_id, text).

    Its fields are ``n_words``, ``n_hit``, ``spans`` (the matched words, as disjoint ranges of word indices),
    ``item_ids`` (sorted and distinct) and ``contaminated``. Null and empty texts have no words and are
    never contaminated; with no test items, no document is. Each row gets the result for its own text, even
    if its id is null or duplicated. Items with a null id are reported as a single null, sorted first.
    """
    word_count_col = unused_column_name(documents, f"{name}_words")
    with_word_count = documents.withColumn(
        word_count_col,
        F.regexp_count(or_empty("text"), F.lit(f"[^{_SEPARATORS}]+")).cast("long"),
    )
    match_struct = F.col(name)
    n_hit = F.coalesce(match_struct["n_hit"], F.lit(0))
    result = F.struct(
        F.col(word_count_col).alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce(match_struct["spans"], F.array()).alias("spans"),
        F.coalesce(match_struct["item_ids"], F.array()).alias("item_ids"),
        F.coalesce(match_struct["contaminated"], F.lit(False)).alias("contaminated"),
    )
    matches = _find_matches_with_item_ids(documents, test_items, matching)
    return (
        left_join_as_struct(with_word_count, document_key(), matches, name)
        .withColumn(name, result)
        .drop(word_count_col)
    )


def drop_contaminated_documents(
    documents: DataFrame,
    test_items: DataFrame,
    matching: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` flags as contaminated, leaving the rest unchanged."""
    match_col = unused_column_name(documents, "hits")
    contaminated = (
        _find_matches(documents, test_items, matching)
        .where("contaminated")
        .select("key", "contaminated")
    )
    return (
        left_join_as_struct(documents, document_key(), contaminated, match_col)
        .where(F.isnull(match_col))
        .drop(match_col)
    )


def remove_contaminated_spans(
    documents: DataFrame,
    test_items: DataFrame,
    matching: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``. All rows and nulls are preserved."""
    match_col = unused_column_name(documents, "hits")
    text = F.col("text")

    def drop_matched_words(words: Column) -> Column:
        unmatched_spans = F.filter(
            span_gaps(F.col(match_col)["spans"], F.size(words)),
            lambda gap: gap["start"] < gap["end"],
        )
        indices = F.flatten(
            F.transform(
                unmatched_spans, lambda gap: F.sequence(gap["start"], gap["end"] - 1)
            )
        )
        return F.transform(indices, lambda index: words[index])

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned_text = F.when(F.isnull(match_col), text).otherwise(
        F.concat(
            leading_separators, F.array_join(bind_once(words, drop_matched_words), "")
        )
    )
    return (
        left_join_as_struct(
            documents,
            document_key(),
            _find_matches(documents, test_items, matching),
            match_col,
        )
        .withColumn("text", cleaned_text)
        .drop(match_col)
    )


def normalised_words(text: Column) -> Column:
    lowercased = F.translate(
        or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.filter(F.split(lowercased, f"[{_SEPARATORS}]+"), lambda word: word != "")


def _find_matches(
    documents: DataFrame, test_items: DataFrame, matching: DecontaminationConfig
) -> DataFrame:
    """Return one row per distinct document with at least one n-gram match."""
    grams = _extract_item_ngrams(
        test_items.select("text"), matching.gram_words
    ).distinct()
    return _match_ngrams(
        documents, grams.withColumn("owners", F.lit(None).cast("binary")), matching
    )


def _find_matches_with_item_ids(
    documents: DataFrame, test_items: DataFrame, matching: DecontaminationConfig
) -> DataFrame:
    """Like :func:`_find_matches`, but add ``item_ids``, looked up once per document and distinct ``owners`` digest."""
    item_ids = F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
        "item_ids"
    )
    ids_by_gram = (
        _extract_item_ngrams(test_items.select("item_id", "text"), matching.gram_words)
        .groupBy("gram", "width")
        .agg(item_ids)
    )
    grams = materialize(
        ids_by_gram.withColumn("owners", F.unhex(F.md5(F.to_json("item_ids"))))
    )
    matches = _match_ngrams(documents, grams.drop("item_ids"), matching)

    ids_by_digest = grams.select("owners", "item_ids").distinct()
    matched_ids = lookup(
        matches.select("key", F.explode("owners").alias("owners")),
        ids_by_digest,
        ["owners"],
        "left",
    )
    merged_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    return materialize(
        matches.drop("owners").join(matched_ids.groupBy("key").agg(merged_ids), "key")
    )


def _match_ngrams(
    documents: DataFrame, grams: DataFrame, matching: DecontaminationConfig
) -> DataFrame:
    estimated_row_bytes = 96 + F.octet_length("gram")
    grams, metrics = materialize_with_metrics(
        grams, bytes=F.sum(estimated_row_bytes), widths=F.collect_set("width")
    )
    num_buckets = math.ceil((metrics["bytes"] or 1) / matching.broadcast_bytes)
    widths = sorted(metrics["widths"]) or [matching.gram_words]
    hashes = F.array(*_ngram_hashes(F.split("gram", " "), F.lit(0), widths))
    grams = grams.withColumn(
        "hash",
        F.element_at(
            hashes, F.array_position(F.lit(widths), F.col("width")).cast("int")
        ),
    )
    bucket_matches = [
        materialize(
            _scan(
                documents,
                grams.where(F.pmod("hash", F.lit(num_buckets)) == bucket),
                widths,
            )
        )
        for bucket in range(num_buckets)
    ]
    document_matches = (
        reduce(DataFrame.union, bucket_matches)
        .groupBy("key", "n_words")
        .agg(
            merge_spans(F.collect_set("span")).alias("spans"),
            F.collect_set("owners").alias("owners"),
        )
        .withColumn("n_hit", total_span_length(F.col("spans")))
    )
    is_contaminated = 100 * F.col("n_hit") >= matching.min_hit_percent * F.col(
        "n_words"
    )
    return materialize(document_matches.withColumn("contaminated", is_contaminated))


def _extract_item_ngrams(test_items: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each item's text into one row per ``gram``, with its ``width`` and the item's other columns."""
    other_cols = [name for name in test_items.columns if name != "text"]
    tokenized = test_items.select(
        *other_cols, normalised_words(F.col("text")).alias("words")
    ).where("size(words) > 0")
    width = F.least(F.size("words"), F.lit(ngram_size))
    starts = F.sequence(F.lit(0), F.size("words") - width)
    grams = F.transform(
        starts, lambda start: _ngram_text(F.col("words"), start, width, ngram_size)
    )
    with_grams = tokenized.select(
        *other_cols, width.alias("width"), grams.alias("grams")
    )
    # With a plain explode, Spark infers a filter that would re-tokenize the text for every word of every n-gram.
    return with_grams.select(
        *other_cols, "width", F.explode_outer("grams").alias("gram")
    )


def _ngram_text(words: Column, start: Column, width: Column, max_width: int) -> Column:
    return F.concat_ws(
        " ",
        *(
            F.when(width > offset, F.get(words, start + offset))
            for offset in range(max_width)
        ),
    )


def _ngram_hashes(words: Column, start: Column, widths: Sequence[int]) -> list[Column]:
    return [
        F.xxhash64(*(F.get(words, start + offset) for offset in range(width)))
        for width in widths
    ]


def _scan(documents: DataFrame, grams: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return every verified occurrence of ``grams`` in ``documents``.

    The scan runs as a single whole-stage codegen loop, so windows are never copied.
    """
    words, start = F.col("words"), F.col("start")
    tokenized = documents.select(
        document_key().alias("key"), normalised_words(F.col("text")).alias("words")
    )
    exploded = tokenized.select("*", F.posexplode_outer(words).alias("start", "word"))
    windows = exploded.withColumn(
        "hash", F.explode_outer(F.array(*_ngram_hashes(words, start, widths)))
    )
    is_exact_match = _ngram_text(words, start, F.col("width"), max(widths)) == F.col(
        "gram"
    )
    verified = windows.join(F.broadcast(grams), "hash").where(is_exact_match)
    match_span = span(start, start + F.col("width"))
    return verified.select(
        "key",
        F.size(words).cast("long").alias("n_words"),
        match_span.alias("span"),
        "owners",
    )
