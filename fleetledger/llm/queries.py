"""Queries that run each operator over a full table in ``data_dir`` and return a compact report."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import secrets
from fleetledger.llm.chat_format import ChatTemplate, format_conversations
from fleetledger.llm.decontamination import with_contamination
from fleetledger.llm.frames import or_empty, releasing_shuffles
from fleetledger.llm.id_digests import compute_id_list_digests
from fleetledger.llm.language_id import fit_language_model, with_language
from fleetledger.llm.manifest import build_manifest
from fleetledger.llm.mixing import MixConfig, allocate_copies, round_robin_weights
from fleetledger.llm.near_dedup import with_duplicate_class
from fleetledger.llm.prefix_trie import build_prefix_trie
from fleetledger.llm.quality_classifier import train_classifier, with_quality_score
from fleetledger.llm.quality_rules import with_quality_verdicts, text_signals
from fleetledger.llm.reply_trees import turns_to_messages
from fleetledger.llm.substring_dedup import (
    remove_duplicate_substrings,
    normalise_whitespace,
)
from fleetledger.llm.token_counts import Vocabulary, with_token_counts
from fleetledger.llm.warc_captures import assemble_captures, resolve_revisits
from fleetledger.llm.warc_files import (
    extract_header_field,
    read_records,
    write_archives,
)
from fleetledger.scratch import new_job_path, materialize

TRAINING_MIX = MixConfig(round_robin_weights(5, 2, 1), volume=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat chat logs, then report sizes and digests of the parsed turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    parsed = format_conversations(turns_to_messages(turns), template).withColumns(
        {
            "turns": template.turns(formatted),
            "loss": template.loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and their spans, without exposing the secret values."""

    def format_spans(findings: Column) -> Column:
        span_strings = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(span_strings, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", secrets.find_secrets(F.col("text")).alias("found")
    ).select(
        "doc_id",
        *map(count_findings, secrets.SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        count_findings(secrets.ENTROPY_KIND),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, failed rules, host verdict (by source) and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    signals_df = documents.select(
        "doc_id",
        F.col("source").alias("host"),
        text_signals(F.col("text")).alias("signals"),
    )
    return with_quality_verdicts(materialize(signals_df)).selectExpr(
        "doc_id",
        *(
            f"signals.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        "arrays_overlap(broken_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
        "host_verdict.failure_rate AS host_failure_rate",
        "host_verdict.rejected AS host_rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches.

    A null item id counts towards ``n_items`` but has no string form, so it is omitted from the digest.
    """
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(documents, items, name="found").selectExpr(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "bigint(size(found.item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(found.item_ids AS array<string>)), ','), 256) AS items_sha256",
        "found.contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document duplicate passages in earlier ones, and a digest of the remaining words."""
    normalised_text = normalise_whitespace(or_empty("text"))
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier and score each document. The labels of a fifth of the ids are held out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return with_quality_score(documents, train_classifier(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read those back to report each page's record type, payload size and digest."""
    archive_dir = new_job_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    with releasing_shuffles(spark):
        records = materialize(
            read_records(spark, archive_dir, payloads=False).drop(
                "payload", "http_head"
            )
        )
        captures = materialize(assemble_captures(records))

    page_id = (
        extract_header_field(F.get("metadata", 0)["fields"], "page-id")
        .cast("long")
        .alias("page_id")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        captures, page_id, *(F.col(f"response.{name}") for name in payload_cols)
    ).select(
        page_id,
        *(
            F.coalesce(f"original.{name}", f"response.{name}").alias(name)
            for name in payload_cols
        ),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's class of exact and near duplicates, identified by its smallest ``doc_id``."""
    return with_duplicate_class(read_table(spark, data_dir, "documents")).select(
        "doc_id", "duplicates.class_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return allocate_copies(
        read_table(spark, data_dir, "documents"), TRAINING_MIX
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Per document, its bytes and tokens. By default the tokenizer is ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    vocabulary = Vocabulary.load(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    n_bytes = F.octet_length(or_empty("text")).cast("long")
    return with_token_counts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The texts of a quarter of the ids are held out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents")
    return with_language(
        documents, fit_language_model(documents.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.nearest").alias("lang_pred"),
        F.col("language.similarity").alias("score"),
        "language.rejected",
    )


def manifest_audit(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Report each document's Merkle proof in the manifest of ``documents``, and whether it is unchanged in ``replica``."""
    return (
        build_manifest(documents)
        .verify(replica)
        .select(
            F.col("key").alias("doc_id"),
            "leaf",
            "subroot",
            "root",
            F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
                "proof_sha256"
            ),
            "folded_root",
            "verified",
        )
    )


def shared_openings(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report the counts for each node of the conversation prefix trie, and a digest of the ids that end there.

    Savings are measured in byte-level tokens.
    """
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes(
        compute_id_list_digests(trie.endings, "node", "conv_id")
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )
