"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full output of
the previous one and is materialized to shared storage, so losing an executor never recomputes an earlier stage.

Every stage processes texts without truncation, accepts nulls in any column, passes extra columns through
regardless of name, and returns empty output for empty input. Only the last overwrites a column named ``copy``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.decontamination import drop_contaminated_documents
from fleetledger.llm.frames import releasing_shuffles, unused_column_name
from fleetledger.llm.mixing import mix_documents
from fleetledger.llm.near_dedup import drop_near_duplicates
from fleetledger.llm.quality_rules import filter_by_quality
from fleetledger.llm.queries import TRAINING_MIX, read_table
from fleetledger.llm.secrets import redact_secrets
from fleetledger.scratch import new_job_path, scratch_scope
from fleetledger.session import get_session
from fleetledger.sinks.files import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty ones) or come from a rejected source.

    Duplicate rows are kept or dropped together. Rows without a source are evaluated individually.
    """
    return filter_by_quality(docs, host=F.col("source"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of duplicate rows, identical texts and near-duplicates.

    Null ids sort last, ties are broken by content, and all texts without words form one cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. All other rows are unchanged."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changes. No rows are dropped."""
    original_length_col = unused_column_name(docs, "length_before")
    masked_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.length("text") != F.col(original_length_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, numbering the repeats in ``copy``.

    Texts without words are dropped, null counts as its own source, and duplicate rows are sampled together.
    """
    return mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``. Empty input produces an empty mix."""
    staging_dir = new_job_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(), releasing_shuffles(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
