"""Tests for behaviour that only matters on large or skewed corpora, or after executor loss."""

import re
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import decontamination, queries
from fleetledger.llm.frames import left_join_as_struct, document_key
from fleetledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import get_final_plan, create_df, collect_sorted_rows, settings
from tests.test_scaling import TINY_CLUSTER_CONF


@pytest.mark.parametrize("query", [queries.secret_findings, queries.document_tokens])
def test_per_document_queries_avoid_shuffle_and_prune_columns(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_left_join_as_struct_uses_skew_join_for_hot_key(spark):
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("doc_id")
    df = spark.range(60_000, numPartitions=8).select(
        doc_id, F.lit("a").alias("text"), F.sha1(F.hex("id"))
    )
    with settings(spark, TINY_CLUSTER_CONF):
        assert "skew=true" in get_final_plan(
            left_join_as_struct(
                df, document_key(), df.groupBy(document_key()).count(), "found"
            )
        )


def test_non_terminal_trie_nodes_are_distributed_across_partitions(spark):
    turns_df = spark.range(12_000).selectExpr(
        "id % 300 AS conv_id", "id AS turn", "'user' AS role", "hex(id) AS text"
    )
    with settings(spark, TINY_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "8"}):
        rows_per_partition = Counter(
            collect_sorted_rows(
                queries.shared_openings(turns_df), F.spark_partition_id()
            )
        )
    assert (
        rows_per_partition.total() == 12_001 and max(rows_per_partition.values()) < 4000
    )


def test_ngram_generation_and_broadcast_join_share_one_codegen_stage(spark):
    ngrams_df = create_df(
        spark, "gram string, width int, owners binary, hash long", [("a b", 2, b"1", 0)]
    )
    df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(decontamination._scan(df, ngrams_df, [2, 13]))
    codegen_stage_ids = re.findall(r"\*\((\d+)\) (?:Generate|BroadcastHashJoin)", plan)
    assert len(codegen_stage_ids) == 3 and len(set(codegen_stage_ids)) == 1


def test_result_is_unchanged_after_shuffle_file_loss(spark):
    df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 20)} {generate_text('passage', 60)}")
            for n in range(30)
        ],
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    done = threading.Event()

    def drop_shuffle_outputs():
        # Spark aborts a stage on its fourth failure.
        for _ in range(3):
            if not done.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    threading.Thread(target=drop_shuffle_outputs, daemon=True).start()
    try:
        removed_counts = collect_sorted_rows(
            remove_duplicate_substrings(df, group_size=8), "doc_id", "repeats.n_removed"
        )
    finally:
        done.set()
    assert removed_counts == [(n, 60 if n else 0) for n in range(30)]
