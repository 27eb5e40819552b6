from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetledger.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    replace_words,
    generate_text,
    with_extra_columns,
)
from tests.support import create_arrow_table, create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    # This is a dummy password used only for testing.
    text_with_secret, masked_text = (
        f"{generate_text(4, 60)} password: {value}"
        for value in ("hunter2hunter2", "[SECRET]")
    )
    texts = [
        generate_text(1, 100),
        generate_text(1, 100),
        replace_words(generate_text(1, 100), 50),
        f"{generate_text(3, 60)} {QUESTION}",
        text_with_secret,
    ]
    rows = [
        (n, text, None, ("a", None)[n % 2], None)
        for n, text in enumerate([*texts, generate_text(5, 50_000), *EDGE_CASE_TEXTS])
    ]
    rows += [rows[0], (None, generate_text(6, 60), "en", "a", 1)]
    extra_columns = [
        "ban",
        "digest",
        "rank",
        "hits",
        "secrets",
        "length_before",
        "copy_plan",
    ]
    docs_df = input_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), *extra_columns
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 0, 0, 1, 2, 3, 4, 5],
        [None, 0, 3, 4, 5],
        [None, 0, 4, 5],
        [None, 0, 4, 5],
    ]
    assert collect_sorted_rows(docs_df, *input_df.columns[:5]) == [
        rows[-1],
        rows[0],
        (4, masked_text, None, "a", len(masked_text)),
        rows[5],
    ]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        None: 2,
        0: 2,
        4: 2,
        5: 1,
    }
    assert_extra_columns_preserved(mixed_df, *extra_columns)


def test_empty_input_returns_empty_mix(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
