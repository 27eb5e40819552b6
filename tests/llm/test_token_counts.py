import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetledger.llm.queries import document_tokens
from fleetledger.llm.token_counts import Vocabulary, count_tokens, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"'st aé7½!\n\xa0\x1c",
    "re",
    "ll",
    "'ve",
    "'S",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary(folder):
    return Vocabulary.load(folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(folder):
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_tokenizers_library_for_arbitrary_texts(
    vocabulary, library_count, texts
):
    assert count_tokens(pa.array(texts), vocabulary).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_match_tokenizers_library_for_repeated_symbols_and_long_words(
    vocabulary, library_count
):
    texts = [
        unit * n
        for unit in ("a", "ab", "-", " ", "0", "🙂")
        for n in (*range(1, 20), 30_001)
    ]
    texts.append("".join(random.Random(1).choices("etaoinshr", k=20_000)))
    assert count_tokens(pa.array(texts), vocabulary).to_pylist() == list(
        map(library_count, texts)
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, vocabulary, library_count
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        (9, "twice"),
        (9, "twice"),
    ]
    result_df = with_token_counts(
        with_extra_columns(create_documents_df(spark, rows), "n_tokens", "count"),
        vocabulary,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]
    assert_extra_columns_preserved(result_df, "count")
    assert with_token_counts(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_type(folder):
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.load(folder / "word_bpe_49k.json")


def test_document_tokens_matches_reference_on_sample_data(
    spark, sample_dir, sample, library_count
):
    documents = sample("documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in documents
    ]
    assert collect_sorted_rows(document_tokens(spark, sample_dir)) == sorted(
        (*row, row[2] > 1024) for row in counts
    )
