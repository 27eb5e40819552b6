import random

import numpy as np
import pytest

from fleetledger.llm.queries import repeated_passages
from fleetledger.llm.substring_dedup import remove_duplicate_substrings
from fleetledger.llm.suffix_trees import SuffixTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    sha256,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(rows, window):
    """Yield (doc_id, n_words, n_removed, remaining text) using an in-memory index of all n-grams."""

    def get_ngrams(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
            ]
        )

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, split_words(text)):
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, words))
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_dedup_matches_reference(spark, rows, window, group_size):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, group_size
    )
    actual_rows = collect_sorted_rows(
        result_df, "doc_id", "repeats.n_words", "repeats.n_removed", "text"
    )
    normalized_rows = [
        (*counts, " ".join(split_words(text))) for *counts, text in actual_rows
    ]
    assert_same_rows(normalized_rows, list(reference_substring_dedup(rows, window)))


def test_suffix_tree_groups_suffixes_by_common_prefix_at_each_depth():
    tree = SuffixTree.of(
        np.array([[1, 2, 3], [4, 2, 3], [1, 2, 9], [1, 7, 3], [1, 2, 3]], np.uint32)
    )
    sizes = [
        np.bincount(tree.nodes_at(depth))[tree.nodes_at(depth)].tolist()
        for depth in range(4)
    ]
    assert sizes == [[5] * 5, [4, 1, 4, 4, 4], [3, 1, 3, 1, 3], [2, 1, 1, 1, 2]]


@pytest.mark.parametrize(("window", "group_size"), [(12, 10_000), (12, 3), (1, 50)])
def test_dedup_matches_reference_on_random_texts_with_two_word_vocabulary(
    spark, window, group_size
):
    rng = random.Random(group_size)

    def generate_random_text():
        runs = (
            " ".join(rng.choices("aé", k=rng.randint(1, 5)) * rng.choice([1, 1, 1, 9]))
            for _ in range(12)
        )
        return rng.choice([" ", "\n", " \t"]).join(runs)

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (rng.choice([None, *range(-20, 60)]), generate_random_text())
            for _ in range(100)
        ),
    ]
    assert_dedup_matches_reference(spark, rows + rows[-10:], window, group_size)


def test_dedup_handles_frequent_passage_duplicate_documents_and_long_text(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    long_text = generate_text("long", 400_000)
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {passage} {generate_text(n + 0.5, 30)} {short_passage} {generate_text(n + 0.25, 20)}",
        )
        for n in range(60)
    ]
    rows += [(100 + n, generate_text("copy", 120)) for n in range(60)] + [
        (200, long_text),
        (-1, " ".join(split_words(long_text)[-50:])),
    ]
    assert_dedup_matches_reference(spark, rows, 50, group_size=16)


def test_dedup_preserves_remaining_text_and_extra_columns(spark):
    extra_columns = ["key", "spans", "start", "prefix", "repeats_own_key"]
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc d  y\n"),
        (3, "z a b c"),
        (4, None),
        (5, ""),
    ]
    result_df = remove_duplicate_substrings(
        with_extra_columns(create_documents_df(spark, rows), "repeats", *extra_columns),
        window=3,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "repeats.spans") == [
        (1, "a b c d", ()),
        (2, " x\n\ny\n", ((1, 5),)),
        (3, "z ", ((1, 4),)),
        (4, None, ()),
        (5, "", ()),
    ]
    assert_extra_columns_preserved(result_df, *extra_columns)
    assert remove_duplicate_substrings(create_documents_df(spark, [])).isEmpty()


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir, sample):
    expected = [
        (*counts, sha256(remaining_text))
        for *counts, remaining_text in reference_substring_dedup(
            sample("documents", "doc_id", "text"), 50
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == sorted(expected)
