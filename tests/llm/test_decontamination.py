import random
import re
from collections import defaultdict

import pytest

from fleetledger.llm import decontamination
from fleetledger.llm.decontamination import (
    DecontaminationConfig,
    remove_contaminated_spans,
    drop_contaminated_documents,
    with_contamination,
)
from fleetledger.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    sha256,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_overlaps(rows, items, ngram_size=13):
    """Yield (doc_id, n_words, n_hit, item_ids, contaminated) for each document by checking every n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for start, ngram in (
            (start, words[start : start + n])
            for start in range(len(words))
            for n in ngram_sizes
        ):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = tuple(
            sorted(matched_ids, key=lambda item_id: (item_id is not None, item_id))
        )
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def measure_contamination(spark, rows, items, config=DecontaminationConfig()):
    result = with_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items), config
    )
    return collect_sorted_rows(result.select("doc_id", "contamination.*").drop("spans"))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 700])
def test_hits_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_random_text(num_words):
        return "".join(
            rng.choice("aAbÉé7") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, generate_random_text(3)),
        (None, generate_random_text(4)),
        *((n, generate_random_text(7)) for n in range(8, 13)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (rng.choice([None, *range(40)]), generate_random_text(rng.randint(0, 60)))
            for _ in range(150)
        ),
    ]
    rows += rows[-20:]
    result = measure_contamination(
        spark, rows, items, DecontaminationConfig(4, broadcast_bytes=broadcast_bytes)
    )
    assert_same_rows(result, list(brute_force_overlaps(rows, items, 4)))


def test_flags_five_percent_overlap_and_scans_long_texts_to_the_end(spark):
    item = generate_text("item", 13)
    rows = [
        (1, f"{generate_text(1, 247)} {item}"),
        (2, f"{generate_text(2, 248)} {item}"),
        (3, f"{generate_text(3, 200_000)} {item.upper()}"),
    ]
    expected = [
        (1, 260, 13, (5,), True),
        (2, 261, 13, (5,), False),
        (3, 200_013, 13, (5,), False),
    ]
    assert measure_contamination(spark, rows, [(5, item)]) == expected


def test_dropping_documents_and_removing_spans_preserve_other_data(spark):
    extra_columns = ["hits", "key", "contaminated", "spans", "words"]
    rows = [
        (1, "> So: the Answer, is 42! Really."),
        (1, "A clean text."),
        (None, "the answer is 42"),
        (2, None),
    ]
    docs_df = with_extra_columns(create_documents_df(spark, rows), *extra_columns)
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "The answer is 42.")])
    filtered_df = drop_contaminated_documents(docs_df, items_df)
    redacted_df = remove_contaminated_spans(docs_df, items_df)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, "A clean text."),
        (2, None),
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, ""),
        (1, "> So: Really."),
        (1, "A clean text."),
        (2, None),
    ]
    for result in (filtered_df, redacted_df):
        assert result.columns == docs_df.columns
        assert_extra_columns_preserved(result, *extra_columns)


def test_scan_rows_stay_small_when_many_items_share_a_prompt(spark, monkeypatch):
    scan_results = []
    original_scan = decontamination._scan
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_results.append(original_scan(*args)) or scan_results[-1],
    )
    items = [
        (n, f"{generate_text('prompt', 20)} {generate_text(n, 5)}") for n in range(2000)
    ]
    rows = [
        (n, f"{generate_text(-n, 9)} {generate_text('prompt', 20)}")
        for n in range(1, 30)
    ]
    assert measure_contamination(spark, rows, items) == [
        (n, 29, 20, tuple(range(2000)), True) for n, _ in rows
    ]
    assert scan_results[0].selectExpr("max(len(to_json(struct(*))))").first()[0] < 200
    assert drop_contaminated_documents(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items).drop("item_id"),
    ).isEmpty()


def test_handles_empty_inputs(spark):
    assert measure_contamination(spark, [], [(1, "a b")]) == []
    assert measure_contamination(spark, [(1, "a b")], []) == [(1, 2, 0, (), False)]


def test_benchmark_overlap_matches_brute_force_on_sample_data(
    spark, sample_dir, sample
):
    overlaps = brute_force_overlaps(
        sample("documents", "doc_id", "text"), sample("benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(ids), sha256(",".join(sorted(map(str, ids)))), contaminated)
        for *counts, ids, contaminated in overlaps
    ]
    result = benchmark_overlap(spark, sample_dir)
    assert collect_sorted_rows(result) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert_no_python_udfs(result)
