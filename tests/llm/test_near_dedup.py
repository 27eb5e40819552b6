import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from fleetledger.llm import near_dedup
from fleetledger.llm.bag_minhash import (
    ShingleBags,
    compute_signatures,
    weighted_jaccard,
)
from fleetledger.llm.queries import duplicate_classes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    replace_words,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def count_shingles(text, shingle_size=5):
    words = split_words(text)
    return Counter(
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )


def jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_duplicate_classes(rows):
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    sizes = {doc_id: shingles.total() for doc_id, shingles in bags.items()}
    classes = {doc_id: {doc_id} for doc_id in bags}
    for smaller_id, larger_id in combinations(sorted(bags, key=sizes.get), 2):
        is_candidate = (
            larger_id not in classes[smaller_id]
            and sizes[smaller_id] / sizes[larger_id] >= 0.8
        )
        if is_candidate and jaccard(bags[smaller_id], bags[larger_id]) >= 0.8:
            classes |= dict.fromkeys(
                merged := classes[smaller_id] | classes[larger_id], merged
            )
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in classes.items()
    )


def compute_duplicate_classes(spark, rows):
    return collect_sorted_rows(
        near_dedup.with_duplicate_class(create_documents_df(spark, rows)),
        "doc_id",
        "duplicates.*",
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a b", "b c"),
        ("a " * 5 + "b", "a " * 7 + "b " * 3),
        ("a " * 1000 + generate_text(1, 300), "a " * 600 + generate_text(1, 300)),
        (generate_text(2, 4000), generate_text(2, 3000)),
    ],
)
def test_minhash_signatures_estimate_weighted_jaccard_similarity(texts):
    expected = jaccard(*(count_shingles(text, 1) for text in texts))
    left, right = compute_signatures(ShingleBags.of(pa.array(texts), 1), 8192)
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)
    assert weighted_jaccard(
        *(ShingleBags.of(pa.array([text]), 1) for text in texts)
    ) == [expected]


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [None, "a", "a " * 90, *(generate_text(n, 30 * n) for n in range(50))]
    batched = compute_signatures(ShingleBags.of(pa.array(texts), 5), 128)
    unbatched = [
        compute_signatures(ShingleBags.of(pa.array([text], pa.string()), 5), 128)[
            0
        ].tolist()
        for text in texts
    ]
    assert unbatched == batched.tolist()


def test_matching_is_threshold_inclusive_transitive_and_weighted(spark):
    base_text = generate_text("base", 104)
    repeated_phrase = generate_text("refrain", 10) + " "
    rows = [
        (1, base_text),
        (2, generate_text("base", 84)),
        (3, generate_text("other", 104)),
        (4, generate_text("other", 83)),
    ]
    rows += [
        (10 + n, replace_words(generate_text("chain", 200), *range(0, 20 * n, 7)))
        for n in range(9)
    ]
    rows += [
        (20, repeated_phrase * 5),
        (21, repeated_phrase * 20),
        (30, generate_text("long", 150_000)),
        (31, generate_text("long", 130_000)),
    ]
    rows += [
        (
            32,
            f"{generate_text('long', 100_000)} {generate_text('another ending', 50_000)}",
        )
    ]
    classes = {
        doc_id: class_id
        for doc_id, class_id, _ in compute_duplicate_classes(spark, rows)
    }
    chain_classes = dict.fromkeys(range(10, 19), 10)
    assert classes == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        **chain_classes,
        20: 20,
        21: 21,
        30: 30,
        31: 30,
        32: 32,
    }


def test_finds_all_duplicates_in_large_buckets_near_threshold(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 150)
    rows = [
        (n, replace_words(base_text, *rng.sample(range(4, 150, 6), 5)))
        for n in range(150)
    ]
    rows += [
        (
            200 + n,
            f"{generate_text('terms', 100)} {generate_text(n, rng.randint(8, 30))}",
        )
        for n in range(150)
    ]
    rows += [
        (
            400 + n,
            replace_words(generate_text("small", 70), *rng.sample(range(4, 66, 5), 4)),
        )
        for n in range(60)
    ]
    assert compute_duplicate_classes(spark, rows) == brute_force_duplicate_classes(rows)


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs have their texts fetched in each verification call."""
    pair_counts = []
    original_links = near_dedup._links

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_links", count_and_verify)
    return pair_counts


def generate_templated_pages(num_pages, passages=24, words=20):
    """Generate pages that differ only in which of four words follows each template passage."""
    rng = random.Random(num_pages)
    template_passages = [generate_text(f"passage {n}", words) for n in range(passages)]
    return [
        (
            n,
            " ".join(
                f"{passage} {rng.choice('abcd')}" for passage in template_passages
            ),
        )
        for n in range(num_pages)
    ]


def test_finds_all_templated_duplicates_across_blocks_and_sketches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_FIRST_BLOCK", 4)
    monkeypatch.setattr(near_dedup, "_TILE", 16)
    rows = [
        (n, f"{text} {generate_text('ending', n % 2 * 4)}")
        for n, text in generate_templated_pages(300, passages=13, words=19)
    ]
    expected = brute_force_duplicate_classes(rows)
    assert compute_duplicate_classes(spark, rows) == expected
    assert 1 < len({class_id for _, class_id, _ in expected}) < 250


def test_verified_fraction_of_templated_pairs_is_small_and_shrinks_with_scale(
    spark, compared
):
    def measure_verified_fraction(num_pages):
        compared.clear()
        compute_duplicate_classes(spark, generate_templated_pages(num_pages))
        return sum(compared) / (num_pages * (num_pages - 1) / 2)

    assert measure_verified_fraction(1200) < measure_verified_fraction(300) < 0.05


def test_comparisons_stay_linear_for_many_texts_just_below_threshold(spark, compared):
    rows = [
        (n, f"{generate_text('terms', 104)} own{n} {generate_text(n, 12)}")
        for n in range(1000)
    ]
    rows += [
        (1000 + n, replace_words(generate_text("copied", 200), n % 200, tag=f"copy{n}"))
        for n in range(1000)
    ]
    assert compute_duplicate_classes(spark, rows) == [
        (n, min(n, 1000), 1 if n < 1000 else 1000) for n in range(2000)
    ]
    assert sum(compared) < 6 * len(rows)


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    extra_columns = ["digest", "rank", "node", "stays", "size"]
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (5, replace_words(text, 0)),
        (5, replace_words(text, 0)),
        (5, "a b"),
        (None, "a b c"),
        (6, "a\nb"),
    ]
    df = with_extra_columns(
        create_documents_df(spark, [*rows, (7, None), (8, ""), (9, " ")]),
        *extra_columns,
    )
    deduplicated_df = near_dedup.drop_near_duplicates(df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b c"),
        (5, "a b"),
        (5, replace_words(text, 0)),
        (7, None),
    ]
    assert deduplicated_df.columns == df.columns
    assert_extra_columns_preserved(deduplicated_df, *extra_columns)
    assert compute_duplicate_classes(spark, []) == []


def test_duplicate_classes_match_brute_force_on_sample_data(spark, sample_dir, sample):
    expected = brute_force_duplicate_classes(sample("documents", "doc_id", "text"))
    assert collect_sorted_rows(duplicate_classes(spark, sample_dir)) == [
        row[:2] for row in expected
    ]
