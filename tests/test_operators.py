"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations, count, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.operators.graph import connected_components, pagerank
from fleetledger.operators.itemsets import frequent_itemsets
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import (
    find_new_keys,
    latest_per_key,
    replace_child_rows,
    upsert,
    with_surrogate_keys,
)
from fleetledger.operators.naive_bayes import predict_leave_one_out
from fleetledger.operators.names import assign_unique_names
from fleetledger.operators.ordered import interpolated_quantile, numbered, sort_groups
from fleetledger.operators.similarity import find_nearest_sets
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def test_latest_per_key_treats_null_as_a_key(spark):
    df = create_df(
        spark,
        "key string, n int, value string",
        [(None, 1, "a"), (None, 2, None), ("k", 1, "c")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["n"])) == [
        (None, 2, None),
        ("k", 1, "c"),
    ]


def test_upsert_overwrites_existing_rows_even_with_nulls(spark):
    existing_df = create_df(spark, "key int, value string", [(1, "kept"), (2, "old")])
    incoming_df = create_df(
        spark,
        "key int, value string, n int",
        [(2, "first", 1), (2, None, 2), (3, "new", 1)],
    )
    assert collect_sorted_rows(upsert(existing_df, incoming_df, ["key"], ["n"])) == [
        (1, "kept"),
        (2, None),
        (3, "new"),
    ]


def test_find_new_keys_returns_distinct_keys(spark):
    existing_df = create_df(spark, "key int", [(1,)])
    incoming_df = create_df(spark, "key int", [(1,), (2,), (2,)])
    assert collect_sorted_rows(find_new_keys(existing_df, incoming_df, ["key"])) == [
        (2,)
    ]


def test_replace_child_rows_deletes_children_when_parent_arrives_without_any(spark):
    existing_df = create_df(
        spark, "parent int, child string", [(1, "a"), (2, "b"), (3, "c")]
    )
    incoming_df = create_df(spark, "parent int, child string", [(1, "z")])
    parents_df = create_df(spark, "parent int", [(1,), (2,)])
    assert collect_sorted_rows(
        replace_child_rows(existing_df, incoming_df, parents_df, "parent")
    ) == [(1, "z"), (3, "c")]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(5000).select(F.col("id").cast("string").alias("name"))
    ids = dict(collect_sorted_rows(with_surrogate_keys(keys_df, "id", above=700)))
    assert len(set(ids.values())) == 5000
    assert min(ids.values()) > 700
    assert ids == dict(
        collect_sorted_rows(
            with_surrogate_keys(keys_df.repartition(3), "id", above=700)
        )
    )


def test_row_numbers_and_running_totals_span_partitions_of_skewed_group(
    spark, any_slicing
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 12 + [None] * 4 + [f"g{n % 40}"] * 2),
            n,
            rng.randrange(9),
        )
        for n in range(900)
    ]
    groups = sort_groups(
        create_df(spark, "key string, n int, weight int", rng.sample(rows, len(rows))),
        ["key"],
        ["n"],
    )
    result = groups.with_row_number("place").with_running_total(
        "so_far", F.col("weight"), "total"
    )

    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        running_totals = list(accumulate(weight for _, _, weight in group_rows))
        expected += [
            (*row, index + 1, running_totals[index], running_totals[-1])
            for index, row in enumerate(group_rows)
        ]
    assert_same_rows(collect_sorted_rows(result.rows()), expected)


def test_global_row_numbers_order_nulls_first(spark, any_slicing):
    values = [None, *range(0, 600, 3)]
    df = create_df(spark, "value int", [(value,) for value in reversed(values)])
    assert collect_sorted_rows(numbered(df, [], ["value"], "line")) == list(
        zip(values, count(1))
    )


def test_quantiles_match_numpy(spark, any_slicing):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(20)) for _ in range(size)]
        for size in (1, 2, 3, 11, 400)
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    sorted_groups = sort_groups(
        create_df(spark, "key int, n int, value double", rows), ["key"], ["value", "n"]
    )
    quantile_cols = [
        interpolated_quantile(F.col("value"), F.col("place"), F.col("size"), p)
        for p in (0, 0.5, 0.9, 1)
    ]
    result_df = (
        sorted_groups.with_row_number("place", "size")
        .rows()
        .groupBy("key")
        .agg(*quantile_cols)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(key, *np.quantile(v, [0, 0.5, 0.9, 1])) for key, v in groups.items()],
    )


def reference_unique_names(requested_names, max_length):
    names = {}
    for requested in requested_names:
        suffixed = (
            f"{requested[: max_length - len(str(n)) - 1]}_{n}" for n in count(1)
        )
        name = next(
            candidate
            for candidate in chain([requested], suffixed)
            if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())


def tangled_wishes(seed):
    pool = [
        "abcdef",
        "ABCDEF",
        "abcdxy",
        "abcd",
        "abc",
        "abcd_1",
        "abcd_3",
        "abcd_9",
        "abc_10",
        "abc_12",
        "abc__1",
        "abcd_0",
    ]
    return random.Random(seed).choices(pool, weights=[9, 4, 4] + [1] * 9, k=40)


@pytest.mark.parametrize(
    "wishes",
    [
        [],
        ["a", "b"],
        ["x", "X", "x_1", "x_1", "x_1_1", "x_01"],
        ["x_2", "x_1", "x", "x", "x", "x_4", "x_5"],
        ["abcdef"] * 130 + ["ab_100", "abc_50"],
        ["x"] * 30 + [f"x_{n}" for n in range(1, 40)],
        *map(tangled_wishes, range(3)),
    ],
    ids=lambda requested_names: f"{len(requested_names)} wishes",
)
def test_unique_names_match_sequential_assignment(spark, wishes):
    result_df = assign_unique_names(
        create_df(spark, "turn int, name string", list(enumerate(wishes))), max_length=6
    )
    assert [
        name for _, name in collect_sorted_rows(result_df)
    ] == reference_unique_names(wishes, 6)


@pytest.mark.parametrize("any_slicing", ["many slices"], indirect=True)
def test_unique_names_resolve_collisions_across_partitions(spark, any_slicing):
    requested_names = ["abcd_2", *["abcdef"] * 60, "abcd_5"]
    result_df = assign_unique_names(
        create_df(spark, "turn int, name string", list(enumerate(requested_names))),
        max_length=6,
    )
    assert [
        name for _, name in collect_sorted_rows(result_df)
    ] == reference_unique_names(requested_names, 6)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 404)
    long_chain = nodes[:200]
    star = nodes[200:400]
    cycle = nodes[400:403]
    edges = [
        *pairwise(long_chain),
        *((star[0], n) for n in star),
        *pairwise(cycle * 2),
        (nodes[403], nodes[403]),
    ]
    expected = [
        (node, min(component))
        for component in (long_chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "source int, target int", edges))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 1},
        {(0, 1): 1, (1, 0): 5},
        {(n, (n + 1) % 25): 1 for n in range(25)} | {(25, 0): 1},
        {(n * 7 % 40, n * n % 47): n % 5 + 1 for n in range(200)},
    ],
    ids=["one edge", "already converged", "long cycle", "dense with dead ends"],
)
def test_pagerank_matches_linear_system_solution(spark, weights):
    nodes = sorted(set(chain(*weights)))
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    edges_df = create_df(
        spark,
        "source int, target int, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(collect_sorted_rows(pagerank(edges_df))) == pytest.approx(
        dict(zip(nodes, expected, strict=True)), rel=2e-7
    )


def generate_random_sets(seed, num_sets):
    """Generate random variations of a few template sets, including exact duplicates and one very large template."""
    rng = random.Random(seed)
    templates = [set(rng.sample(range(40), size)) for size in (1, 5, 9, 14, 14)] + [
        set(range(100, 160))
    ]
    variants = [
        rng.choice(templates)
        ^ set(rng.sample(range(70), rng.choice([0, 0, 1, 2, 3, 5])))
        for _ in range(num_sets)
    ]
    return [frozenset(f"p{n}" for n in items) for items in variants if items]


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = [
        sorted(items) for items in generate_random_sets(4, 120) if len(items) < 30
    ] + [[]]
    levels = frequent_itemsets(
        create_df(spark, "id int, items array<string>", list(enumerate(baskets))),
        18,
        max_size=4,
    )
    for size, itemsets_df in enumerate(levels, 1):
        counts = Counter(
            subset for basket in baskets for subset in combinations(basket, size)
        )
        actual = sorted(
            (tuple(sorted(row[:-1])), row[-1])
            for row in collect_sorted_rows(itemsets_df)
        )
        assert actual == sorted(item for item in counts.items() if item[1] >= 18)
        assert actual


def test_nearest_neighbor_is_within_tolerance_for_highly_similar_sets(spark):
    sets = generate_random_sets(5, 400)
    df = create_df(
        spark,
        "id int, items array<string>",
        [(n, sorted(items)) for n, items in enumerate(sets)],
    )
    rows = collect_sorted_rows(find_nearest_sets(df))
    similarity_by_id = {n: similarity for n, _, similarity in rows}

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    assert len(similarity_by_id) == len(rows)
    assert all(
        n != neighbor and similarity == jaccard(n, neighbor)
        for n, neighbor, similarity in rows
    )
    for n in range(len(sets)):
        max_similarity = max(
            jaccard(n, other) for other in range(len(sets)) if other != n
        )
        if max_similarity >= 0.8:
            assert similarity_by_id[n] >= (
                1 if max_similarity == 1 else max_similarity - 0.1 - 1e-12
            )


def test_nearest_neighbor_in_dense_cluster_is_exact_regardless_of_bucket_representative(
    spark,
):
    rng = random.Random(7)
    sets = [
        {*range(-12, 0), *rng.sample(range(60), rng.randint(6, 9))} for _ in range(1500)
    ]
    df = create_df(
        spark,
        "id int, items array<int>",
        [(n, sorted(items)) for n, items in enumerate(sets)],
    )
    rows = collect_sorted_rows(find_nearest_sets(df).where("similarity >= 0.7"))

    def jaccard(a, b):
        intersection_size = len(sets[a] & sets[b])
        return intersection_size / (len(sets[a]) + len(sets[b]) - intersection_size)

    max_similarities = [
        (n, max(jaccard(n, other) for other in range(len(sets)) if other != n))
        for n in range(len(sets))
    ]
    assert [(n, similarity) for n, _, similarity in rows] == [
        pair for pair in max_similarities if pair[1] >= 0.7
    ]
    assert all(
        n != neighbor and similarity == jaccard(n, neighbor)
        for n, neighbor, similarity in rows
    )


def test_leave_one_out_matches_retraining_without_held_out_example(spark):
    rng = random.Random(6)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), sorted(items))
        for n, items in enumerate(generate_random_sets(6, 40))
    ]
    rows += [(100, "only one", ["p1"]), (101, "b", [])]
    vocabulary_size = len({item for _, _, items in rows for item in items})

    expected = []
    for held_out_id, _, items in rows:
        examples_by_label = defaultdict(list)
        for other_id, label, other_items in rows:
            if label and other_id != held_out_id:
                examples_by_label[label].append(other_items)
        scores = {}
        for label, examples in examples_by_label.items():
            item_counts = Counter(chain(*examples))
            probabilities = [
                (item_counts[item] + 0.1)
                / (item_counts.total() + 0.1 * vocabulary_size)
                for item in items
            ]
            scores[label] = len(examples) * np.prod(probabilities)
        predicted_label = max(sorted(scores), key=scores.get)
        expected.append(
            (
                held_out_id,
                predicted_label,
                pytest.approx(scores[predicted_label] / sum(scores.values()), abs=1e-6),
            )
        )
    df = create_df(spark, "id int, label string, items array<string>", rows)
    assert collect_sorted_rows(predict_leave_one_out(df)) == expected


def test_lookup_matches_null_keys(spark):
    facts_df = create_df(spark, "key string", [(None,), ("a",)])
    lookup_df = create_df(spark, "key string, n int", [(None, 1)])
    assert collect_sorted_rows(lookup(facts_df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("a", None),
    ]
