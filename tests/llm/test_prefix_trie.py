"""All chat turns in this module are synthetic test data."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetledger.llm.id_digests import compute_id_list_digests
from fleetledger.llm.prefix_forests import (
    FINGERPRINT_BYTES,
    SIZE_BYTES,
    Branch,
    Component,
    contract_components,
)
from fleetledger.llm.prefix_trie import build_prefix_trie
from fleetledger.llm.queries import shared_openings
from tests.llm.corpus import sha256, with_extra_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(conversations):
    """Yield one row per distinct prefix in ``conversations``, a mapping of IDs to lists of (role, text)."""
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_prefix):
        children[node[:-1]].add(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    for node, conv_ids in conv_ids_by_prefix.items():
        num_leaves = sum(not children[descendant] for descendant in get_subtree(node))
        saved_bytes = sum(
            (len(conv_ids_by_prefix[descendant]) - 1) * len(descendant[-1][1].encode())
            for descendant in get_subtree(node)
            if descendant
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = conv_ids_by_prefix[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent_id, len(conv_ids), len(
            children[node]
        ), num_leaves, saved_bytes, sha256(terminal_ids)


def tables(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_df(spark, TURNS_SCHEMA, rows[::-1]).repartition(3), create_df(
        spark, "conv_id long", [(n,) for n in conversations]
    )


def make_component(conv_id, symbols):
    path = b"".join(
        symbol.to_bytes(FINGERPRINT_BYTES) + symbol.to_bytes(SIZE_BYTES)
        for symbol in symbols
    )
    return Component(path, conv_id, 1, 0, 0, 0)


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=5), min_size=1, max_size=40),
    st.lists(st.integers(1, 9)),
)
def test_chunked_contraction_matches_single_pass(sequences, chunk_sizes):
    components = sorted(
        make_component(n, symbols) for n, symbols in enumerate(sequences)
    )
    expected = sorted(contract_components(components, complete=True))
    branches = []
    for chunk_size in chunk_sizes:
        chunks = [
            components[start : start + chunk_size]
            for start in range(0, len(components), chunk_size)
        ]
        results = [
            result
            for chunk in chunks
            for result in contract_components(chunk, complete=False)
        ]
        branches += [result for result in results if isinstance(result, Branch)]
        components = sorted(
            result for result in results if isinstance(result, Component)
        )
    assert (
        sorted([*branches, *contract_components(components, complete=True)]) == expected
    )


def test_chunk_within_common_prefix_contracts_to_three_components():
    results = contract_components(
        [make_component(n, [7, n, 1]) for n in range(5000)], complete=False
    )
    assert [result.n_convs for result in results if isinstance(result, Component)] == [
        1,
        4998,
        1,
    ]


@pytest.mark.parametrize("stretch", [20, 20_000])
def test_nodes_match_brute_force_trie(spark, any_slicing, stretch):
    rng = random.Random(5)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "日本 🙂"), ("use", "rhi")]
    conversations = {
        n - 50: rng.choices(turns, [6, 2, 1, 1], k=rng.randrange(8)) for n in range(400)
    }
    nodes_df = (
        build_prefix_trie(*tables(spark, conversations), stretch).nodes().drop("node")
    )
    assert_same_rows(
        collect_sorted_rows(nodes_df),
        [row[:-1] for row in brute_force_trie(conversations)],
    )


def test_handles_nested_prefix_chain_longer_than_chunk_size(spark):
    conversations = {n: [("user", "more")] * n for n in range(12)}
    nodes_df = (
        build_prefix_trie(*tables(spark, conversations), stretch=3).nodes().drop("node")
    )
    assert_same_rows(
        collect_sorted_rows(nodes_df),
        [row[:-1] for row in brute_force_trie(conversations)],
    )


@pytest.mark.parametrize(
    "conversations",
    [{}, {4: [], 10: []}, {9: [("a", "b")], 10: [("a", "b")], -3: [("a", "b")]}],
)
def test_shared_openings_match_brute_force_on_small_inputs(spark, conversations):
    assert_same_rows(
        collect_sorted_rows(shared_openings(*tables(spark, conversations))),
        brute_force_trie(conversations),
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text + "a"),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 0, "user", long_text + "b"),
    ]
    rows += [(3, 1, "user", "x")] * 2 + [(4, 1, "user", "x"), (4, 2, "user", "x")]
    rows += [(5, 1, "a", "p"), (5, 1, "b", "q"), (6, 1, "b", "q"), (6, 1, "a", "p")]
    conversations = {
        n: [("", ""), ("user", long_text + suffix)]
        for n, suffix in ((1, "a"), (2, "b"))
    }
    conversations |= dict.fromkeys((3, 4), [("user", "x")] * 2) | dict.fromkeys(
        (5, 6), [("a", "p"), ("b", "q")]
    )
    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, rows), "path", "step", "node", "depth"
    )
    assert_same_rows(
        collect_sorted_rows(shared_openings(turns_df)), brute_force_trie(conversations)
    )


def test_groups_null_conv_ids_into_one_conversation(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(None, 0, "user", "hi"), (None, 1, "user", "more"), (8, 0, "user", "hi")],
    )
    assert collect_sorted_rows(shared_openings(turns_df)) == [
        (None, 2, 8, 1, 0, 1, 0, sha256("")),
        (8, 0, None, 2, 1, 1, 2, sha256("")),
        (8, 1, 8, 2, 1, 1, 2, sha256("8")),
    ]


def test_handles_very_long_conversations(spark):
    turns_df = spark.range(150_000).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"
    )
    totals_df = (
        build_prefix_trie(turns_df)
        .nodes()
        .agg(F.count("*"), F.max("saved_bytes"), F.min("n_convs"))
    )
    assert collect_sorted_rows(totals_df) == [(50_001, 200_000, 3)]


def test_computes_digest_of_id_list_spanning_many_chunks(spark):
    ids = range(-300_000, 300_000, 7)
    df = spark.range(ids.start, ids.stop, ids.step).withColumn(
        "key", F.lit(None).cast("string")
    )
    assert collect_sorted_rows(compute_id_list_digests(df.union(df), "key", "id")) == [
        (None, sha256(",".join(map(str, ids))))
    ]
