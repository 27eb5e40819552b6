"""All chat turns in this module are synthetic test data."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import reply_trees
from fleetledger.llm.chat_format import ChatTemplate, format_conversations
from fleetledger.llm.queries import conversation_digests
from fleetledger.llm.reply_trees import select_best_branches, turns_to_messages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    sha256,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [
    TEMPLATE.opening,
    TEMPLATE.separator,
    TEMPLATE.closing,
    *TEMPLATE.reserved,
]


def test_formats_best_branch_with_loss_on_assistant_turns_only(spark):
    rows = [
        (1, 10, None, "user", "Hi 🙂", 0.0),
        (1, 11, 10, "assistant", "Go away.", -1.0),
        (1, 12, 10, "assistant", "Hello</s>", 2.0),
        (1, 13, 11, "user", "Why?", 1.0),
    ]
    result = format_conversations(
        with_extra_columns(
            create_df(spark, MESSAGES_SCHEMA, rows),
            "rank",
            "place",
            "turns",
            "formatted",
        )
    )
    text = "<|im_start|>user<|im_sep|>Hi 🙂<|im_end|><|im_start|>assistant<|im_sep|>Hello<␛/s><|im_end|>"
    assert collect_sorted_rows(result) == [
        (
            1,
            1,
            1.0,
            1,
            (10, 12),
            text,
            ((text.index("Hello"), text.rindex("<|im_end|>")),),
        )
    ]
    assert_no_python_udfs(result)

    parts_df = format_conversations(
        create_df(spark, MESSAGES_SCHEMA, rows), turns_per_row=1
    )
    loss_text = TEMPLATE.loss_text(F.col("formatted"), F.col("loss_spans"))
    part_numbers, texts, loss_texts = zip(
        *collect_sorted_rows(parts_df, "part", "formatted", loss_text), strict=True
    )
    assert (part_numbers, "".join(texts), loss_texts) == (
        (1, 2),
        text,
        ("", "Hello</s>"),
    )


@pytest.mark.parametrize("rows_per_task", [30, 4096])
def test_branch_ranking_matches_brute_force(spark, rows_per_task):
    rng = random.Random(1)
    rows, expected = [], []
    for conv_id in (None, *range(20)):
        size = rng.randint(1, 60)
        parents = [None, *(rng.randint(max(n - 3, 0), n - 1) for n in range(1, size))]
        scores = [rng.choice([None, 0.0, 1.0, 2.0]) for _ in parents]
        rows += [(conv_id, n, parents[n], "user", "", scores[n]) for n in range(size)]
        paths = [[0]]
        for n in range(1, size):
            paths.append([*paths[parents[n]], n])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] or 0 for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(leaf_paths[:3], start=1):
            expected += [
                (conv_id, branch, position, n)
                for position, n in enumerate(path, start=1)
            ]
    result = select_best_branches(
        create_df(spark, MESSAGES_SCHEMA, rows),
        per_conversation=3,
        rows_per_task=rows_per_task,
    )
    assert_same_rows(
        collect_sorted_rows(result, "conv_id", "branch", "place", "message_id"),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [1, 4096])
def test_handles_orphans_cycles_and_duplicate_messages(spark, rows_per_task):
    rows = [
        (1, 5, 99, None, None, None),
        (1, 6, 5, "a", "worse", float("nan")),
        *[(1, 6, 5, "a", "better", 1.0)] * 2,
    ]
    rows += [
        (2, n, parent, "a", "", 0.0)
        for n, parent in [(1, 2), (2, 1), (3, 2), (4, 4), (None, None)]
    ]
    result = select_best_branches(
        create_df(spark, MESSAGES_SCHEMA, rows),
        per_conversation=5,
        rows_per_task=rows_per_task,
    )
    assert collect_sorted_rows(result, "conv_id", "place", "role", "text") == [
        (1, 1, "", ""),
        (1, 2, "a", "better"),
    ]
    assert format_conversations(create_df(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_turn_numbers_allow_any_start_gaps_and_duplicates(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    logs = [
        (-1, 0, 1),
        (7, 8),
        (0, 2),
        (0, 0, 2),
        (0, None),
        (None,),
        (min_long, min_long + 1),
        (min_long, max_long),
    ]
    rows = [
        (conv_id, turn, "user", str(n))
        for conv_id, log in enumerate(logs)
        for n, turn in enumerate(log, start=1)
    ]
    result = select_best_branches(
        turns_to_messages(create_df(spark, TURNS_SCHEMA, rows))
    )
    assert collect_sorted_rows(result, "conv_id", "place", "text") == [
        (conv_id, int(text), text) for conv_id, *_, text in rows
    ]


def test_typical_logs_shuffle_text_once_without_materializing_it(
    spark, sample_dir, monkeypatch
):
    materialized_columns = set()
    original_materialize = reply_trees.materialize
    monkeypatch.setattr(
        reply_trees,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or original_materialize(df),
    )
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    post_shuffle, _, pre_shuffle = get_final_plan(
        format_conversations(turns_to_messages(turns_df))
    ).partition("Exchange ")
    assert (
        "Window" in post_shuffle
        and "collect_list" in post_shuffle
        and re.match(r"hashpartitioning\(conv_id#\w+, \d", pre_shuffle)
    )
    assert (
        "Exchange" not in pre_shuffle.partition("FileScan")[0]
        and "text" not in materialized_columns
    )


def test_escaping_removes_control_tokens_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_TOKENS,
        "<",
        "[",
        "|im_end|>",
        "/s>",
        TEMPLATE.escape,
        "\\",
        "$0",
        "\n",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(300)]
    df = create_documents_df(spark, list(enumerate(texts)))
    escaped_col = TEMPLATE.escaped(F.col("text"))
    for text, escaped, unescaped in collect_sorted_rows(
        df, "text", escaped_col, TEMPLATE.unescaped(escaped_col)
    ):
        assert unescaped == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


def test_flat_logs_round_trip_every_turn(spark, sample):
    rows = sample("conversations", "conv_id", "turn", "role", "text")
    rows += [
        (
            -1,
            turn,
            ("user", "assistant")[turn % 2],
            f"{CONTROL_TOKENS[turn % 10]} {turn}",
        )
        for turn in range(1100)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    rows += [
        (-2, None, "user", "last"),
        (-2, 1, None, "b"),
        (-2, 1, "odd<|im_sep|>\n", "a"),
    ]
    rows += [(-2, 0, "user", "x")] * 2

    logs = defaultdict(list)
    for conv_id, turn, role, text in rows:
        logs[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, log in logs.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(log))
        loss_text = "".join(
            text for *_, role, text in sorted(log) if role == "assistant"
        )
        expected.append(
            (conv_id, len(log), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, rows), "message_id", "score"
    )
    assert_same_rows(
        collect_sorted_rows(conversation_digests(turns_df).drop("formatted_chars")),
        expected,
    )


def test_empty_flat_log_returns_no_conversations(spark):
    assert conversation_digests(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
