"""Select the best branches of conversation trees, using only self-joins and built-in functions.

A *message* is a row of (conv_id, message_id, parent_id, role, text, score). A *branch* is the path
from a root message (no parent) to a leaf message (no reply). Ancestors are resolved by pointer jumping:
each self-join doubles the distance covered, so a path of n messages takes log2(n) joins. Only ids and
scores go through those joins; the texts are attached at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.frames import or_empty
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.operators.ordered import numbered
from fleetledger.scratch import materialize, materialize_with_metrics

_MESSAGE = ["conv_id", "message_id"]
_BRANCH = ["conv_id", "branch", "branch_score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat logs of (conv_id, turn, role, text) to messages, each replying to the previous row.

    Every row becomes a message, including duplicates. Null turn numbers sort last, and ties are broken
    by role and then text, with null treated as empty. Turn numbers that are contiguous and unique are
    used directly as message ids, so only the remaining conversations have to be sorted.
    """
    text_cols = [or_empty(column).alias(column) for column in ("role", "text")]
    rows = turns.select(
        "conv_id", F.isnull("turn").alias("unplaced"), "turn", *text_cols
    )
    is_contiguous = F.expr(
        "count(turn) = sum(count) AND count(turn) - 1 <=> try_subtract(max(turn), min(turn)) AS unbroken"
    )
    conversations = (
        rows.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(is_contiguous)
    )
    irregular_ids = materialize(conversations.where("NOT unbroken").select("conv_id"))

    contiguous_rows = lookup(rows, irregular_ids, ["conv_id"], "left_anti").withColumn(
        "message_id", F.col("turn")
    )
    irregular_rows = lookup(rows, irregular_ids, ["conv_id"], "left_semi")
    messages = contiguous_rows.unionByName(
        numbered(
            irregular_rows,
            ["conv_id"],
            ["unplaced", "turn", "role", "text"],
            "message_id",
        )
    )
    return messages.selectExpr(
        *_MESSAGE,
        "try_subtract(message_id, 1) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_branches(
    messages: DataFrame,
    per_conversation: int = 1,
    aggregate: Callable[[DataFrame], DataFrame] = lambda steps: steps,
    rows_per_task: int = 4096,
) -> DataFrame:
    """Return one row per message on the ``per_conversation`` branches with the highest mean score.

    The columns are ``conv_id``, ``branch`` (1 is the best), ``branch_score``, ``place`` (1 is the root),
    ``message_id``, ``role`` and ``text``. Ties are broken by the longer branch, and then by the smaller
    leaf message id.

    A null score is treated as 0, a null role or text as empty, and a null ``conv_id`` as an ordinary
    conversation. Rows are deduplicated by ``message_id``, keeping the highest score, and rows with a null
    ``message_id`` are dropped. A message whose parent is missing is a root. Messages in or below a cycle
    have no root, so they belong to no branch.

    ``aggregate`` may group the output rows within each conversation. A conversation of up to
    ``rows_per_task`` rows has its texts attached and is aggregated in the same task, so the texts are
    shuffled once. A larger one is partitioned by message across all tasks, which costs a second shuffle
    and gives the same result.
    """
    text_cols = [or_empty(column).alias(column) for column in ("role", "text")]
    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0)).alias(
        "score"
    )
    rows = messages.where("message_id IS NOT NULL").select(
        *_MESSAGE, "parent_id", score, *text_cols
    )
    links = top_n_per_key(
        rows.drop("role", "text"), _MESSAGE, [F.desc("score"), "parent_id"], 1
    ).drop("rank")
    steps = materialize(_select_branch_steps(materialize(links), per_conversation))

    large_conversations = materialize(
        rows.groupBy("conv_id").count().where(F.col("count") > rows_per_task)
    )
    steps_and_messages = rows.unionByName(steps, allowMissingColumns=True)
    small_df = lookup(
        steps_and_messages, large_conversations, ["conv_id"], "left_anti"
    ).repartition("conv_id")
    large_df = lookup(steps_and_messages, large_conversations, ["conv_id"], "left_semi")
    return aggregate(_with_message_texts(small_df, per_conversation)).union(
        aggregate(_with_message_texts(large_df, per_conversation))
    )


def _select_branch_steps(links: DataFrame, per_conversation: int) -> DataFrame:
    """Select the best branches and return the position (``place``) of each message on them."""
    paths, jump_tables = _compute_ancestor_paths(links)
    parents = links.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = lookup(paths, parents, _MESSAGE, "left_anti").withColumn(
        "branch_score", F.col("total") / F.col("length")
    )
    order_by = [F.desc("branch_score"), F.desc("length"), "message_id"]
    best_leaves = top_n_per_key(
        leaves, ["conv_id"], order_by, per_conversation, "branch"
    )

    # Binary lifting: any distance from the leaf is a sum of distinct powers of two. Longest jumps first keeps the table small.
    steps = best_leaves.select(*_BRANCH, F.col("length").alias("place"), "message_id")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor_step = F.struct(
            (F.col("place") - 2**level).alias("place"),
            F.col("ancestor").alias("message_id"),
        )
        step_and_ancestor = F.inline(
            F.array(F.struct("place", "message_id"), ancestor_step)
        )
        steps = (
            lookup(steps, jump_table, _MESSAGE, "left")
            .select(*_BRANCH, step_and_ancestor)
            .where("place > 0")
        )
    return steps


def _with_message_texts(
    steps_and_messages: DataFrame, per_conversation: int
) -> DataFrame:
    """Given a union of steps and message rows, return the steps with their message's top-ranked role and text.

    Uses a window rather than a join, because a window preserves an existing partitioning by conversation alone.
    """
    steps_first = [F.isnull("place"), F.desc("score"), "parent_id", "role", "text"]
    top_rows = top_n_per_key(
        steps_and_messages, _MESSAGE, steps_first, per_conversation + 1
    )
    message_window = Window.partitionBy(*_MESSAGE)
    best_content = F.min_by(
        F.struct("role", "text"), F.when(F.isnull("place"), F.col("rank"))
    ).over(message_window)
    return (
        top_rows.withColumn("best", best_content)
        .where("place IS NOT NULL")
        .select(*_BRANCH, "place", "message_id", "best.*")
    )


def _compute_ancestor_paths(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and ``total`` score, plus jump tables of its ``ancestor`` 1, 2, 4, ... levels up."""
    frontier = links.selectExpr(
        *_MESSAGE, "parent_id AS ancestor", "1L AS length", "score AS total"
    )
    resolved_paths = []
    jump_tables = []
    prev_pending_count = None
    while True:
        frontier, metrics = materialize_with_metrics(
            frontier, climbing=F.count("ancestor")
        )
        all_paths = reduce(DataFrame.union, [*resolved_paths, frontier])
        # In a forest, every iteration resolves at least one message to its root. No progress means only cycles remain.
        if metrics["climbing"] in (0, prev_pending_count):
            return all_paths.where("ancestor IS NULL"), jump_tables
        pending = frontier.where("ancestor IS NOT NULL")
        prev_pending_count = metrics["climbing"]
        resolved_paths.append(frontier.where("ancestor IS NULL"))
        jump_tables.append(pending.select(*_MESSAGE, "ancestor"))

        ancestor_paths = all_paths.selectExpr(
            "conv_id",
            "message_id AS ancestor",
            "struct(ancestor, length, total) AS above",
        )
        frontier = lookup(
            pending, ancestor_paths, ["conv_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE,
            "above.ancestor",
            "length + zeroifnull(above.length) AS length",
            "total + zeroifnull(above.total) AS total",
        )
