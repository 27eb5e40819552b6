"""Conversations as training text with a loss mask, and back again, with built-in functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.frames import releasing_shuffles
from fleetledger.llm.reply_trees import select_best_branches
from fleetledger.llm.spans import extract_span_texts, cumulative_offsets, span


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, the role, ``separator``, the text and ``closing``.

    Neither those three nor the ``reserved`` strings of other formats may occur in a role or text, where
    they could forge a turn. Each is broken up by the character ``escape`` after its first character, and
    ``escape`` itself is doubled. All other text stays as it is.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)

    def escaped(self, text: Column) -> Column:
        controls = (self.opening, self.separator, self.closing, *self.reserved)
        places = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return F.regexp_replace(
            text, "|".join([re.escape(self.escape), *places]), f"$0\\{self.escape}"
        )

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Read a formatted conversation back, as an array of the original (role, text)."""

        def turn(body: Column) -> Column:
            role, text = (
                self.unescaped(F.substring_index(body, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        parts = F.split(
            F.replace(formatted, F.lit(self.opening), F.lit("")),
            re.escape(self.closing),
        )
        return F.transform(F.filter(parts, lambda body: body != ""), turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All that lies under the loss mask, unescaped."""
        return self.unescaped(
            F.array_join(extract_span_texts(formatted, loss_spans), "")
        )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    per_conversation: int = 1,
    turns_per_row: int | None = None,
) -> DataFrame:
    """One row for each of the best branches of ``messages``; see :func:`best_branches`, also for odd rows.

    The columns are ``conv_id``, ``branch``, ``branch_score``, ``part``, ``message_ids``, the ``formatted``
    text and ``loss_spans``: the code points of each text in a loss role, without the markers around it.
    Other input columns are ignored, nothing is cut however long it is, and no messages give no rows.

    A branch is one row, part 1, and is first held by one task in this last step. Where a branch could be
    too large for that, ``turns_per_row`` spreads it over several parts that join to the same text.
    """
    opening, separator, closing = map(
        F.lit, (template.opening, template.separator, template.closing)
    )
    rendered = F.concat(
        opening, template.escaped(F.col("role")), separator, "text", closing
    )
    loss_length = F.when(F.col("role").isin(*template.loss_roles), F.length("text"))
    turn = F.struct(
        "place",
        "message_id",
        rendered.alias("rendered"),
        loss_length.alias("loss_length"),
    )
    part = (
        F.ceil(F.col("place") / turns_per_row)
        if turns_per_row
        else F.lit(1).cast("long")
    )

    def in_order(steps: DataFrame) -> DataFrame:
        return (
            steps.withColumn("text", template.escaped(F.col("text")))
            .groupBy("conv_id", "branch", "branch_score", part.alias("part"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        )

    with releasing_shuffles(messages.sparkSession):
        branches = select_best_branches(messages, per_conversation, in_order)

    def loss_span(length: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        return F.when(length.isNotNull(), span(end - length, end))

    turn_ends = F.slice(
        cumulative_offsets(F.transform("turns.rendered", F.length)), 2, F.size("turns")
    )
    return branches.withColumns(
        {
            "message_ids": F.col("turns.message_id"),
            "formatted": F.array_join("turns.rendered", ""),
            "loss_spans": F.array_compact(
                F.zip_with("turns.loss_length", turn_ends, loss_span)
            ),
        }
    ).drop("turns")
