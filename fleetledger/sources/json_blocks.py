"""Speculative structural scan of a JSON file split, without access to the preceding bytes.

A task does not know whether its split starts inside a string, or at what nesting depth. It therefore counts quotes
and records the outermost objects for both cases (inside and outside a string), with depths relative to the split's start.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "file_path string, file_size long, split long, offset long, bytes int, text binary, quotes long,"
    " outlines array<struct<depth: long, level: long, before: long, starts: int, first: int, last: int>>"
)
_SPLIT_KEY = ("file_path", "file_size", "split")


class ScanState(NamedTuple):
    """Scan state of a split at the end of a block. Depths are relative to the start of the split.

    Attributes:
        depth: Nesting depth at the end of the block.
        level: Minimum depth at which an object has opened so far.
        before: Number of objects opened at that level in earlier blocks.
        starts: Number of objects opened at that level in this block. ``first`` and ``last`` are the
            byte offsets of the first and last of them.
    """

    depth: int = 0
    level: int = 2**62
    before: int = 0
    starts: int = 0
    first: int | None = None
    last: int | None = None


def outlined_blocks(
    fragments: Iterator[pa.RecordBatch], layout: pa.Schema, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the ``text`` of consecutive fragments, each starting with a brace, into :data:`BLOCK_SCHEMA` rows.

    ``offset`` and ``quotes`` are counted from the start of the split. ``outlines`` holds two scan states: the
    first applies if the split starts outside a string, and the second if it starts inside one.
    """
    for split_key, blocks in groupby(
        _merge_fragments(fragments, block_bytes), itemgetter(0)
    ):
        offset = 0
        quote_count = 0
        states = [ScanState(), ScanState()]
        for block_index, (_, text) in enumerate(blocks):
            # A file's first fragment has no preceding delimiter, so drop the brace that was prepended to it.
            text = text[1:] if block_index == split_key["split"] == 0 else text
            quote_count, states = _scan_block(text, quote_count, states)
            block = {
                "offset": offset,
                "bytes": len(text),
                "text": text,
                "quotes": quote_count,
                "outlines": states,
            }
            yield pa.RecordBatch.from_pylist([split_key | block], layout)
            offset += len(text)


def _merge_fragments(
    fragments: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    for batch in fragments:
        texts = batch["text"].cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        group_keys = (
            batch["file_path"],
            batch["split"],
            pa.array(offsets[:-1] // block_bytes),
        )
        run_ends = np.unique(
            np.concatenate([pc.run_end_encode(key).run_ends for key in group_keys])
        )
        for start, end in pairwise([0, *run_ends]):
            yield {name: batch[name][start].as_py() for name in _SPLIT_KEY}, data[
                offsets[start] : offsets[end]
            ].to_pybytes()


def _scan_block(
    text: bytes, quote_count: int, previous_states: list[ScanState]
) -> tuple[int, list[ScanState]]:
    """Advance the quote count and both scan states over one block.

    Blocks end just before a brace, which cannot be escaped, so an escape sequence never spans two blocks.
    """
    data = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quote_positions = np.flatnonzero(data == ord('"'))
    # Map square brackets to braces; their ASCII codes differ only in this bit.
    normalized = data | 0x20
    bracket_positions = np.flatnonzero(
        (normalized == ord("{")) | (normalized == ord("}"))
    )
    quote_parity = (
        np.searchsorted(quote_positions, bracket_positions) + quote_count
    ) % 2

    states = []
    for starts_in_string, previous in enumerate(previous_states):
        structural_positions = bracket_positions[quote_parity == starts_in_string]
        depths = np.cumsum(
            np.append(
                previous.depth,
                np.where(normalized[structural_positions] == ord("{"), 1, -1),
            )
        )
        is_object_start = data[structural_positions] == ord("{")
        level = depths[:-1][is_object_start].min(initial=previous.level)
        object_starts = structural_positions[is_object_start & (depths[:-1] == level)]
        preceding_count = (
            previous.before + previous.starts if level == previous.level else 0
        )
        states.append(
            ScanState(
                depths[-1],
                level,
                preceding_count,
                len(object_starts),
                *object_starts[:1],
                *object_starts[-1:],
            )
        )
    return quote_count + len(quote_positions), states
