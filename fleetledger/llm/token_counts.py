"""Exact token counts for a byte-level BPE vocabulary, by rank-synchronous merging of arrays.

A task cuts a slice of texts into pre-tokens and lays the distinct ones end to end as one ragged array
of symbols. In each step every sequence merges all occurrences of its own lowest-ranked pair. When no
pair of a sequence has a rank, its surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from fleetledger.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_to_bytes,
    dictionary_encode,
    apply_text_kernel,
    row_sums,
)

# Suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One probe per character class of the pattern: letter, number, other. A character that groups with none is whitespace.
_PROBE_CHARS = "a1!"
_WHITESPACE_CLASS = len(_PROBE_CHARS)

_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: the symbol for each byte, the mergeable pairs in rank order, and each pair's merged symbol.

    ``seams[a, b]`` is true if any merge joins a symbol ending in byte ``a`` to one starting with byte ``b``.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged_symbols: np.ndarray
    seams: np.ndarray
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizer.json``. Raises ValueError for unsupported tokenizers, which would be miscounted."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in merges],
            np.int32,
        ).T
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        mergeable_bytes = np.zeros((256, 256), bool)
        mergeable_bytes[
            [char_to_byte[a[-1]] for a, _ in merges],
            [char_to_byte[b[0]] for _, b in merges],
        ] = True
        return cls(
            np.array([token_ids[character] for character in char_to_byte], np.int32),
            pd.Index(_pair_keys(left, right)),
            merged,
            mergeable_bytes,
            tuple(
                sorted(
                    (token["content"] for token in config["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(_pair_keys(left, right))
        return np.where(indices < 0, _NO_RANK, indices).astype(np.int32)


def with_token_counts(
    documents: DataFrame, vocabulary: Vocabulary, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each full ``text``, without a shuffle.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Null and empty
    texts have 0 tokens, and invalid UTF-8 bytes count as replacement characters. Each row is counted
    independently, so ids, duplicates and other columns have no effect. Only the vocabulary is sent to the tasks.
    """
    token_count = apply_text_kernel(
        lambda texts: count_tokens(texts, vocabulary), "long", F.make_valid_utf8("text")
    )
    return documents.withColumn(output_col, token_count)


def count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    parts = texts.fill_null("")
    parts_per_text = np.ones(len(texts), np.int64)
    if vocabulary.special_strings:
        split_texts = pc.split_pattern_regex(
            parts, "|".join(map(re.escape, vocabulary.special_strings))
        )
        parts = split_texts.flatten()
        parts_per_text = split_texts.value_lengths().to_numpy()

    data, part_offsets = flatten_to_bytes(parts)
    # Also split wherever no merge can cross. Counts are unaffected, and very long words need far fewer iterations.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.seams[data[:-1], data[1:]]
    is_boundary[find_pre_token_offsets(data, part_offsets)] = True
    boundaries = np.flatnonzero(is_boundary)
    sequence_ids, unique_sequences = dictionary_encode(
        to_binary_array(data, boundaries)
    )
    counts = count_symbols_after_merges(
        *flatten_to_bytes(unique_sequences), vocabulary
    )[sequence_ids]
    text_offsets = np.searchsorted(
        boundaries, part_offsets[counts_to_offsets(parts_per_text)]
    )
    return pa.array(row_sums(counts, text_offsets) + parts_per_text - 1)


def count_symbols_after_merges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the number of symbols left in each non-empty byte sequence after applying all BPE merges."""
    symbols = vocabulary.byte_symbols[data]
    lengths = np.diff(offsets)
    # ranks[i] is the merge rank of the pair (symbols[i], symbols[i + 1]).
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[offsets[1:] - 1] = _NO_RANK
    active = np.arange(len(lengths))
    while len(active):
        active_lengths = lengths[active]
        offsets = counts_to_offsets(active_lengths)
        sequence_ids = np.repeat(np.arange(len(active), dtype=np.int32), active_lengths)
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        keep_mask = (min_ranks != _NO_RANK)[sequence_ids]
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks[sequence_ids]) & keep_mask)
        )
        is_first = merge_idx == offsets[sequence_ids[merge_idx]]
        is_last = merge_idx + 2 == offsets[sequence_ids[merge_idx] + 1]

        symbols[merge_idx], ranks[merge_idx], keep_mask[merge_idx + 1] = (
            vocabulary.merged_symbols[ranks[merge_idx]],
            _NO_RANK,
            False,
        )
        lengths[active] -= np.bincount(sequence_ids[merge_idx], minlength=len(active))
        merge_idx = np.cumsum(keep_mask, dtype=np.int32)[merge_idx] - 1
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[min_ranks != _NO_RANK]

        changed_pairs = np.concatenate((merge_idx[~is_first] - 1, merge_idx[~is_last]))
        ranks[changed_pairs] = vocabulary.ranks(
            symbols[changed_pairs], symbols[changed_pairs + 1]
        )
    return lengths


def find_pre_token_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pattern splits the texts, including the final end offset.

    A pre-token is a run of letters, numbers, whitespace or other characters. The last whitespace character
    before a non-whitespace run is its own pre-token or, if it is a space, becomes the start of that run.
    """
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first_bytes = data[char_offsets[:-1]]
    char_classes = _classify_characters(data, first_bytes)
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True

    class_changes = (char_classes[:-1] != char_classes[1:]) & ~is_text_boundary[1:-1]
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= class_changes
    last_spaces = np.flatnonzero(
        class_changes & (char_classes[:-1] == _WHITESPACE_CLASS)
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[first_bytes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((first_bytes == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[first_bytes[matches + distance] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return char_offsets[is_boundary]


def _classify_characters(data: np.ndarray, first_bytes: np.ndarray) -> np.ndarray:
    """Classify each distinct character by probing the pre-tokenizer, since Unicode versions disagree on what is a letter."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_points: list[int]) -> np.ndarray:
        probe_results = (
            [len(pre_tokenize(probe + chr(code))) == 1 for probe in _PROBE_CHARS]
            for code in code_points
        )
        return np.array(
            [[*matches, True].index(True) for matches in probe_results], np.uint8
        )

    char_classes = classify(list(range(128)))[first_bytes & 0x7F]
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    indices, unique_code_points = dictionary_encode(non_ascii)
    char_classes[first_bytes >= 0x80] = classify(unique_code_points.to_pylist())[
        indices
    ]
    return char_classes


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in ``aaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # An odd multiplier larger than any symbol id makes the keys unique and distributes them well in a hash table.
    return left.astype(np.int64) * 2_654_435_761 + right


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 bytes to themselves, the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
