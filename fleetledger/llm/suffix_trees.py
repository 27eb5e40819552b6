"""Sparse word-level suffix trees: suffix selection, and repeat detection within a group's subtree.

Each window of words is represented by its minimizer: of the suffixes whose prefix lies entirely inside
the window, the one with the lowest prefix hash. Identical windows select the same minimizer, so they land
in the same subtree, and adjacent windows usually share one. Each suffix carries an *excerpt*: the words
of all the windows it represents, of which the first ``lead`` precede the suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import (
    TokenizedTexts,
    hash_ngrams,
    dictionary_encode,
    ragged_indices,
    hash_words,
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie stored as a suffix array (``leaves``) and an LCP array (``branch_depths``).

    An internal node of depth ``d`` is a maximal run of leaves with a common prefix of at least ``d`` words.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> SuffixTree:
        """Build the tree from a matrix with one suffix per row."""
        depth = suffixes.shape[1]
        leaves = np.argsort(suffixes.view(f"V{depth * suffixes.itemsize}").ravel())
        sorted_suffixes = suffixes[leaves]
        mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
        return cls(
            leaves,
            np.concatenate(
                (
                    [0],
                    np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth),
                )
            ),
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each suffix, the id of its shallowest ancestor that is at least ``depth`` words deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def select_suffixes(
    texts: pa.Array, window: int, prefix_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Select the minimizer suffixes for all windows of ``texts``, and return their row indices and metadata columns.

    The columns are the ``prefix`` hash, the ``lead``, and the excerpt's first word index (``start``) and
    byte range. In periodic text the same excerpt recurs every few words. It is emitted once, and
    ``stretch`` is the distance in words from its first occurrence to its last.
    """
    words = TokenizedTexts.of(texts)
    word_ids, vocabulary = words.numbered()
    prefix_hashes = hash_ngrams(hash_words(vocabulary)[word_ids], prefix_length)
    rows, positions = ragged_indices(np.maximum(words.counts - window + 1, 0))
    window_starts = words.bounds[rows] + positions
    minimizers = _sliding_argmin(prefix_hashes, window - prefix_length + 1)[
        window_starts
    ]

    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    rows = rows[run_starts]
    starts = window_starts[run_starts]
    minimizers = minimizers[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + window - 1
    may_match_previous = (
        (np.diff(rows) == 0)
        & (np.diff(lengths) == 0)
        & (np.diff(prefix_hashes[minimizers]) == 0)
    )
    duplicates = np.flatnonzero(may_match_previous) + 1
    for position in range(lengths.max(initial=0)):
        offsets = np.minimum(position, lengths[duplicates] - 1)
        duplicates = duplicates[
            word_ids[starts[duplicates] + offsets]
            == word_ids[starts[duplicates - 1] + offsets]
        ]

    retained = np.delete(np.arange(len(starts)), duplicates)
    last_starts = starts[retained + np.diff(retained, append=len(starts)) - 1]
    rows = rows[retained]
    starts = starts[retained]
    minimizers = minimizers[retained]
    lengths = lengths[retained]
    return rows, {
        "prefix": prefix_hashes[minimizers].view(np.int64),
        "lead": minimizers - starts,
        "start": starts - words.bounds[rows],
        "stretch": last_starts - starts,
        "first_byte": words.starts[starts] - words.byte_bounds[rows],
        "n_bytes": words.ends[starts + lengths - 1] - words.starts[starts],
    }


def find_repeats(
    excerpts: pa.Array, leads: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the suffixes that repeat a window from a document with a smaller id. The input must hold complete prefix groups.

    Returns their row indices, and the start and exclusive end word index of each repeat within its excerpt.
    Leaves under a node of depth ``d`` share ``d`` words. They match on a full window if they also share
    the preceding ``window - d`` words, which is checked with a second tree built on the reversed leads.
    Combining the matches at all depths extends a leaf's repeat as far as possible in both directions.
    """
    words = TokenizedTexts.of(excerpts)
    rows, positions = ragged_indices(words.counts)
    aligned = np.zeros((len(leads), 2 * window), np.uint32)
    aligned[rows, window + positions - leads[rows]] = words.numbered()[0] + 1
    forward_tree = SuffixTree.of(aligned[:, window:].copy())
    backward_tree = SuffixTree.of(aligned[:, window - 1 :: -1].copy())

    depths = words.counts - leads
    starts, ends = leads.copy(), leads.copy()
    for lookback in range(leads.max(initial=0) + 1):
        depth = window - lookback
        leaves = np.flatnonzero((leads >= lookback) & (depths >= depth))
        node_ids, unique_nodes = dictionary_encode(
            (
                forward_tree.nodes_at(depth) * len(leads)
                + backward_tree.nodes_at(lookback)
            )[leaves]
        )
        min_doc_ids = np.full(len(unique_nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, node_ids, doc_ids[leaves])
        duplicates = leaves[doc_ids[leaves] > min_doc_ids[node_ids]]
        starts[duplicates], ends[duplicates] = leads[duplicates] - lookback, np.maximum(
            ends[duplicates], leads[duplicates] + depth
        )
    repeat_rows = np.flatnonzero(ends > starts)
    return repeat_rows, starts[repeat_rows], ends[repeat_rows]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes. Ties resolve to the first."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)
