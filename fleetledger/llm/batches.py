"""Texts and their words as flat NumPy arrays, for the work that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is whatever stands between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A kernel sees this many bytes of text at a time, or one longer text; its arrays take some dozen times that.
_SLICE_BYTES = 2**21
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, text: Column, *others: Column
) -> Column:
    """The column that ``kernel`` computes from Arrow arrays of ``text`` and ``others``, a slice at a time."""

    def in_slices(*columns):
        return pa.concat_arrays(
            [
                kernel(*(column[part] for column in columns))
                for part in iter_batch_slices(columns[0])
            ]
        )

    return F.arrow_udf(in_slices, result_type)(text, *others)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows that are small enough to work on at once."""
    bounds = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + _SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start in a flat array, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of rows of these lengths, its row and its place in that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - counts_to_offsets(counts)[rows]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[bounds])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds between them. Null is an empty text."""
    _, bounds, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number equal values alike, from 0. Also returns the value of each number."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed bits for each 64-bit value, by the output function of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_bits(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The value at each place of the random sequence that each seed stands for."""
    return splitmix64(seeds + (places + 1).astype(np.uint64) * _SPLITMIX_GAMMA)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for place in range(width):
        grams *= _SPLITMIX_GAMMA
        grams += hashes[place : place + len(grams)]
    return splitmix64(grams)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts. Word ``n`` is ``data[starts[n]:ends[n]]``.

    Text ``t`` has the bytes from ``byte_bounds[t]`` and the words from ``bounds[t]`` up to the next text's.
    """

    data: np.ndarray
    in_word: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, byte_bounds = flatten_to_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = in_word[:-1] & in_word[1:]
        joined[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        ends = np.flatnonzero(in_word & ~joined[1:]) + 1
        return cls(
            data,
            in_word,
            byte_bounds,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number per word that is equal exactly for equal words, and the vocabulary that it indexes."""
        return dictionary_encode(
            to_binary_array(
                self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
            )
        )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    spellings = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
