"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending copies the whole array, so long cumulative sums are built in blocks of this size.
_BLOCK_SIZE = 512
_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once, rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def cumulative_offsets(lengths: Column) -> Column:
    """Return the prefix sums of ``lengths``: the start offset of each segment, followed by the total length."""

    def append_block(sums: Column, block: Column) -> Column:
        block_sums = F.aggregate(
            block,
            F.slice(sums, -1, 1),
            lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n),
        )
        return F.concat(sums, F.slice(block_sums, 2, _BLOCK_SIZE))

    def compute_prefix_sums(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.aggregate(
            block_starts,
            F.array(F.lit(0)),
            lambda acc, start: append_block(acc, F.slice(values, start, _BLOCK_SIZE)),
        )

    return bind_once(lengths, compute_prefix_sums)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans. Null is treated as an empty array."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = bind_once(
        spans,
        lambda unsorted: span(
            F.sort_array(unsorted["start"]), F.sort_array(unsorted["end"])
        ),
    )
    return F.coalesce(
        bind_once(
            sorted_bounds,
            lambda bounds: merge_sorted_bounds(bounds["start"], bounds["end"]),
        ),
        F.array(),
    )


def total_span_length(disjoint_spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        disjoint_spans,
        F.lit(0).cast("long"),
        lambda acc, x: acc + x["end"] - x["start"],
    )


def span_gaps(disjoint_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the spans. There is always one more gap than there are spans."""
    return F.zip_with(
        F.array_prepend(disjoint_spans["end"], 0),
        F.array_append(disjoint_spans["start"], length),
        span,
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span, with offsets measured in code points.

    Slicing UTF-8 requires a scan from the start of the string, which is too slow for many spans in a
    long text. UTF-32 is fixed-width, so each span is located in constant time.
    """

    def extract_substring(utf32: Column, text_span: Column) -> Column:
        span_bytes = F.substring(
            utf32,
            text_span["start"] * 4 + 1,
            (text_span["end"] - text_span["start"]) * 4,
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(
            spans, lambda text_span: extract_substring(utf32, text_span)
        ),
    )
