"""Detect and redact credentials, using only built-in functions and no shuffle.

Credentials with a known format are detected by regex. Random keys with no known format are detected by
entropy: a window slides over every long run of key characters, and the run is flagged if any window
has about the entropy of random characters from its class, unless the allow-list suppresses it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.frames import or_empty, unused_column_name
from fleetledger.llm.spans import (
    bind_once,
    extract_span_texts,
    span_gaps,
    merge_spans,
    cumulative_offsets,
)


class SecretPattern(NamedTuple):
    """A regex rule. Capture ``group`` is the secret; it must end the match and have at least ``min_length`` characters."""

    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """Entropy threshold for strings over ``alphabet``: at least ``min_bits`` in any ``window`` consecutive characters.

    A shorter string is scored as a single window of its own length. ``n`` characters have at most
    ``log2(n)`` bits, so the threshold is scaled down proportionally.
    """

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{12,}"),
    "hex": SecretPattern(r"[0-9a-f]{32,}"),
}
ENTROPY_KIND = "entropy"
SECRET_KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)

_DECIMAL_FRACTION_REGEX = (
    r"(?<=[0-9]\.)[0-9]++(?:[eE][-+]?[0-9]++)?+[A-Za-z]?+(?![A-Za-z0-9])"
)
ENTROPY_CANDIDATE_PATTERN = SecretPattern(
    rf"(?<![A-Za-z0-9+/_-])(?!{_DECIMAL_FRACTION_REGEX})[A-Za-z0-9+/_-]{{20,}}+"
)

# Each match ends at one slash in a URL path.
_URL_PATH_SLASH_REGEX = r"((?:://|\G(?!\A))[^\s/?#]*+)/"

# Order matters: a candidate is assigned to the first class whose alphabet contains all of its characters.
CHARACTER_CLASSES = (
    CharacterClass(string.digits, 32, 3.0),
    CharacterClass(string.hexdigits, 24, 3.0),
    CharacterClass(string.ascii_uppercase, 20, 3.35),
    CharacterClass(string.ascii_lowercase, 20, 3.35),
    CharacterClass(string.digits + string.ascii_uppercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_lowercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 20, 3.7),
)

# Letter bigrams that are rare in real words but make up one in eight random bigrams.
_UNPRONOUNCEABLE_REGEX = r"(?:[jqv][b-df-hj-np-tv-xz]|[b-df-hj-np-tv-xz][jqx](?![aeiou])|x[bdgkmnrsvwz]|z[b-dfghkmnrsv])"

# High-entropy false positives: placeholders; integrity hashes; UUIDs; words of four or more letters,
# including within camel case; uppercase words; standalone short words and numbers; separators.
ALLOW_LIST = (
    r"(?i)\A.*(?:example|placeholder|abcdefgh|0123456789|1234567890).*",
    r"\Asha(?:256|384|512)-.*",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    rf"(?:(?=[A-Z])|(?<![A-Za-z]))(?=[A-Za-z][a-z]{{3}})(?=[A-Z]?[a-z]*?[aeiouy])[A-Z]?+(?![a-z]*?{_UNPRONOUNCEABLE_REGEX})[a-z]++",
    rf"(?<![A-Za-z])(?=[A-Z]*?[AEIOUY])(?![A-Z]*?{_UNPRONOUNCEABLE_REGEX.upper()})[A-Z]{{4,}}+(?![a-z])",
    r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{1,3}|[A-Z]{1,4}|v?[0-9]{1,4})(?![A-Za-z0-9])",
    r"[+/_-]",
)

# What must remain after allow-list matches are replaced with spaces: twelve characters, each at most one space apart.
_MIN_RESIDUAL_REGEX = r"(?:[^ ] ?){12}"


def find_secrets(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return an array of (kind, start, end) in code points, sorted by start and then by :data:`SECRET_KINDS` order.

    Matches of one kind are leftmost and non-overlapping; matches of different kinds may overlap. Entropy
    detection scores URL paths segment by segment and skips the fractional part of numbers. The regexes in
    ``allow_list`` mask the parts of a candidate that they match. The candidate is reported only if twelve
    characters remain with at most one masked part between consecutive ones, so a key is detected however
    many words surround it. The allow-list never suppresses pattern matches. Texts of any length are
    scanned in full, and a null text yields an empty array.
    """
    text = or_empty(text)
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def is_random_key(candidate: Column) -> Column:
        value = candidate["value"]
        return F.regexp_replace(value, allow_regex, " ").rlike(
            _MIN_RESIDUAL_REGEX
        ) & _has_high_entropy(value)

    segmented_text = F.when(
        text.contains("://"), F.regexp_replace(text, _URL_PATH_SLASH_REGEX, "$1 ")
    ).otherwise(text)
    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in SECRET_PATTERNS.items()
    }
    matches_by_kind[ENTROPY_KIND] = F.filter(
        _find_matches(segmented_text, ENTROPY_CANDIDATE_PATTERN), is_random_key
    )

    def to_sortable_structs(kind: str) -> Column:
        rank_col = F.lit(SECRET_KINDS.index(kind)).alias("rank")
        kind_col = F.lit(kind).alias("kind")
        return F.transform(
            matches_by_kind[kind],
            lambda match: F.struct(
                match["start"].alias("start"), rank_col, kind_col, _end_offset(match)
            ),
        )

    sorted_matches = F.sort_array(F.concat(*map(to_sortable_structs, SECRET_KINDS)))
    return F.transform(
        sorted_matches,
        lambda match: F.struct(
            match["kind"].alias("kind"),
            match["start"].alias("start"),
            _end_offset(match),
        ),
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``; overlapping secrets share a single mask.

    All rows, including duplicates, and all other columns are preserved. A text without secrets is
    returned unchanged, even if it is null or empty.
    """
    spans_name = unused_column_name(documents, "secrets")
    text = F.col("text")
    redacted = F.array_join(
        extract_span_texts(text, span_gaps(F.col(spans_name), F.length(text))), mask
    )
    scanned = documents.withColumn(
        spans_name, merge_spans(find_secrets(text, allow_list))
    )
    return scanned.withColumn(
        "text", F.when(F.size(spans_name) > 0, redacted).otherwise(text)
    ).drop(spans_name)


def max_window_entropy(
    value: Column, alphabet: Column, window: Column, enough: Column
) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters, or 0 if there are fewer.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the count ``n`` of each character.
    Advancing the window changes only two counts, so the sum is updated incrementally. The search stops
    early at the first window with at least ``enough`` bits.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(counts: Column, term_sum: Column, max_entropy: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("terms"), max_entropy.alias("peak")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        count = state["counts"][symbol]
        head = F.slice(counts, 1, symbol)
        tail = F.slice(counts, symbol + 2, F.size(counts))
        new_counts = F.concat(head, F.array(count + delta), tail)
        return make_state(
            new_counts,
            state["terms"] + entropy_term(count + delta) - entropy_term(count),
            state["peak"],
        )

    def update_max_entropy(state: Column) -> Column:
        return make_state(
            state["counts"],
            state["terms"],
            F.greatest(state["peak"], F.log2(window) - state["terms"] / window),
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            after_remove = F.when(index < window, acc).otherwise(
                update_count(acc, symbols[index - window], -1)
            )
            after_add = bind_once(
                after_remove, lambda state: update_count(state, symbols[index], 1)
            )
            return (
                F.when(acc["peak"] >= enough, acc)
                .when(index < window - 1, after_add)
                .otherwise(bind_once(after_add, update_max_entropy))
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), F.length(alphabet)), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        )["peak"]

    return bind_once(
        F.transform(
            F.split(value, ""), lambda character: F.instr(alphabet, character) - 1
        ),
        scan_windows,
    )


def _has_high_entropy(value: Column) -> Column:
    def meets_threshold(params: Column) -> Column:
        return (
            max_window_entropy(
                value, params["alphabet"], params["window"], params["min_bits"]
            )
            >= params["min_bits"]
        )

    def scale_to_length(char_class: CharacterClass) -> Column:
        window = F.least(F.length(value), F.lit(char_class.window))
        min_bits = (
            F.log2(window) / F.log2(F.lit(char_class.window)) * char_class.min_bits
        )
        return F.struct(
            F.lit(char_class.alphabet).alias("alphabet"),
            window.alias("window"),
            min_bits.alias("min_bits"),
        )

    class_params = map(scale_to_length, CHARACTER_CLASSES)
    class_conditions = [
        value.rlike(f"^[{char_class.alphabet}]++$") for char_class in CHARACTER_CLASSES
    ]
    return bind_once(
        F.coalesce(*map(F.when, class_conditions, class_params)), meets_threshold
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return the (value, start, end) of each match. Offsets are cumulative sums of the gap and match lengths."""

    def to_match_struct(full_match: Column, end: Column) -> Column:
        value = (
            F.regexp_extract(full_match, pattern.regex, pattern.group)
            if pattern.group
            else full_match
        )
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(full_matches))
        ends = cumulative_offsets(
            F.zip_with(
                gaps,
                full_matches,
                lambda gap, full_match: F.length(gap) + F.length(full_match),
            )
        )
        match_structs = F.zip_with(
            full_matches, F.slice(ends, 2, F.size(full_matches)), to_match_struct
        )
        return F.when(F.size(full_matches) > 0, match_structs).otherwise(F.array())

    matches = bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), add_offsets
    )
    return F.filter(
        matches, lambda match: match["end"] - match["start"] >= pattern.min_length
    )


def _end_offset(secret: Column) -> Column:
    return secret["end"].alias("end")
