"""Rule-based quality filtering of documents and their hosts.

If a host's documents fail far more often than average, all of them are rejected. To avoid rejecting a small
host over a couple of bad pages, its failure rate is first shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    TokenizedTexts,
    dictionary_encode,
    apply_text_kernel,
    ragged_indices,
)
from fleetledger.llm.frames import left_join_as_struct
from fleetledger.operators.joins import lookup
from fleetledger.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A host's pass rate must be at least ``min_host_pass_ratio`` times the average host's.

    ``prior_strength`` bounds the weight of the fitted prior, as a pseudo-count of documents per host. If hosts
    differ only by sampling noise, the fitted strength is infinite and no host's data could outweigh it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.2
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2, 15)
    min_host_pass_ratio: float = 0.5
    prior_strength: tuple[float, float] = (1.0, 1000.0)

    def broken(self, signals: Column) -> Column:
        """Return an array of the names of the rules that a document fails, given its :func:`text_signals`."""
        n_words, (min_length, max_length) = signals["n_words"], self.mean_word_length
        failure_conditions = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * signals["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "symbols": signals["n_symbols"] > self.max_symbols_per_word * n_words,
            "repeated_lines": signals["n_dup_lines"]
            > self.max_dup_line_share * signals["n_lines"],
            "word_length": (signals["word_chars"] < min_length * n_words)
            | (signals["word_chars"] > max_length * n_words),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """A Beta(mean * strength, (1 - mean) * strength) prior over the true failure rates of hosts."""

    mean: float
    strength: float


def text_signals(text: Column) -> Column:
    """Return a struct of the counts in :data:`SIGNALS`, computed over the full text. All are 0 for null text.

    ``word_chars`` counts code points in words. Blank lines are ignored, and a line is a duplicate if it equals
    an earlier one. ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once.
    """
    return apply_text_kernel(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS), text
    )


def with_quality_verdicts(
    signals_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``broken_rules``, ``host_verdict`` and ``kept`` to a DataFrame with ``host`` and ``signals`` columns.

    ``signals_df`` is read twice, so it should be materialized. See :func:`compute_host_verdicts` for edge cases.
    """
    checked = signals_df.withColumn("broken_rules", rules.broken(F.col("signals")))
    with_verdicts = left_join_as_struct(
        checked, F.col("host"), compute_host_verdicts(signals_df, rules), "host_verdict"
    )
    return with_verdicts.withColumn(
        "kept", (F.size("broken_rules") == 0) & ~F.col("host_verdict.rejected")
    )


def filter_by_quality(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass every rule and whose ``host`` is not rejected, with their columns unchanged.

    ``host`` may be a column such as the source, or the domain that ``try_parse_url`` extracts from a URL.
    Null and empty texts fail as too short. Duplicate rows are kept or dropped together. Signals are computed once
    per row: passing rows are staged with their signals in a scratch table while the host verdicts are computed.
    """
    signals = text_signals(F.col("text"))
    passes_rules = F.size(rules.broken(F.col("signals"))) == 0
    packed = documents.select(
        host.alias("host"), signals.alias("signals"), F.struct("*").alias("row")
    )
    signals_df = materialize(
        packed.withColumn("row", F.when(passes_rules, F.col("row")))
    )
    rejected_hosts = materialize(
        compute_host_verdicts(signals_df, rules).where("rejected").select("host")
    )
    return lookup(
        signals_df.where(passes_rules), rejected_hosts, ["host"], "left_anti"
    ).select("row.*")


def compute_host_verdicts(
    signals_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``failure_rate`` and the ``rejected`` flag per ``host``.

    Duplicate rows are all counted. Rows with a null host are unrelated to each other, so their group is
    reported but is excluded from the prior and never rejected. Empty input gives an empty result.
    """
    failed = F.size(rules.broken(F.col("signals"))) > 0
    counts = [F.count("*").alias("n_documents"), F.count_if("failed").alias("n_failed")]
    hosts = materialize(
        signals_df.select("host", failed.alias("failed")).groupBy("host").agg(*counts)
    )
    prior = fit_prior(hosts.where("host IS NOT NULL"), rules)
    smoothed_rate = (F.col("n_failed") + prior.mean * prior.strength) / (
        F.col("n_documents") + prior.strength
    )
    rejected = F.isnotnull("host") & (
        1 - smoothed_rate < rules.min_host_pass_ratio * (1 - prior.mean)
    )
    return hosts.withColumns({"failure_rate": smoothed_rate, "rejected": rejected})


def fit_prior(hosts: DataFrame, rules: QualityRules = QualityRules()) -> BetaPrior:
    """Fit the beta prior by the method of moments.

    Its variance is what remains of the observed variance after removing sampling noise, which is larger for small
    hosts. Hosts are weighted equally, so one that holds a third of the corpus does not dominate the prior.
    """
    failure_rate = F.col("n_failed") / F.col("n_documents")
    moments = hosts.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("n_documents"))
    ).first()
    # Round away floating-point differences caused by the order in which partitions are summed.
    mean, variance, mean_inverse_size = (round(moment or 0.0, 10) for moment in moments)
    min_strength, max_strength = rules.prior_strength
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance <= 0 or mean_inverse_size == 1:
        return BetaPrior(mean, max_strength)
    strength = mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _count_signals(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    is_char_start = (words.data & 0xC0) != 0x80
    counts = [
        words.counts,
        _count_flags_per_row(words.in_word & is_char_start, words.byte_bounds),
        _count_flags_per_row(_IS_SYMBOL[words.data], words.byte_bounds),
        *np.array(
            [
                _line_counts(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ).T,
        _count_flags_per_row(_flag_repeated_trigrams(words), words.bounds),
    ]
    return pa.StructArray.from_arrays(counts, SIGNALS)


def _count_flags_per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _flag_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    word_ids, vocabulary = words.numbered()
    row_indices, positions = ragged_indices(np.maximum(words.counts - 2, 0))
    starts = words.bounds[row_indices] + positions
    bigram_ids, _ = dictionary_encode(
        (row_indices * len(vocabulary) + word_ids[starts]) * len(vocabulary)
        + word_ids[starts + 1]
    )
    trigram_ids, _ = dictionary_encode(
        bigram_ids * len(vocabulary) + word_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts] = is_repeated[repeated_starts + 1] = is_repeated[
        repeated_starts + 2
    ] = True
    return is_repeated
