import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import quality_rules
from fleetledger.llm.quality_rules import (
    QualityRules,
    fit_prior,
    with_quality_verdicts,
    filter_by_quality,
    text_signals,
)
from fleetledger.llm.queries import quality_verdicts
from fleetledger.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def signals_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<🙂>", " ", " ", "\n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x y z",
        "x y z",
        generate_text(1, 250_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    signals_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", text_signals(F.col("text"))
    )
    assert collect_sorted_rows(signals_df) == list(enumerate(map(signals_of, texts)))


def test_each_rule_at_its_threshold(spark):
    passage = generate_text("passage", 25)
    cases = {
        "50 words": (generate_text(1, 50), True),
        "49 words": (generate_text(2, 49), False),
        "half repeated": (f"{passage} {generate_text(3, 50)} {passage}", True),
        "over half repeated": (f"{passage} {generate_text(4, 49)} {passage}", False),
        "some symbols": (generate_text(5, 50) + "#" * 10, True),
        "many symbols": (generate_text(6, 50) + "#" * 11, False),
        "half the lines repeated": (generate_text(7, 60) + "\nmenu" * 3, True),
        "most lines repeated": (generate_text(8, 60) + "\nmenu" * 4, False),
        "endless word": (generate_text(9, 60) + "x" * 1000, False),
    }
    rows = [(n, text, None) for n, (text, _) in enumerate(cases.values())]
    filtered_df = filter_by_quality(
        create_documents_df(spark, rows, ", host string"), F.col("host")
    )
    assert [list(cases)[n] for (n,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        name for name, (_, should_pass) in cases.items() if should_pass
    ]


def test_rejects_large_host_but_not_small_host_with_same_failure_rate(spark):
    host_counts = {f"usual{n}": (20 - n % 5, n % 5) for n in range(30)} | {
        "spam": (15, 45),
        "tiny": (1, 3),
        None: (5, 45),
    }
    rows = [
        (7, text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [generate_text(1, 60)] * n_passed + [None] * n_failed
    ]
    df = with_extra_columns(
        create_documents_df(spark, rows, ", site string"),
        "host",
        "signals",
        "ban",
        "rejected",
        "ban__own_key",
    )
    filtered_df = filter_by_quality(df, F.col("site"))
    assert dict(filtered_df.groupBy("site").count().collect()) == {
        h: n_passed for h, (n_passed, _) in host_counts.items() if h != "spam"
    }
    assert filtered_df.columns == df.columns
    assert_extra_columns_preserved(
        filtered_df, "host", "signals", "ban", "rejected", "ban__own_key"
    )


def test_filter_computes_signals_once_per_text(spark, monkeypatch):
    texts_processed = spark.sparkContext.accumulator(0)
    count_signals = quality_rules._count_signals

    def count_signals_spy(texts):
        texts_processed.add(len(texts))
        return count_signals(texts)

    monkeypatch.setattr(quality_rules, "_count_signals", count_signals_spy)
    rows = [(n, generate_text(n, 60 if n % 4 else 10)) for n in range(40)]
    filtered_df = filter_by_quality(
        create_documents_df(spark, rows), F.col("doc_id") % 3
    )
    assert collect_sorted_rows(filtered_df) == [row for row in rows if row[0] % 4]
    assert texts_processed.value == len(rows)


@pytest.mark.parametrize("bounds", [(1, 1000), (50, 60)])
def test_smoothed_rates_match_reference_fit_and_edge_case_rows_get_verdicts(
    spark, bounds
):
    host_counts = {
        "a": (30, 2),
        "b": (8, 4),
        "": (1, 3),
        "d": (3, 27),
        "e": (20, 0),
        None: (1, 6),
    }
    sizes, failures = np.array(
        [
            (n_passed + n_failed, n_failed)
            for host, (n_passed, n_failed) in host_counts.items()
            if host is not None
        ]
    ).T
    mean = np.mean(failures / sizes)
    mean_inverse_size = np.mean(1 / sizes)
    fitted_strength = (
        mean
        * (1 - mean)
        * (1 - mean_inverse_size)
        / (np.var(failures / sizes, ddof=1) - mean * (1 - mean) * mean_inverse_size)
        - 1
    )
    strength = np.clip(fitted_strength, *bounds)

    texts_by_host = {
        host: [generate_text(1, 60)] * n_passed + (EDGE_CASE_TEXTS * 5)[:n_failed]
        for host, (n_passed, n_failed) in host_counts.items()
    }
    df = create_documents_df(
        spark,
        [(None, text, host) for host, texts in texts_by_host.items() for text in texts],
        ", host string",
    )
    extra_columns = ("failed", "rejected", "n_documents", "host_verdict_own_key")
    signals_df = materialize(df.withColumn("signals", text_signals(F.col("text"))))
    verdicts_df = with_quality_verdicts(
        with_extra_columns(signals_df, "kept", "host_verdict", *extra_columns),
        QualityRules(prior_strength=bounds),
    )
    host_verdicts = (
        verdicts_df.groupBy("host", "host_verdict.failure_rate")
        .agg(F.count_if("kept"))
        .collect()
    )
    assert len(host_verdicts) == len(host_counts)
    for host, failure_rate, n_kept in host_verdicts:
        n_passed, n_failed = host_counts[host]
        assert failure_rate == pytest.approx(
            (n_failed + mean * strength) / (n_passed + n_failed + strength)
        )
        assert n_kept == (
            0 if host is not None and 1 - failure_rate < (1 - mean) / 2 else n_passed
        )
    assert_extra_columns_preserved(verdicts_df, *extra_columns)
    assert with_quality_verdicts(signals_df.limit(0)).isEmpty()


def test_fit_prior_recovers_beta_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    prior = fit_prior(
        create_df(
            spark,
            "n_documents long, n_failed long",
            list(zip(sizes, failures, strict=True)),
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.15)


@pytest.mark.parametrize("rows", [[], [(None, text) for text in EDGE_CASE_TEXTS]])
def test_filter_returns_no_rows_for_empty_or_all_failing_input(spark, rows):
    assert filter_by_quality(
        create_documents_df(spark, rows), F.lit("one host")
    ).isEmpty()


def test_quality_verdicts_keeps_high_quality_sample_documents(
    spark, sample_dir, sample
):
    report = {row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()}
    for doc_id, text in sample("documents", "doc_id", "text"):
        n_words, n_characters, n_symbols, _, n_duplicate_lines, n_repeated_words = (
            signals_of(text)
        )
        base_failed = n_words < 50 or 2 * n_repeated_words > n_words
        assert report[doc_id][1:7] == (
            n_words,
            n_characters,
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            base_failed,
        )
    for doc_id, quality in sample("labels", "doc_id", "quality"):
        assert report[doc_id].kept == (quality == 1 and not report[doc_id].base_failed)
