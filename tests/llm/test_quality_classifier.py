import zlib

import numpy as np
import pytest

from fleetledger.llm import quality_classifier
from fleetledger.llm.byte_network import STRIDE, WIDTH, ByteNetwork, Chunks, fit
from fleetledger.llm.quality_classifier import train_classifier, with_quality_score
from fleetledger.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_every_byte_window_is_contained_in_a_chunk():
    text = generate_text(1, 100).encode()
    chunks = Chunks.of([b"", text])
    assert all(
        text[offset : offset + WIDTH] in chunks.data[1 + offset // STRIDE].tobytes()
        for offset in range(len(text))
    )
    assert np.add.reduceat(chunks.shares, chunks.firsts).ravel() == pytest.approx(
        [1, 1]
    )


def test_edge_case_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(rng)
    network.output_weights[:] = rng.normal(0, 0.3, network.output_weights.shape)

    def apply_filter(weights, window):
        return sum(
            weights[i] @ network.embedding[byte]
            for i, byte in enumerate(window.ljust(WIDTH, b"\xff"))
        )

    def reference_probability(text):
        length, features = max(len(text), 1), []
        for weights in network.filters:
            mean, maximum, tie_score = 0, -np.inf, 0
            for start in range(0, length, STRIDE):
                *_, second, peak = sorted(
                    apply_filter(weights, text[start + offset :][:WIDTH])
                    for offset in range(STRIDE)
                )
                chunk_weight = min(length - start, STRIDE) / length
                mean = mean + chunk_weight * peak
                maximum = max(maximum, peak)
                tie_score = tie_score + 8 * chunk_weight * (peak - second < 1e-5)
            features.append((mean, maximum, tie_score))
        hidden = np.tanh(
            np.transpose(features).ravel() @ network.hidden_weights
            + network.hidden_bias
        )
        return 1 / (
            1 + np.exp(-hidden @ network.output_weights - network.output_bias[0])
        )

    texts = [*EDGE_CASE_TEXTS, "ab" * STRIDE, generate_text(1, 60)]
    scores = collect_sorted_rows(
        with_quality_score(create_documents_df(spark, list(enumerate(texts))), network),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_probability((t or "").encode()) for t in texts], abs=1e-4
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    network.output_weights[:] = rng.normal(size=network.output_weights.shape)
    texts = [b"", b"ab" * 200, generate_text(1, 80).encode()]
    labels = np.array([0, 0, 1])

    def loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        ), name


def test_detects_spam_anywhere_in_long_text():
    # The spam snippet is synthetic test data.
    spam = " $$$ BUY $$$ "
    texts = [
        f"{generate_text(n, n)}{' ' if n % 2 else spam}{generate_text(n + 0.5, 30)}".encode()
        for n in range(100)
    ]
    network = fit(texts, np.arange(100) % 2, steps=120)
    long_text = generate_text("long", 20_000)
    clean_score, *spam_scores = network.probabilities(
        [text.encode() for text in (long_text, spam + long_text, long_text + spam)]
    )
    assert clean_score > 0.7 and max(spam_scores) < 0.3


def test_detects_repetitive_text_regardless_of_repeated_word():
    # The repetitive texts are synthetic test data.
    repetitive_texts = [
        f"{generate_text(f'loop {n}', 1)} ".encode() * 200 for n in range(45)
    ]
    clean_texts = [generate_text(n, 200).encode() for n in range(100)]
    network = fit(
        [*repetitive_texts[:5], *clean_texts[:60]],
        np.repeat([0, 1], [5, 60]),
        steps=120,
    )
    assert (
        network.probabilities(repetitive_texts[5:]).max() < 0.3
        and network.probabilities(clean_texts[60:]).min() > 0.7
    )


def test_score_is_independent_of_other_texts_in_batch():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    network.output_weights[:] = rng.normal(0, 0.2, network.output_weights.shape)
    texts = [b"", b"", b"ab" * 200, b"ab" * 200, generate_text(1, 80).encode()]
    unbatched_scores = [network.probabilities([text])[0] for text in texts]
    assert network.probabilities(texts) == pytest.approx(unbatched_scores, abs=1e-5)


def test_training_sample_is_bounded_untruncated_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda texts, labels, seed: dict(zip(texts, labels, strict=True)),
    )
    df = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(100)])
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(80)])
    examples = train_classifier(df, labels_df, max_examples=30)
    assert (
        len(examples) == 30
        and examples.items()
        <= {generate_text(n, 20).encode(): n % 2 for n in range(80)}.items()
    )
    assert list(
        train_classifier(df.repartition(7), labels_df, max_examples=30)
    ) == list(examples)
    assert 800 < sum(map(len, train_classifier(df, labels_df, max_bytes=1000))) <= 1000

    edge_case_df = with_extra_columns(
        create_documents_df(
            spark, [(1, "a"), (1, "a"), (2, None), (3, "b"), (None, "c")]
        ),
        "label",
        "draw",
    )
    edge_case_labels_df = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)]
    )
    assert train_classifier(edge_case_df, edge_case_labels_df) == {b"a": 0.5, b"": 0}


def test_scores_edge_case_texts_with_empty_training_set(spark):
    network = train_classifier(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    df = with_extra_columns(
        create_documents_df(
            spark, [(None, text) for text in (*EDGE_CASE_TEXTS, "x" * 3_000_000)]
        ),
        "score",
        "draw",
    )
    scored_df = with_quality_score(df, network)
    assert collect_sorted_rows(scored_df, "score") == [(0.5,)] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert_extra_columns_preserved(scored_df, "draw")
    assert with_quality_score(create_documents_df(spark, []), network).collect() == []


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir, sample):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labelled_rows = [
        (quality, scores[doc_id])
        for doc_id, quality in sample("labels", "doc_id", "quality")
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for quality, row in labelled_rows
                    if row.held_out and quality == label
                ]
            )
            >= 0.9
        )
