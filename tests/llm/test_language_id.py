import math
import random
import re
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from fleetledger.llm import gram_vectors
from fleetledger.llm.gram_vectors import NgramFeatureSpace, cluster
from fleetledger.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    load_language_model,
    save_language_model,
    with_language,
)
from fleetledger.llm.queries import language_predictions
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages for testing.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten", "ur"),
    "bb": ("sch", "ei", "ö", "ung", "ber"),
    "cc": ("пра", "во", "ли", "ст", "ка"),
    "unseen": ("wy", "ax", "ko", "zz", "em"),
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_labelled_df(spark, examples):
    return create_documents_df(
        spark,
        [(n, text, lang) for n, (text, lang) in enumerate(examples)],
        ", lang string",
    )


def predict_languages(spark, model, texts):
    result = with_language(create_documents_df(spark, list(enumerate(texts))), model)
    return [row[1] for row in collect_sorted_rows(result, "doc_id", "language")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_labelled_df(
            spark,
            [
                (generate_language_text(lang, n), lang)
                for lang in ("aa", "bb")
                for n in range(60)
            ],
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    labels = dict(sample("documents", "doc_id", "lang"))
    rows = collect_sorted_rows(language_predictions(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    held_out = [row for row in rows if row[1]]
    assert (
        np.mean([labels[doc_id] == lang for doc_id, _, lang, _, _ in held_out]) > 0.98
    )
    assert np.mean([rejected for *_, rejected in held_out]) < 0.03
    assert all(0 <= row[3] <= 1 for row in rows)


def test_cosine_similarities_match_reference_tf_idf(spark):
    def count_ngrams(text):
        padded = f" {' '.join(re.findall(r'[a-zö]+', text.lower()))} "
        return Counter(
            padded[start : start + size]
            for size in (1, 2)
            for start in range(len(padded) - size + 1)
        )

    def l2_normalize(vector):
        return {
            ngram: value / math.hypot(*vector.values())
            for ngram, value in vector.items()
        }

    def compute_tf_idf(text):
        idf = {
            ngram: 1 + math.log((1 + len(examples)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    examples = [
        (generate_language_text(lang, n, 3), lang)
        for lang in ("aa", "bb")
        for n in range(20)
    ]
    doc_freq = Counter(ngram for text, _ in examples for ngram in count_ngrams(text))
    vector_sums = {"aa": Counter(), "bb": Counter()}
    for text, lang in (
        create_labelled_df(spark, examples)
        .where("xxhash64(text) % 2 = 0")
        .select("text", "lang")
        .collect()
    ):
        vector_sums[lang].update(compute_tf_idf(text))
    texts = ["Kalo, TENUR 7!", "schei kaö", "berung wyx"]
    expected = [
        max(
            (
                sum(
                    value * l2_normalize(total).get(ngram, 0)
                    for ngram, value in compute_tf_idf(text).items()
                ),
                lang,
            )
            for lang, total in vector_sums.items()
        )
        for text in texts
    ]
    fitted_model = fit_language_model(
        create_labelled_df(spark, examples),
        TrainingConfig(NgramFeatureSpace(2, 20), centroids_per_language=1),
    )
    predictions = predict_languages(spark, fitted_model, texts)
    assert [row[1] for row in predictions] == [lang for _, lang in expected]
    assert [row[2] for row in predictions] == pytest.approx(
        [cosine for cosine, _ in expected], abs=1e-5
    )


@pytest.mark.parametrize("stretch", [1, 3, 50])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, stretch):
    def count_ngrams():
        return [
            dict(zip(*vector, strict=True))
            for vector in NgramFeatureSpace().counts(texts)
        ]

    texts = pa.array(
        [
            None,
            *(generate_language_text("cc", length)[:length] for length in range(110)),
        ]
    )
    expected = count_ngrams()
    monkeypatch.setattr(gram_vectors, "_STRETCH", stretch)
    assert count_ngrams() == expected


def test_counting_very_long_text_has_bounded_memory_overhead():
    texts = pa.array(["kalo mi " * 2_000_000])
    tracemalloc.start()
    try:
        (vector,), (_, peak_bytes) = (
            list(NgramFeatureSpace().counts(texts)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert vector.values.sum() == 4 * 16_000_000 - 6 and peak_bytes < 3 * texts.nbytes


def test_language_with_two_scripts_gets_centroid_for_each():
    feature_space = NgramFeatureSpace()
    texts = [generate_language_text("aa" if n % 3 else "cc", n) for n in range(60)]
    vectors = list(
        feature_space.unit_vectors(
            pa.array(texts), np.ones(feature_space.size, np.float32)
        )
    )
    single_centroid, multiple_centroids = (
        cluster(vectors, k, feature_space.size) for k in (1, 3)
    )
    assert min(vector.cosines(single_centroid).max() for vector in vectors) < 0.6
    assert min(vector.cosines(multiple_centroids).max() for vector in vectors) > 0.85
    assert cluster(vectors[:1] * 5, 3, feature_space.size).shape == (
        feature_space.size,
        1,
    )


def test_rejects_only_unknown_languages(spark, model):
    predictions = predict_languages(
        spark, model, [generate_language_text(lang, "new") for lang in SYLLABLES]
    )
    assert [(row[0], row[3]) for row in predictions] == [
        ("aa", False),
        ("bb", False),
        ("und", True),
        ("und", True),
    ]
    assert all(row[1] in ("aa", "bb") for row in predictions)


def test_handles_edge_cases_and_scans_long_texts_to_the_end(spark, model):
    long_text = f"{'kalo ' * 200_000}{generate_language_text('bb', 0, 20_000)}"
    predictions = predict_languages(
        spark, model, [None, "", " 12 ?! 🙂́", "Ö", "日本語", long_text, "Ö"]
    )
    assert predictions[:3] == [("und", "und", 0.0, False)] * 3
    assert (predictions[3][1], predictions[4][3], predictions[5][1]) == (
        "bb",
        True,
        "bb",
    )
    assert predictions[6] == predictions[3]


def test_extra_columns_are_preserved_and_do_not_affect_predictions(spark, model):
    extra_columns = ("words", "judged", "lang", "draw")
    result = with_language(
        with_extra_columns(
            create_documents_df(spark, [(None, generate_language_text("bb", 1))] * 2),
            *extra_columns,
        ),
        model,
    )
    assert_extra_columns_preserved(result, *extra_columns)
    assert collect_sorted_rows(result, "language.lang") == [("bb",)] * 2


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    examples = [(generate_language_text("aa", n % 3), "x") for n in range(900)] + [
        (generate_language_text("cc", n), "x") for n in range(20)
    ]
    examples += [(generate_language_text("bb", 0), None), ("12", "y"), (None, "z")]
    df = with_extra_columns(
        create_labelled_df(spark, examples), "draw", "rank", "words"
    )
    fitted_model = fit_language_model(df, TrainingConfig(max_examples=4))
    assert fitted_model.languages == ["x"] * 4
    assert (
        predict_languages(spark, fitted_model, [generate_language_text("cc", "new")])[
            0
        ][2]
        > 0.8
    )
    assert fit_language_model(df, TrainingConfig(max_example_bytes=1)).languages == [
        "x"
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    fitted_model = fit_language_model(create_labelled_df(spark, []))
    assert predict_languages(spark, fitted_model, ["kalo"]) == [
        ("und", "und", 0.0, False)
    ]
    assert predict_languages(spark, fitted_model, []) == []


def test_raises_when_model_exceeds_max_model_bytes(spark):
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_language_model(
            create_labelled_df(spark, [("kalo", str(n)) for n in range(200)])
        )


@pytest.mark.parametrize("trained", [True, False])
def test_save_and_load_preserve_predictions(spark, model, tmp_path, trained):
    model = model if trained else fit_language_model(create_labelled_df(spark, []))
    save_language_model(spark, model, str(tmp_path / "model"))
    texts = [
        None,
        "",
        *(generate_language_text(language, 100) for language in SYLLABLES),
    ]
    assert predict_languages(
        spark, load_language_model(spark, str(tmp_path / "model")), texts
    ) == predict_languages(spark, model, texts)


def test_model_unpickles_on_worker_without_library_installed(model):
    worker_script = "import pickle, sys; sys.modules['fleetledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(model),
        check=True,
    )
