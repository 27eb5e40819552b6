"""Tests for secret detection and redaction. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter
from importlib.metadata import distributions
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import secrets
from fleetledger.llm.queries import secret_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    sha256,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2Lx9Rv4Kd8Wm3Tb6Yh1Nc5Gf0Js"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"


def pattern_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, regex, group, min_length in rules
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secrets_in_texts(spark, texts, **options):
    df = create_documents_df(spark, list(enumerate(texts)))
    return [
        list(row[1])
        for row in collect_sorted_rows(
            df.select("doc_id", secrets.find_secrets(F.col("text"), **options))
        )
    ]


def test_pattern_matches_use_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "🙂",
        "AKIA",
        "Z9" * 6,
        "abc123" * 3,
        HEX_KEY,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
    ]
    findings = [
        [span for span in row if span[0] != "entropy"]
        for row in find_secrets_in_texts(spark, texts)
    ]
    assert findings == list(map(pattern_spans, texts))
    assert {kind for row in findings for kind, *_ in row} == {"assign", "access", "hex"}


def test_patterns_match_at_minimum_length_and_with_any_surrounding_characters(spark):
    key_formats = [
        ("token=", "x", 8),
        ("APIKEY' : \"", "=", 8),
        ("AKIA", "Z", 12),
        ("AKIAAKIA", "7", 8),
        ("", "f", 32),
    ]
    keys = [
        prefix + filler * (length + delta)
        for prefix, filler, length in key_formats
        for delta in (-1, 0, 1)
    ]
    texts = [
        left + separator + right
        for left in keys
        for right in keys
        for separator in ("", "\0", "\r\n", "\U0010ffff")
    ]
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts += [
        f"{characters[start : start + 20_000]} {' '.join(keys)}"
        for start in range(0, len(characters), 20_000)
    ]
    findings = [
        [span for span in row if span[0] != "entropy"]
        for row in find_secrets_in_texts(spark, texts)
    ]
    assert findings == list(map(pattern_spans, texts))


def test_detects_and_redacts_all_secrets_in_long_text(spark):
    text = f"é password={HEX_KEY} 🙂 " * 5000
    (findings,) = find_secrets_in_texts(spark, [text])
    assert [span for span in findings if span[0] != "entropy"] == pattern_spans(text)
    assert (
        secrets.redact_secrets(create_documents_df(spark, [(1, text)])).first().text
        == "é password=[SECRET] 🙂 " * 5000
    )


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    values = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 60)))
        for _ in range(100)
    ]
    max_entropy = secrets.max_window_entropy(
        F.col("text"), F.lit("abcdefgh"), F.lit(10), enough=F.lit(99.0)
    )
    actual = [
        row[1]
        for row in collect_sorted_rows(
            create_documents_df(spark, list(enumerate(values))).select(
                "doc_id", max_entropy
            )
        )
    ]
    expected = [
        max(
            (entropy(value[start : start + 10]) for start in range(len(value) - 9)),
            default=0,
        )
        for value in values
    ]
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits + "+/"]
)
def test_entropy_check_detects_nearly_all_random_keys(spark, alphabet):
    rng = random.Random(3)
    findings = find_secrets_in_texts(
        spark, [f"see {''.join(rng.choices(alphabet, k=40))}." for _ in range(200)]
    )
    assert sum(("entropy", 4, 44) in row for row in findings) >= 198


@pytest.mark.parametrize(
    "alphabet, lengths",
    [("0123456789abcdef", range(20, 24)), (string.digits, range(20, 32))],
)
def test_detects_random_keys_shorter_than_character_class_window(
    spark, alphabet, lengths
):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for _ in range(50)
    ]
    findings = find_secrets_in_texts(spark, keys)
    detected_lengths = [
        len(key)
        for key, row in zip(keys, findings, strict=True)
        if row == [("entropy", 0, len(key))]
    ]
    assert set(detected_lengths) == set(lengths)
    assert len(detected_lengths) >= 0.9 * len(keys)


def test_redacts_short_hex_key_but_not_low_entropy_strings_of_similar_length(spark):
    non_secrets = f"{'deadbeef' * 2}dead {10**21} 20260101000000000000 {HEX_KEY[:19]}"
    df = create_documents_df(spark, [(1, f"{HEX_KEY[:20]} {non_secrets}")])
    assert secrets.redact_secrets(df).first().text == f"[SECRET] {non_secrets}"


def test_detects_key_inside_low_entropy_padding(spark):
    assert find_secrets_in_texts(
        spark, ["Z" * 300 + RANDOM_KEY + "Z" * 300, "01" * 5 + "Z9" * 200]
    ) == [[("entropy", 0, 631)], []]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean",
        "/usr/lib/x86_64-linux-gnu/python3/dist-packages",
        "3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e3f4a59",
        f"sha256-{RANDOM_KEY}",
    ]
    assert find_secrets_in_texts(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(find_secrets_in_texts(spark, non_secrets[1:], allow_list=()))
    assert find_secrets_in_texts(
        spark, [f"token={RANDOM_KEY}"], allow_list=["q7Z.*"]
    ) == [[("assign", 6, 37)]]


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
)
def test_detects_random_alphabetic_keys(spark, alphabet):
    rng = random.Random(5)
    findings = find_secrets_in_texts(
        spark, ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    )
    assert findings.count([("entropy", 0, 32)]) >= 190


def test_ignores_ordinary_urls_identifiers_and_numbers(spark):
    non_secrets = [
        "https://developer.mozilla.org/en-US/docs/Web/API/HTMLCanvasElement",
        "3.14159265358979323846264338e-7",
    ]
    non_secrets += [
        "CanvasRenderingContext2D",
        "convertUTF8ToBase64String",
        "MAX_FILES_PER_TRIGGER_DEFAULT",
    ]
    assert find_secrets_in_texts(spark, non_secrets) == [[]] * len(non_secrets)

    package_metadata = " ".join(
        package.read_text("METADATA") or "" for package in distributions()
    )
    urls = {
        url
        for url in re.findall(r"https?://[^\s)>\"'`\]]+", package_metadata)
        if not re.search("[0-9a-f]{16}", url)
    }
    source_code = " ".join(
        path.read_text(encoding="utf-8")
        for path in Path(pyspark.__file__).parent.glob("*/*.py")
    )
    for texts in (urls, set(re.findall(r"(?:def|class) (\w{20,})", source_code))):
        assert sum(map(bool, find_secrets_in_texts(spark, texts))) < 0.01 * len(texts)


def test_redacts_only_the_key_in_url_and_detects_key_after_many_words(spark):
    url = "https://hooks.example.test/services/Team/{}/send?signature={}"
    signature = f"{RANDOM_KEY[:15]}/{RANDOM_KEY[15:]}"
    df = create_documents_df(
        spark,
        [
            (1, url.format(RANDOM_KEY, signature)),
            (2, "some_harmless_words_" * 9 + RANDOM_KEY),
        ],
    )
    assert collect_sorted_rows(secrets.redact_secrets(df)) == [
        (1, url.format("[SECRET]", "[SECRET]")),
        (2, "[SECRET]"),
    ]


def test_scans_very_long_candidate_to_the_end(spark):
    texts = [
        "Z9" * 10_000 + RANDOM_KEY,
        "la" * 500_000,
        "LA" * 500_000,
        "Word" * 10_000 + RANDOM_KEY,
    ]
    assert find_secrets_in_texts(spark, texts) == [
        [("entropy", 0, 20_031)],
        [],
        [],
        [("entropy", 0, 40_031)],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    raw_text = f'{RANDOM_KEY}\ufeff🙂 token = "{HEX_KEY}.x"'
    redacted_text = '[SECRET]\ufeff🙂 token = "[SECRET]"'
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, raw_text), (9, raw_text), (9, raw_text)]
    df = with_extra_columns(create_documents_df(spark, rows), "secrets", "Secrets_")
    result_df = secrets.redact_secrets(df)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, redacted_text),
        *enumerate(EDGE_CASE_TEXTS),
        (9, redacted_text),
        (9, redacted_text),
    ]
    assert result_df.columns == df.columns
    assert_extra_columns_preserved(result_df, "secrets", "Secrets_")
    assert secrets.redact_secrets(create_documents_df(spark, [])).isEmpty()


def test_secret_findings_matches_reference_on_sample_data(spark, sample_dir, sample):
    def build_expected_row(doc_id, text):
        spans = pattern_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized_spans),
        )

    result_df = secret_findings(spark, sample_dir)
    assert [row[:5] for row in collect_sorted_rows(result_df)] == sorted(
        build_expected_row(*row) for row in sample("documents", "doc_id", "text")
    )
    assert result_df.where("n_entropy != n_hex").isEmpty()
    assert_no_python_udfs(result_df)
