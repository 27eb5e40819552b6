"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

# Null, empty and blank strings, every kind of whitespace, and two-, three- and four-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é\xa0ü 日本語 🙂\x0bx\x0cy\rz\x00\x1c\x85 end ",
    "\ufeffmark\ufeff first",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words):
    """Generate random words; texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def replace_words(text, *positions, tag="edit"):
    return " ".join(
        f"{tag}{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def create_documents_df(spark, rows, extra_schema=""):
    """Create a (doc_id, text, ...) DataFrame with three partitions."""
    return create_df(
        spark, f"doc_id long, text string {extra_schema}", rows
    ).repartition(3)


def with_extra_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.select("*", *(F.lit("theirs").alias(name) for name in (*names, "a.b c")))


def assert_extra_columns_preserved(result_df, *names):
    distinct_rows = result_df.select(*names, "`a.b c`").distinct().collect()
    assert [set(row) for row in distinct_rows] == [{"theirs"}]


def assert_no_python_udfs(result_df):
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
