"""Tests for reading and writing WARC archives. All pages and records here are synthetic."""

import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fleetledger.llm.queries import archived_pages
from fleetledger.llm.warc_captures import assemble_captures
from fleetledger.llm.warc_files import (
    add_archive_extensions,
    read_records,
    write_archives,
)
from fleetledger.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
    utc,
)

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    headers = [f"warc-type: {record_type}", f"WARC-Record-ID:\r\n <{record_id}>"]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        latest_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        record_fields = (
            ("revisit", latest_id)
            if len(payload) >= 1000 and page_id != latest_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields


def test_each_record_is_a_gzip_member_and_payloads_round_trip(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, "é" * 9_000_000]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.test/{n} x\r\n", html) for n, html in enumerate(htmls)],
    )
    write_archives(
        with_extra_columns(pages_df, "digest", "payload", "original"),
        str(tmp_path / "out"),
        utc("2026-01-02T03:04"),
    )

    add_archive_extensions(spark, str(tmp_path / "out"))
    members = []
    for path in (tmp_path / "out").rglob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    record_type_counts = Counter(
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    )
    assert record_type_counts == dict.fromkeys(
        [b"request", b"response", b"metadata"], len(htmls)
    )
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    responses_df = read_records(spark, str(tmp_path / "out")).where(
        "record_type = 'response'"
    )
    assert collect_sorted_rows(responses_df, "target_uri", "date", "payload") == [
        (f"http://a.test/{n}%20x%0D%0A", "2026-01-02T03:04:00Z", (html or "").encode())
        for n, html in enumerate(htmls)
    ]


def test_large_partition_is_split_into_multiple_complete_archives(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, f"http://a.test/{n}", "<p>") for n in range(10)]
    ).coalesce(1)
    write_archives(
        pages_df, str(tmp_path / "out"), utc("2026-01-02T03:04"), pages_per_file=4
    )
    records_df = read_records(spark, str(tmp_path / "out"))
    assert sorted(
        row["count"] for row in records_df.groupBy("archive").count().collect()
    ) == [6, 12, 12]


def test_archives_roll_over_by_size_and_are_splittable_on_read(spark, tmp_path):
    htmls = [generate_text(n, 20_000 if n == 7 else 300) for n in range(60)]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)],
    ).coalesce(1)
    write_archives(
        pages_df, str(tmp_path / "out"), utc("2026-01-02T03:04"), bytes_per_file=40_000
    )
    *regular_sizes, largest_size = sorted(
        path.stat().st_size for path in (tmp_path / "out").rglob("part-*")
    )
    assert 35_000 < max(regular_sizes) <= 40_000 < largest_size
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9001}):
        records_df = read_records(spark, str(tmp_path / "out")).withColumn(
            "task", F.spark_partition_id()
        )
        responses = collect_sorted_rows(
            records_df.where("record_type = 'response'"),
            "archive",
            "position",
            "payload",
            "task",
        )
    assert [row[2].decode() for row in responses] == htmls
    assert len({row[3] for row in responses}) > 2 * len(regular_sizes)


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    file_a_records = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2", block=b"\xff\x00"),
    ]
    file_b_records = [
        make_warc_record("response", "r1"),
        make_warc_record("request", "q2"),
        file_a_records[1],
        make_warc_record("resource", "r3"),
    ]
    metadata_records = [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("metadata", "m2", "r1", "q1"),
        make_warc_record("metadata", "m3", "q2"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *file_a_records,
                *metadata_records,
                make_warc_record("metadata", "stray", "gone"),
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(file_b_records)))
    records_df = with_extra_columns(
        materialize(read_records(spark, str(tmp_path))),
        "capture_id",
        "record",
        "metadata",
    )
    captures_df = assemble_captures(records_df)
    assert collect_sorted_rows(
        captures_df,
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "response.payload",
    ) == [
        ("<r1>", ("<q1>",), ("<m1>", "<m2>"), b""),
        ("<r2>", ("<q2>",), ("<m3>",), b"\xff\x00"),
        ("<r3>", (), (), b""),
    ]


def test_resolves_transitive_record_links_with_cycles(spark, tmp_path):
    initial_records = [
        make_warc_record("response", "r"),
        make_warc_record("request", "q", "r"),
        make_warc_record("metadata", "m0", "q", "m4"),
    ]
    chained_records = [
        make_warc_record("metadata", f"m{n}", f"m{n - 1}") for n in range(1, 5)
    ]
    orphan_records = [
        make_warc_record("metadata", "s1", "s2"),
        make_warc_record("metadata", "s2", "s1"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*initial_records, *chained_records, *orphan_records])
    )
    captures_df = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    assert collect_sorted_rows(captures_df, "capture_id", "metadata.record_id") == [
        ("<r>", tuple(f"<m{n}>" for n in range(5)))
    ]


def test_capture_requests_are_deduplicated_and_in_file_order(spark, tmp_path):
    requests = [
        make_warc_record("request", "q2", "r"),
        make_warc_record("request", "q3"),
        make_warc_record("request", "q1", "q2"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("response", "r", "q3"), *requests, requests[0]])
    )
    captures_df = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    assert collect_sorted_rows(captures_df, "capture_id", "requests.record_id") == [
        ("<r>", ("<q2>", "<q3>", "<q1>"))
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_archive_raises_error_with_file_name(spark, tmp_path, pack):
    (tmp_path / "broken.warc").write_bytes(
        pack(make_warc_record("response", "r", block=b"x" * 100))[:-12]
    )
    with pytest.raises(PythonException, match="broken.warc is no readable WARC file"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("empty", [False, True])
def test_deduplicates_payloads_of_at_least_1000_bytes(spark, tmp_path, sample, empty):
    pages = sample("pages", "page_id", "url", "html")
    pages += [
        (-n, None, html)
        for n, html in enumerate(
            ["é" * 500] * 3 + ["x" * 999] * 2 + [None, ""], start=1
        )
    ]
    pages += [(page_id, "", "tied" * 300) for page_id in (None, -20, -20, -21, -21)] + [
        (None, None, "no id" * 300)
    ] * 2
    pages = [] if empty else pages
    pq.write_table(create_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    assert_same_rows(
        collect_sorted_rows(archived_pages(spark, str(tmp_path))),
        list(expected_report(pages)),
    )
