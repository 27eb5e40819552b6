"""Tests for reading a single JSON array in parallel across tasks. The malformed documents are synthetic."""

import bz2
import gzip
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetledger.plans.inventory.load import load_snapshots
from fleetledger.plans.relational.importer import import_runs
from fleetledger.sources import json_arrays, snapshots
from fleetledger.sources.json_arrays import ArrayLimits
from fleetledger.sources.json_files import read_bodies
from tests.odd_tables import MALFORMED_BODIES
from tests.support import (
    make_package_entry,
    collect_sorted_rows,
    create_runs_df,
    server_uuid,
    settings,
)

EDGE_CASE_STRINGS = [
    '{"',
    '"}',
    "\\",
    "\\\\",
    '\\"',
    "],[",
    '},{"uuid": "fake"},{',
    "{{{{",
    "]",
    "日本 🙂",
    "\n",
    "",
    None,
]
FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"


def generate_edge_case_servers(count, seed=0):
    rng = random.Random(seed)
    return [
        (
            {
                "uuid": f"{n}{rng.choice(EDGE_CASE_STRINGS)}",
                rng.choice(EDGE_CASE_STRINGS[:-1]): [
                    [{"deep": [{}]}],
                    rng.choice(EDGE_CASE_STRINGS),
                ],
                "sl": rng.choice([3, *EDGE_CASE_STRINGS]),
                "managed": rng.choice([True, "false", {"yes": 1}]),
                "extra_packages": [
                    rng.choice(
                        [make_package_entry(rng.choice(EDGE_CASE_STRINGS)), None, 7]
                    )
                    for _ in range(rng.choice([0, 2, 9]))
                ],
            }
            if rng.random() < 0.9
            else {}
        )
        for n in range(count)
    ]


def with_split_size(spark, size):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.maxPartitionNum": 12,
        },
    )


def collect_scan_by_file(scan):
    rows_df = scan.rows.select(F.expr(FILE_NAME_EXPR), "*").drop("file_id", "file_path")
    return collect_sorted_rows(rows_df), collect_sorted_rows(
        scan.rejects, F.expr(FILE_NAME_EXPR), "reason", "text"
    )


def is_array_of_objects(text):
    try:
        document = json.loads(text)
    except ValueError:
        return False
    return isinstance(document, list) and all(
        isinstance(item, dict) for item in document
    )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Create a landing directory with valid JSON in several formats, malformed files and single-character mutations."""
    rng = random.Random(1)
    base_json = json.dumps(generate_edge_case_servers(3), ensure_ascii=False)
    bodies = [
        json.dumps(generate_edge_case_servers(60), **dump_options)
        for dump_options in ({}, {"indent": "\t"}, {"separators": ",:"})
    ]
    bodies += [
        " [ ]\r\n",
        "[{}]",
        "[{},{}]{",
        "[{}]}",
        "[{},]",
        "[,{}]",
        "[{}{}]",
        "[{},,{}]",
        "[{}][{}]",
        "[{},1,{}]",
    ]
    bodies += [
        "﻿[{}]",
        '[{"uuid": "\\{"}]',
        '{"servers": [{}, {}]}',
        base_json[:-1],
        "{",
        *MALFORMED_BODIES[1:],
    ]
    for _ in range(80):
        offset = rng.randrange(len(base_json))
        bodies.append(
            base_json[:offset]
            + rng.choice(['"', "\\", *"{}[], ", ""])
            + base_json[offset + rng.randrange(2) :]
        )
    landing_dir = tmp_path_factory.mktemp("arrays")
    for index, body in enumerate(bodies):
        (landing_dir / f"{index:03}.json").write_bytes(body.encode())
    return landing_dir


@pytest.mark.parametrize(
    ("split_bytes", "block_bytes"),
    [(2**27, 2**20), (2**27, 1), (4099, 1500), (251, 2**20)],
)
def test_split_read_matches_whole_file_read(spark, landing, split_bytes, block_bytes):
    expected = collect_scan_by_file(
        snapshots.scan_files(read_bodies(spark, str(landing)))
    )
    with with_split_size(spark, split_bytes):
        rows, rejects = collect_scan_by_file(
            snapshots.scan_array_files(spark, str(landing), ArrayLimits(block_bytes))
        )
    assert rows == expected[0]
    assert [row[:2] for row in rejects] == [row[:2] for row in expected[1]]
    # The text reader drops the byte order mark and a trailing opening brace at the end of the file.
    assert [row[2].rstrip("{") for row in rejects] == [
        row[2].lstrip("﻿").rstrip("{") for row in expected[1]
    ]
    malformed_files = [
        path.name
        for path in sorted(landing.iterdir())
        if not is_array_of_objects(path.read_bytes().decode())
    ]
    assert [row[0] for row in rejects] == malformed_files


def test_single_file_is_split_across_tasks_with_bounded_row_groups(spark, tmp_path):
    (tmp_path / "fleet.json").write_text(json.dumps(generate_edge_case_servers(4000)))
    with with_split_size(spark, 200_000):
        blocks_df = json_arrays._read_blocks(
            spark, str(tmp_path), "no such name", ArrayLimits(block_bytes=5000)
        )
    parquet_metadata = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in blocks_df.inputFiles()
    ]
    assert len(parquet_metadata) > 4 and blocks_df.agg(F.max("bytes")).first()[0] < 5500
    assert (
        max(
            metadata.row_group(n).num_rows
            for metadata in parquet_metadata
            for n in range(metadata.num_row_groups)
        )
        == 16
    )


def test_large_rejected_file_has_truncated_text_and_full_counts(spark, tmp_path):
    servers = [
        {
            "uuid": str(n),
            "extra_packages": [make_package_entry("x"), make_package_entry("y")],
        }
        for n in range(500)
    ]
    (tmp_path / "cut.json").write_text(json.dumps(servers)[:-1])
    (tmp_path / "nested.json").write_text(json.dumps([{"servers": servers}]))
    (tmp_path / "no brace.json").write_text(
        json.dumps([{}, {"naam": "x" * 50_000}, {}])
    )
    with with_split_size(spark, 30_000):
        rows_df, rejects_df = snapshots.scan_array_files(
            spark, str(tmp_path), ArrayLimits(1000, 10_000, 1000)
        )
    assert rows_df.isEmpty()
    assert collect_sorted_rows(
        rejects_df.where("len(text) <= 1000"),
        F.expr(FILE_NAME_EXPR),
        "reason",
        "lost_servers",
        "lost_entries",
    ) == [
        ("cut.json", "malformed", 500, 1000),
        ("nested.json", "element too large", 500, 1000),
        ("no%20brace.json", "malformed", 0, 0),
    ]


def test_record_ids_are_sequential_across_file_formats_and_special_file_names(
    spark, tmp_path
):
    names = ["a é%+#.json", "b [1].jsonl", "c.json.gz", "d é%41+.ndjson", "e.json"]
    for index, name in enumerate(names):
        servers = [{"uuid": str(40 * index + n)} for n in range(1, 41)]
        text = (
            json.dumps(servers)
            if ".json" in Path(name).suffixes
            else "\n".join(map(json.dumps, servers))
        )
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    with with_split_size(spark, 200):
        rows_df, rejects_df = snapshots.scan_snapshot(spark, str(tmp_path), 1)
    assert (
        collect_sorted_rows(rows_df, "record_id", "uuid"),
        collect_sorted_rows(rejects_df),
    ) == ([(n, str(n)) for n in range(1, 201)], [])


def test_corrupt_gzip_files_are_fully_rejected_and_valid_files_are_read(
    spark, tmp_path
):
    compressed = gzip.compress(json.dumps(generate_edge_case_servers(3000)).encode())

    def flip_bit(offset):
        return (
            compressed[:offset]
            + bytes([compressed[offset] ^ 1])
            + compressed[offset + 1 :]
        )

    corrupt_files = {
        "checksum": flip_bit(len(compressed) - 6),
        "cut": compressed[: len(compressed) // 2],
        "endless": compressed[:-4],
        "middle": flip_bit(len(compressed) // 2),
        "unpacked": b'[{"uuid": "a"}]',
    }
    for name, content in (corrupt_files | {"sound": compressed}).items():
        (tmp_path / f"{name}.json.gz").write_bytes(content)
    rows_df, rejects_df = snapshots.scan_array_files(spark, str(tmp_path))
    assert collect_sorted_rows(rows_df.groupBy(F.expr(FILE_NAME_EXPR)).count()) == [
        ("sound.json.gz", 3000)
    ]
    assert collect_sorted_rows(rejects_df, F.expr(FILE_NAME_EXPR), "reason") == [
        (f"{name}.json.gz", "malformed") for name in corrupt_files
    ]


def test_bzip2_file_is_decompressed_by_multiple_tasks(spark, tmp_path):
    servers = generate_edge_case_servers(3000)
    (tmp_path / "fleet.json.bz2").write_bytes(
        bz2.compress(json.dumps(servers).encode(), compresslevel=1)
    )
    with with_split_size(spark, 9000):
        blocks_df = json_arrays._read_blocks(
            spark, str(tmp_path), "no such name", ArrayLimits()
        )
        rows_df, _ = snapshots.scan_array_files(spark, str(tmp_path))
    assert blocks_df.select("split").distinct().count() > 2
    assert collect_sorted_rows(rows_df, "position", "uuid") == [
        (n, server.get("uuid")) for n, server in enumerate(servers, 1)
    ]


def test_load_and_import_keep_latest_records_from_split_array(spark, store, tmp_path):
    servers = [
        {
            "uuid": server_uuid(n % 200),
            "naam": str(n),
            "extraPackages": [make_package_entry("x")],
        }
        for n in range(300)
    ]
    (tmp_path / "fleet.json").write_text(json.dumps(servers))
    with with_split_size(spark, 9000):
        scan = snapshots.scan_snapshot(spark, str(tmp_path / "fleet.json"), 1)
        runs_df = create_runs_df(spark, "2026-01-01")
    load_snapshots(store, scan, runs_df)
    import_runs(store, scan.rows, runs_df, rejects=scan.rejects)
    latest_hostnames = [(str(n),) for n in range(100, 300)]
    assert (
        collect_sorted_rows(store.read("current_servers"), "naam")
        == collect_sorted_rows(store.read("servers"), "hostname")
        == latest_hostnames
    )
