"""Tests that partitioned CSV output written directly to local disk by tasks matches that on other file systems."""

from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from fleetledger.sinks import disk_folders
from fleetledger.sinks.files import write_csv
from tests.support import create_df, read_csv

# Synthetic strings that need CSV quoting or escaping in partition directory names.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r",
    "#1",
    "a/../b",
    "50%2F",
    "日本",
    "\t",
]
EDGE_CASE_STRINGS.append("".join(map(chr, range(1, 64))))
EDGE_CASE_STRINGS.append("".join(map(chr, range(64, 128))))


@pytest.fixture
def other_file_system(spark, tmp_path):
    """Yield a ViewFs URI for ``tmp_path`` that only Hadoop can resolve."""
    mount_table = f"store{uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        link_key := f"fs.viewfs.mounttable.{mount_table}.link./files", tmp_path.as_uri()
    )
    yield f"viewfs://{mount_table}/files"
    hadoop_conf.unset(link_key)


def read_partition_files(root):
    return {
        folder.name: [file.read_bytes() for file in sorted(folder.glob("*.csv"))]
        for folder in root.glob("*=*")
    }


def test_local_partitioned_write_bypasses_hadoop(spark, tmp_path):
    def get_hadoop_bytes_written():
        return sum(
            stats.getBytesWritten()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    df = spark.range(600).selectExpr("id", "id % 200 AS sheet")
    output_dir = tmp_path / "new 50%25" / "out"
    bytes_before = get_hadoop_bytes_written()
    assert write_csv(df, str(output_dir), ["id"], ["id"], folder_per="sheet") == 600
    assert get_hadoop_bytes_written() == bytes_before
    for sheet in range(200):
        assert read_csv(output_dir / f"sheet={sheet}") == (
            ("id",),
            [(str(n),) for n in range(sheet, 600, 200)],
        )
    assert (output_dir / "_SUCCESS").exists() and list(output_dir.parent.iterdir()) == [
        output_dir
    ]


@pytest.mark.parametrize("columns", [["text", "n", "day", "other"], ["text"]])
def test_local_partitioned_write_matches_spark_writer(
    spark, tmp_path, other_file_system, columns
):
    pairs = [
        (sheet, text)
        for text in EDGE_CASE_STRINGS
        for sheet in EDGE_CASE_STRINGS
        if sheet != ""
    ]
    input_df = create_df(
        spark,
        "n int, sheet string, text string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    df = input_df.selectExpr(
        "*", "date_from_unix_date(n) AS day", "text AS other"
    ).coalesce(1)
    for path in (f"{tmp_path}/direct", f"{other_file_system}/spark"):
        assert write_csv(df, path, columns, order=(), folder_per="sheet") == len(pairs)
    assert len(read_partition_files(tmp_path / "spark")) == len(EDGE_CASE_STRINGS) - 1
    assert read_partition_files(tmp_path / "direct") == read_partition_files(
        tmp_path / "spark"
    )


def test_task_retry_is_idempotent(tmp_path, monkeypatch):
    write_partition = disk_folders._make_partition_writer(
        tmp_path, "sheet", "n\n", ".csv"
    )
    batches = [
        pa.record_batch({"value": [sheet], "text": [b"1\n"]})
        for sheet in (b"a", b"a", b"b")
    ]
    task_context = SimpleNamespace(partitionId=lambda: 3, taskAttemptId=uuid4)
    monkeypatch.setattr(disk_folders.TaskContext, "get", lambda: task_context)
    for _ in range(2):
        assert [
            count_batch.to_pydict() for count_batch in write_partition(iter(batches))
        ] == [{"rows": [3]}]
    assert read_partition_files(tmp_path) == {
        "sheet=a": [b"n\n1\n1\n"],
        "sheet=b": [b"n\n1\n"],
    }


def test_null_and_empty_values_share_default_partition_without_data_loss(
    spark, tmp_path
):
    df = create_df(
        spark,
        "n int, sheet string",
        [(1, None), (2, ""), (3, "A"), (4, "__HIVE_DEFAULT_PARTITION__")],
    )
    assert (
        write_csv(
            df.coalesce(1), str(tmp_path / "out"), ["n"], order=(), folder_per="sheet"
        )
        == 4
    )
    assert read_csv(tmp_path / "out" / "sheet=__HIVE_DEFAULT_PARTITION__")[1] == [
        ("1",),
        ("2",),
        ("4",),
    ]


def test_write_cleans_up_on_failure_and_rejects_existing_path(spark, tmp_path):
    df = create_df(
        spark, "n int, sheet string", [(1, "fine"), (2, "too long for a folder" * 20)]
    ).coalesce(1)
    with pytest.raises(PythonException, match="too long"):
        write_csv(df, str(tmp_path / "out"), ["n"], order=(), folder_per="sheet")
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(df, str(tmp_path), ["n"], ["n"], folder_per="sheet")
