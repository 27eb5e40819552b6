from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetledger.sinks import store as store_module
from fleetledger.sinks.files import write_csv
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store
from tests.support import create_df, read_csv, collect_sorted_rows, settings


def reopen_store(store):
    return Store(store.spark, store.path(""))


def test_tables_and_marks_commit_atomically(spark, store):
    reader = reopen_store(store)
    with store.transaction():
        store.replace("a", spark.range(2))
        store.append("b", spark.range(1))
        store.set_mark("progress", 7)
        assert store.read("a").count() == 2
        assert (reader.tables(), reader.mark("progress")) == ([], None)
    assert (reader.tables(), reader.mark("progress")) == (["a", "b"], 7)


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction():
        store.replace("a", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.replace("a", spark.range(5))
        with store.transaction():
            store.append("b", spark.range(1))
        raise ZeroDivisionError
    for reader in (store, reopen_store(store)):
        assert reader.tables() == ["a"]
        assert collect_sorted_rows(reader.read("a")) == [(0,), (1,)]


def test_replace_can_read_from_target_table(spark, store):
    for step in range(3):
        with store.transaction():
            store.replace(
                "a",
                store.read("a").selectExpr("id + 1 AS id") if step else spark.range(1),
            )
    assert collect_sorted_rows(reopen_store(store).read("a")) == [(2,)]


def test_second_concurrent_commit_fails(spark, store):
    other_writer = reopen_store(store)
    with pytest.raises(FileExistsError), store.transaction():
        store.set_mark("winner", "slow")
        with other_writer.transaction():
            other_writer.set_mark("winner", "quick")
    assert store.mark("winner") == "quick"


def test_reopened_store_reads_latest_commit(store):
    for commit_number in range(1, 22):
        with store.transaction():
            store.set_mark("number", commit_number)
        assert reopen_store(store).mark("number") == commit_number


def test_writes_require_transaction_and_matching_columns(spark, store):
    with pytest.raises(RuntimeError):
        store.append("a", spark.range(1))
    with pytest.raises(ValueError, match="columns"), store.transaction():
        store.append("a", spark.range(1))
        store.append("a", spark.range(1).toDF("other"))


def test_purge_only_deletes_folders_written_by_same_application(
    spark, store, monkeypatch
):
    with store.transaction():
        store.append("a", spark.range(3), label=F.col("id"))
    folders = [part.folder for part in store.parts("a")]
    first, second, third = (Path(store.path(folder)) for folder in folders)

    with store.transaction():
        store.drop_parts("a", lambda part: part.label == "0")
    reopen_store(store).purge(folders)
    monkeypatch.setattr(store_module, "_WRITTEN", defaultdict(dict))
    restarted_store = reopen_store(store)
    with restarted_store.transaction():
        restarted_store.drop_parts("a", lambda part: part.label == "1")
    restarted_store.purge(folders)

    assert [folder.exists() for folder in (first, second, third)] == [False, True, True]
    assert restarted_store.retired_folders() == [str(second)]
    assert collect_sorted_rows(restarted_store.read("a")) == [(2,)]


def test_replaced_table_is_retained_for_one_more_commit(spark, store):
    folders = []
    for row_count in (1, 2, 3):
        with store.transaction():
            store.replace("a", spark.range(row_count))
        with store.transaction():
            folders.append(Path(store.path(store.parts("a")[0].folder)))
    assert [folder.exists() for folder in folders] == [False, True, True]


def test_upsert_keeps_highest_version_and_last_write_wins_ties(spark, store):
    table = KeyedTable(store, "t", ["key"], ["version"], buckets=1)
    schema = "key string, version int, value string"
    table.upsert(
        create_df(
            spark,
            schema,
            [("a", 2, "kept"), ("b", 1, "old"), (None, 1, "old"), ("d", 1, "alone")],
        )
    )
    table.upsert(
        create_df(spark, schema, [("a", 1, "late"), ("b", 1, "tie"), (None, 2, None)])
    )
    assert len(store.parts("t")) == 1
    assert collect_sorted_rows(reopen_store(store).read("t"), "key", "value") == [
        (None, None),
        ("a", "kept"),
        ("b", "tie"),
        ("d", "alone"),
    ]
    assert collect_sorted_rows(
        table.read(matching=create_df(spark, "key string", [("b",), ("b",)]))
    ) == [("b", 1, "tie")]


def test_single_key_upsert_rewrites_only_one_bucket(spark, store):
    table = KeyedTable(store, "t", ["id"], buckets=4)
    table.upsert(spark.range(100).withColumn("value", F.lit(0)))
    initial_parts = set(store.parts("t"))
    initial_files = set(table.read().inputFiles())
    assert table.upsert(spark.range(0).withColumn("value", F.lit(1))) == 0
    assert set(store.parts("t")) == initial_parts
    for value in (1, 2):
        assert (
            KeyedTable(reopen_store(store), "t", ["id"]).upsert(
                spark.range(1).withColumn("value", F.lit(value))
            )
            == 1
        )
        assert (len(store.parts("t")), len(initial_parts & set(store.parts("t")))) == (
            4,
            3,
        )
    assert (
        len(
            {
                Path(path).parent
                for path in initial_files - set(table.read().inputFiles())
            }
        )
        == 1
    )
    assert collect_sorted_rows(table.read()) == [(0, 2)] + [
        (n, 0) for n in range(1, 100)
    ]


def test_delete_drops_empty_buckets(spark, store):
    table = KeyedTable(store, "t", ["id"], buckets=4)
    table.upsert(spark.range(100))
    table.delete(spark.range(1, 200))
    assert (collect_sorted_rows(table.read()), len(store.parts("t"))) == ([(0,)], 1)


def test_write_csv_preserves_special_characters_and_order_across_files(spark, tmp_path):
    texts = [
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " padded ",
        "日本",
        "#1",
    ] * 30
    df = create_df(spark, "n int, text string", list(enumerate(texts))[::-1])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_csv(df, str(tmp_path / "out"), ["text"], order=["n"]) == len(texts)
        write_csv(
            df.withColumn("odd", F.col("n") % 2),
            str(tmp_path / "split"),
            ["text"],
            ["n"],
            folder_per="odd",
        )
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert read_csv(tmp_path / "out") == (("text",), [(text,) for text in texts])
    assert read_csv(tmp_path / "split" / "odd=1")[1] == [
        (text,) for text in texts[1::2]
    ]


def test_write_csv_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path), ["id"], ["id"])
